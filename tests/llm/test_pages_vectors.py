"""Page texts, URL verdicts and vector groups on small rows made for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerspark.llm import main_text, near_vectors, url_rules
from ledgerspark.llm.components import connected_components

PROSE = "This is the first of the long paragraphs that an article has, and it is as plain as can be."
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t = "</p>";</script></head>
<body class="footer-fixed"><nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="cookie-notice"><p>{PROSE}</p></div>
<div class="ad">Buy &amp; save</div><article><header><h1>A head&shy;line &amp; more</h1></header><p><b>{PROSE}</b><br>Next
  line<p>Short.</p><aside>{PROSE}</aside><form>{PROSE}</form><p>{PROSE} <a href="x">with a link</a></p>
<section class="comments"><article><p>{PROSE}</p></article></section></article><footer>&copy; {PROSE}</footer>"""


def test_main_text_of_an_article_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "plain words", "x"), (5, "<p>Short.", "x"),
                                   (6, "<nav><a href=x>Menu</a></nav>", "x"), (7, "a < b <!-- cut", "x"), (1, PAGE, "x")],
                                  "page_id long, html string, text string")
    found = [tuple(r) for r in main_text.extract_main_text(pages).collect()]
    article = f"A head­line & more {PROSE} Next line Short. {PROSE} with a link"
    assert sorted(found) == [(1, article), (1, article), (2, ""), (3, ""), (4, "plain words"), (5, "Short."), (6, ""), (7, "a < b")]


def test_pages_without_article_are_judged_by_their_blocks():
    page = f"""<div><a href=1>One</a> <a href=2>Two</a></div><div>Crumb</div><h2>Headline</h2><p>{PROSE}</p><p>Ok.</p>
               <p>{PROSE}</p><p><a href=3>More of this kind</a></p>"""
    assert main_text.main_text(page) == f"Headline {PROSE} Ok. {PROSE}"


@pytest.mark.parametrize("around", ['div class="site has-sidebar"', 'div class="no-sidebar"', "form", 'div class="widget"'])
def test_elements_around_the_article_do_not_reject_it(around):
    end = around.split()[0]
    for own in ("article", 'article class="post comments-open"', "div"):
        page = f"""<{around}><nav>Menu</nav><{own}><h1>Headline</h1><p>{PROSE}</p><p>{PROSE}</p><div class="share-buttons">Share</div>
                   </{own.split()[0]}><div class="cookie-notice"><p>{PROSE}</p></div></{end}>"""
        assert main_text.main_text(page) == f"Headline {PROSE} {PROSE}", (around, own)


def test_a_linked_paragraph_stays_with_its_article_and_a_linked_list_does_not():
    page = f"""<article><p>{PROSE}</p><p><a href=1>The whole report</a></p><ul><li><a href=2>Next</a></li></ul><p>{PROSE}</p></article>"""
    assert main_text.main_text(page) == f"{PROSE} The whole report {PROSE}"


@pytest.mark.parametrize("name", ["related-posts", "cookie-law-info", "cookie_policy", "social-icons"])
def test_compound_noise_names(name):
    assert main_text.main_text(f'<article><p>{PROSE}</p><div class="{name}"><p>{PROSE}</p></div></article>') == PROSE


def test_text_without_spaces_is_judged_by_length_and_links():
    """Made-up Chinese and Japanese sentences."""
    for prose in ("今天早上城里的人们都在谈论河边那座新桥，因为它终于在多年的等待之后开放了。",
                  "今朝、町の人々は川のそばの新しい橋について話していました。長い間待っていたからです。"):
        page = f"<div><a href=1>首页</a> <a href=2>新闻</a></div><h1>新桥</h1><p>{prose}</p><p>{prose}</p><div><a href=3>联系</a></div>"
        assert main_text.main_text(page) == f"新桥 {prose} {prose}"


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/"), ("allow", "com", "/fr/")]


def test_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [(1, "http://A.Example.org/es/x?q", None), (2, "https://example.org/en", ""), (3, "http://x.com/de/1#t", None),
            (4, "http://y.net/p", canonical.format("http://x.com/de/1")), (5, "http://z.net/", canonical.format("//y.net/p")),
            (6, "http://w.net/a/b", '<meta http-equiv="refresh" content="0; url=c">'), (7, "http://w.net/a/c", canonical.format("/d")),
            (8, "http://w.net/d", canonical.format("http://x.com/fr/")), (9, "http://w.net/a/b?z", canonical.format("http://x.com/de/")),
            (10, None, None), (11, "nothing", None), (12, "http://example.org", None), (13, "http://fooexample.org/es/", None),
            (8, "http://w.net/d", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(tuple(r) for r in url_rules.judge_pages(pages, RULES).collect())
    assert found == sorted([
        (1, "a.example.org", "/es/x", "example.org/es/", "block"), (2, "example.org", "/en", "org/", "allow"),
        (3, "x.com", "/de/1", "com/de/", "block"), (4, "y.net", "/p", None, "block"), (5, "z.net", "/", None, "block"),
        (6, "w.net", "/a/b", None, "allow"), (7, "w.net", "/a/c", None, "allow"), (8, "w.net", "/d", None, "allow"),
        (8, "w.net", "/d", None, "allow"), (9, "w.net", "/a/b", None, "block"), (10, "", "", None, "allow"), (11, "", "", None, "allow"),
        (12, "example.org", "", None, "allow"), (13, "fooexample.org", "/es/", "org/", "allow")], key=tuple)
    assert url_rules.judge_pages(pages.limit(0), RULES).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3), (200, 200), (139, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_vector_groups_equal_a_search_of_all_pairs(spark, block_rows):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 24))
    near = base[:20].repeat(4, axis=0) + rng.normal(size=(80, 24)) * 0.1
    hot = base[0] + rng.normal(size=(60, 24)) * 0.1
    vectors = [v.tolist() for v in np.concatenate([base, near, hot, base[:5], base[:3] * 7])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame([(k, v, 1) for k, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, id int")
    found = {r.id: r for r in near_vectors.near_vector_groups(frame, block_rows=block_rows).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root[None, :], len(x)).min(axis=1))
    links = linked.sum(axis=1)
    assert all(found[k].n_links <= links[k] for k in range(len(x)))
    assert sum(found[k].n_links for k in range(len(x))) >= 0.99 * links.sum()
    assert [found[k].component_id for k in range(len(x))] == root.tolist()
    n = len(x)
    assert [(found[k].n_links, found[k].component_id) for k in range(n, n + 8)] == [
        *[(0, k) for k in range(n, n + 6)], (1, n + 6), (1, n + 6)]
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0
