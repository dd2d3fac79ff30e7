"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks by their length, the share of stop words and the share of linked text,
and rejects everything inside menus, forms, adverts and the like, unless such an
element encloses the article or most of the page's good text.  Short and
otherwise undecided blocks then take the decision of the nearest decided block
of the same region, so that headlines and one-word paragraphs stay with their
article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose text flows on in the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that enclose several blocks.
ENCLOSING = frozenset("article aside blockquote body button details dialog div dl fieldset figure footer form header html "
                      "main menu nav ol section table tbody tfoot thead tr ul".split())
#: Elements that never hold main text.
NOISE = frozenset("aside button dialog footer form menu nav".split())
#: Class, id and role names that mark something other than main text, alone or with one of ``NOISE_ENDS``.
NOISE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "footer login menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
                        "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: Names of readers' comments, which may be longer than the article.
COMMENT_NAMES = frozenset(("comment", "comments"))
#: What may follow or precede a noise name in a compound such as ``cookie-notice`` or ``site-footer``.
NOISE_ENDS = frozenset("area articles bar block box buttons container content form icons info inner law left links list main menu "
                       "message overlay page panel policy post posts primary right secondary section site slot stories top bottom "
                       "unit widget wrap wrapper".split())

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in into is it its not of on or our she
    so that the their them there they this to was we were which who will with would you your
    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im in ist
    mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou où par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al como con de del el ella en entre era es esta este ha la las lo los más no o para pero por que se sin sobre su sus también un
    una y ya
    che da dei della di e gli ha i il le nel non per più sono una um uma os as ao com dos em não na no foi het een van dat niet zijn
""".split())

#: Characters of Chinese and Japanese, which put no spaces between words.
UNSPACED = re.compile(r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]")

LONG_CHARS = 70
#: As much text as ``LONG_CHARS``, in characters that stand for syllables or words.
LONG_UNSPACED = 25
STOP_SHARE = 0.1
LINK_SHARE = 0.5


@dataclass
class Block:
    text: str
    linked: int
    noise: bool
    region: int
    within: tuple[int, ...] = ()
    article: bool = False
    listed: bool = False
    good: bool | None = None

    def is_prose(self) -> bool:
        """Whether the block is long, has enough stop words and is not mostly links.

        Text without spaces is judged by its length and links alone.
        """
        if self.is_linked():
            return False
        unspaced = len(UNSPACED.findall(self.text))
        if 2 * unspaced > len(self.text):
            return unspaced >= LONG_UNSPACED
        words = self.text.lower().split()
        return (len(self.text) >= LONG_CHARS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words))

    def is_linked(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)


def is_noise_name(name: str) -> bool:
    """Whether a whole class, id or role name, or every part of a compound, belongs to something other than main text."""
    parts = [p for p in re.split(r"[_-]+", name) if p]
    return not NOISE_NAMES.isdisjoint(parts) and all(p in NOISE_NAMES or p in NOISE_ENDS or p.isdigit() for p in parts)


def blocks(html: str, cleared: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of a page that have text, in order; region 0 lies outside any article.

    ``within`` names the noise elements around a block by their place in the
    page, or -1 if they never hold main text; those in ``cleared`` do not count
    as noise.
    """
    found: list[Block] = []
    opened: list[tuple[str, tuple[int, ...], int]] = []
    parts: list[str] = []
    noise: tuple[int, ...] = ()
    region, regions, links, linked, own = 0, 0, 0, 0, False

    def close() -> None:
        nonlocal linked, own
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, bool(noise) or own, region, noise + (-1,) * own,
                               any(o[0] in ("article", "main") for o in opened), any(o[0] in ("ul", "ol", "dl") for o in opened)))
        parts.clear()
        linked, own = 0, False

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if token["end"] else 1
        if name in INLINE or name == "br":
            continue
        close()
        links = 0
        if name in ENCLOSING and token["end"]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == name:
                    _, noise, region = opened[k]
                    del opened[k:]
                    break
            continue
        if token["end"]:
            continue
        marks = {mark for names in NAMES.findall(token["more"]) for mark in "".join(names).lower().split()}
        marked = (name in NOISE or any(map(is_noise_name, marks))
                  or not region and (name == "header" or any("header" in re.split("[_-]+", m) for m in marks)))
        if name in ("body", "html") or token.start() in cleared:
            marked = False
        if name not in ENCLOSING:
            own = marked
            continue
        opened.append((name, noise, region))
        if marked:
            loose = not region and (name == "form" or name not in NOISE and name != "header" and not COMMENT_NAMES & marks)
            noise += (token.start() if loose else -1,)
        if name in ("article", "main") and not noise:
            regions += 1
            region = regions
    if at < len(html):
        parts.append(html[at:])
    close()
    return found


def main_text(html: str | None) -> str:
    """The main text of one page: its good blocks, joined by spaces."""
    found = blocks(html or "")
    if cleared := _enclosing(found):
        found = blocks(html or "", cleared)
    marked = any(b.region and not b.noise for b in found)
    for b in found:
        # A paragraph of an article may be one link; a list of links is a menu.
        if b.noise or marked and not b.region or b.is_linked() and (b.listed or not b.region):
            b.good = False
        elif b.is_prose():
            b.good = True
    for region in {b.region for b in found}:
        own = [b for b in found if b.region == region and not (region and b.noise)]
        before, ahead = _nearest(own), _nearest(own[::-1])[::-1]
        for b, (far, good), (far_ahead, good_ahead) in zip(own, before, ahead):
            if b.good is None:
                b.good = good if far < far_ahead else good_ahead if far_ahead < far else good or good_ahead
    return " ".join(b.text for b in found if b.good)


def _enclosing(found: list[Block]) -> frozenset[int]:
    """Noise elements that hold the only article or, with several blocks, most of the good text."""
    open_to = [b for b in found if -1 not in b.within]
    prose = [b for b in open_to if b.is_prose()]
    if any(b.region and not b.noise for b in prose):
        return frozenset()
    count = Counter(k for b in open_to for k in b.within)
    held: Counter = Counter()
    for b in prose:
        for k in b.within:
            held[k] += len(b.text)
    articles = {k for b in prose if b.article for k in b.within}
    total = sum(len(b.text) for b in prose)
    return frozenset(k for k, n in held.items() if k in articles or count[k] > 1 and 2 * n > total)


def _nearest(own: list[Block]) -> list[tuple[float, bool]]:
    """For each block, how far back the last decided one is, and its decision; good if there is none."""
    out, far, good = [], float("inf"), True
    for b in own:
        out.append((far, good))
        far, good = (1, b.good) if b.good is not None else (far + 1, good)
    return out


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Columns ``id`` and ``text``, one row per row of ``pages``; the text is empty if a page has none.

    A null page counts as an empty one.  Character references are decoded, and
    white space inside a block becomes one space.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{html_col}`").alias("html"))

    def run(batches):
        for batch in batches:
            texts = [main_text(h).encode("utf-8", "replace").decode() for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.transform(map_batches, run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
