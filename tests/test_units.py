"""Operators on small books built in the tests, with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

from ledgerspark.functions.text import trigrams_py
from ledgerspark.operators import hierarchy, name_repair, search


def test_group_hierarchy_deep_chain_cycle_and_broken_parent(spark):
    rows = [("g0", "Co", 1, "Root", "Primary")]
    rows += [(f"g{i}", "Co", 1, f"L{i}", "Root" if i == 1 else f"L{i - 1}") for i in range(1, 41)]
    rows += [("x1", "Co", 1, "X1", "X2"), ("x2", "Co", 1, "X2", "X1"), ("x3", "Co", 1, "X3", "X1"),
             ("b1", "Co", 1, "B1", "Nowhere"), ("b2", "Co", 1, "B2", "B1")]
    groups = spark.createDataFrame(rows, "guid string, company string, alter_id long, name string, parent string")
    got = {r.guid: r for r in hierarchy.group_hierarchy(groups).collect()}
    assert got["g0"].root == "Root" and got["g0"].depth == 0
    assert got["g40"].root == "Root" and got["g40"].depth == 40 and not got["g40"].cyclic
    assert all(got[g].cyclic and got[g].root is None for g in ("x1", "x2", "x3"))
    assert got["b1"].broken and got["b2"].broken and got["b2"].root is None and got["b2"].depth == 1


def test_adhoc_sql_refuses_statements_and_caps_rows(spark):
    import pytest
    from pyspark.errors import ParseException
    from ledgerspark.operators import views
    spark.range(10000).createOrReplaceTempView("numbers_for_test")
    assert views.adhoc_sql(spark, "SELECT * FROM numbers_for_test", limit=10**6).count() == 5000
    with pytest.raises(ParseException):
        views.adhoc_sql(spark, "DROP TABLE numbers_for_test")


def test_next_pages_give_every_row_once_whatever_ties_and_nulls(spark):
    from ledgerspark.operators import views
    days = [None, None, "2025-04-01", "2025-04-01", "2025-04-01", "2025-04-02", "2025-04-03"]
    rows = [(day, company, f"g{k // 3}", k % 2) for k, day in enumerate(days) for company in (None, "A", "A")]
    view = spark.createDataFrame(rows, "date string, company string, guid string, extra int").repartition(3)
    for limit in (1, 4, 100):
        end, shown = None, []
        while page := (df := views.next_page(view, end, limit)).collect():
            assert len(page) <= limit
            shown += map(tuple, page)
            end = views.page_end(df, end)
        assert sorted(map(repr, shown)) == sorted(map(repr, rows))
        assert [(r[0] or "", r[1] or "", r[2]) for r in shown] == sorted((r[0] or "", r[1] or "", r[2]) for r in rows)


def test_unknown_names_meet_every_ledger_of_their_company_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(name_repair, "BLOCK_NAMES", 7)
    ledgers = [("Co", f"{a} {b} Stores") for a in ("Om", "Jai", "Shree", "Amrut", "Indus") for b in ("Steel", "Paper", "Tools", "Zinc")]
    ledgers += [("Other", "Om Steel Traders"), ("Co", "om steel stores"), ("Co", None), (None, "Om Steel Store")]
    used = [("Co", f"{a} {b} Store", 2) for a in ("Om", "Jay", "Shri", "Kiran") for b in ("Steel", "Papers", "Tool")]
    used += [("Co", "Om Steel Stores", 1), ("Co", "xyz", 3), ("Empty", "Om Steel Store", 4), (None, "Om Steel Store", 5)]
    got = name_repair.match_orphan_names(spark.createDataFrame(used, "company string, name string, uses long"),
                                         spark.createDataFrame(ledgers, "company string, name string"))

    def closest(company, name):
        grams, found = set(trigrams_py(name)), []
        for other, ledger in ledgers:
            if ledger is not None and other == company is not None:
                theirs = set(trigrams_py(ledger))
                found.append((-len(grams & theirs) / len(grams | theirs), ledger))
        best = min(found, default=(0, None))
        return (best[1], -best[0]) if -best[0] > 0.3 else (None, None)

    expected = {(c, n, uses, *closest(c, n)) for c, n, uses in used if c is None or (c, n) not in ledgers}
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(expected) == 15 and set(rows) == expected
