"""ERP field rules on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.sources import fields as fx


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_amount_rule(spark):
    got = _one(spark, ["500.00 Cr", " 12.00 ", "1,000.00", "", None, "14.00 Dr", "-3", "12 cr", "abc"], fx.amount)
    assert got == [Decimal("-500.0000"), Decimal("12.0000"), Decimal("0.0000"), Decimal("0.0000"),
                   Decimal("0.0000"), Decimal("14.0000"), Decimal("-3.0000"), Decimal("0.0000"), Decimal("0.0000")]


def test_unreadable_amounts_are_flagged(spark):
    got = _one(spark, ["1,000.00", "", None, "5 Cr", "x"], fx.amount_unreadable)
    assert got == [True, False, False, False, True]


def test_date_rule(spark):
    got = _one(spark, ["20250927", "2025-09-27", "20250230", "20250927T10", None, " 20240101 "], fx.date)
    assert got == [dt.date(2025, 9, 27), None, None, dt.date(2025, 9, 27), None, dt.date(2024, 1, 1)]


def test_boolean_rule(spark):
    assert _one(spark, ["Yes", " yes ", "YES", "No", "Y", None], fx.boolean) == [True, True, True, False, False, False]


def test_integer_rule(spark):
    got = _one(spark, ["42", " 7 ", "", None, "4.5", "abc"], lambda c: fx.integer(c))
    assert got == [42, 7, 0, 0, None, None]


def test_quantity_and_rate(spark):
    assert _one(spark, [" 462 Mtr", "-10 Kgs", "", "x Nos"], fx.quantity) == [
        Decimal("462.0000"), Decimal("-10.0000"), Decimal("0.0000"), Decimal("0.0000")]
    assert _one(spark, ["107.50/Nos", "", "12"], fx.rate) == [Decimal("107.5000"), Decimal("0.0000"),
                                                              Decimal("12.0000")]


def test_tax_rate_zero_is_null(spark):
    assert _one(spark, ["0", "", "18", "x"], fx.tax_rate) == [None, None, Decimal("18.00"), None]


def test_xml_unescape(spark):
    assert _one(spark, ["A &amp; B", "&lt;x&gt;", "&#8387;5"], fx.xml_unescape) == ["A & B", "<x>", "⃃5"]


def test_normalize_fields_types_and_warns(spark):
    df = spark.createDataFrame([("k", "1,000.00", "20250401", "Yes")], "key string, amt string, d string, b string")
    row = fx.normalize_fields(df, {"amount": ("amount", "amt"), "date": ("date", "d"),
                                   "flag": ("boolean", "b")}).collect()[0]
    assert (row.key, row.amount, row.date, row.flag) == ("k", Decimal("0.0000"), dt.date(2025, 4, 1), True)
    assert row.parse_warnings == ["unreadable amount in amt"]


def _random_texts(n: int, seed: int = 7) -> list[str]:
    """Made-up amount, date and flag texts mixing digits, signs, spaces, suffixes and junk."""
    import random
    rnd = random.Random(seed)
    parts = ["1", "0", "12", "007", "3.5", ".25", "1,000", "-", "+", " ", "  ", "Cr", "Dr", "cr", "e3",
             "abc", "Yes", "yes", "NO", "2025", "0230", "1231", "\t", "/Nos", " Kgs", "99999999999999", "1e2"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 4))) for _ in range(n)]


def test_field_rules_agree_with_plain_python(spark):
    from . import brute_force as B
    texts = _random_texts(3000) + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    rows = df.select("i", fx.amount(F.col("raw")).alias("a"), fx.date(F.col("raw")).alias("d"),
                     fx.boolean(F.col("raw")).alias("b"), fx.quantity(F.col("raw")).alias("q"),
                     fx.rate(F.col("raw")).alias("r")).collect()
    for row in rows:
        t = texts[row.i]
        expected_amount = B.amount(t)
        if abs(expected_amount) >= Decimal("1e14"):
            expected_amount = Decimal("0.0000")
        assert row.a == expected_amount, (t, row.a)
        assert row.d == B.date(t), (t, row.d)
        assert row.b == B.boolean(t), (t, row.b)
        q = B.quantity(t)
        assert row.q == (q if abs(q) < Decimal("1e14") else Decimal("0.0000")), (t, row.q)
        r = B.rate(t)
        assert row.r == (r if abs(r) < Decimal("1e14") else Decimal("0.0000")), (t, row.r)
