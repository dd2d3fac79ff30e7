"""ERP field rules, as column expressions over raw text.

The same rules apply to XML and JSON exports, so each job extracts raw
strings first and types them here:

* amount: strip whitespace; a trailing ``Cr`` negates and a trailing ``Dr``
  is dropped (case-sensitive); blank or unreadable text is 0.
* date: the first 8 characters as ``YYYYMMDD``; anything else is null.
* boolean: ``yes`` in any case after stripping; anything else is false.
* integer: an optional sign and digits; absent means the default.
* quantity: the first whitespace-separated token; rate: the text before ``/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
RATE = "decimal(6,2)"
# Numeric character references that some ERP versions emit for new currency
# signs, with the characters they stand for (U+20C3 and U+20C1).
CURRENCY_ENTITIES = {"&#8387;": "⃃", "&#8385;": "⃁"}


def strip(c: Column) -> Column:
    """Remove surrounding whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def present(c: Column) -> Column:
    """Text with at least one character (XML empty elements read as '')."""
    return c.isNotNull() & (F.length(c) > 0)


def text(child: Column, attribute: Column | None = None, default=None) -> Column:
    """Child text, else the attribute, else ``default``; empty text counts as absent."""
    parts = [F.when(present(child), child)]
    if attribute is not None:
        parts.append(F.when(present(attribute), attribute))
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def optional_text(c: Column) -> Column:
    """Empty text is null."""
    return F.when(present(c), c)


def _amount_number(raw: Column) -> Column:
    s = strip(raw)
    neg = s.endswith("Cr")
    body = F.when(neg | s.endswith("Dr"), strip(s.substr(F.lit(1), F.length(s) - 2)))
    body = F.coalesce(body, s)
    num = body.try_cast(MONEY)
    return F.when(neg, -num).otherwise(num)


def amount(raw: Column) -> Column:
    """Signed amount by the ERP rule; blank or unreadable is 0."""
    return F.coalesce(_amount_number(raw), F.lit(0).cast(MONEY))


def amount_unreadable(raw: Column) -> Column:
    """True when non-blank text could not be read as an amount (it was taken as 0)."""
    return raw.isNotNull() & F.regexp_like(raw, F.lit(r"\S")) & _amount_number(raw).isNull()


def optional_amount(raw: Column) -> Column:
    """As :func:`amount`, but 0, blank and unreadable are null."""
    a = amount(raw)
    return F.when(a != 0, a)


def date(raw: Column) -> Column:
    """First 8 characters as YYYYMMDD; invalid is null."""
    s = F.substring(strip(raw), 1, 8)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def valid_date(raw: Column) -> Column:
    return date(raw).isNotNull()


def boolean(raw: Column) -> Column:
    return F.coalesce(F.lower(strip(raw)) == "yes", F.lit(False))


def is_integer(raw: Column) -> Column:
    return F.coalesce(strip(raw).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def integer(raw: Column, default=0, kind: str = "long") -> Column:
    """Integer text; absent or empty gives ``default``; unreadable gives null."""
    s = strip(raw)
    return (F.when(~present(raw), F.lit(default).cast(kind))
            .when(is_integer(raw), s.try_cast(kind)))


def integer_or_default(raw: Column, default=0, kind: str = "int") -> Column:
    """Integer text, with ``default`` for absent, empty and unreadable text."""
    return F.coalesce(F.when(is_integer(raw), strip(raw).try_cast(kind)), F.lit(default).cast(kind))


def quantity(raw: Column) -> Column:
    """First whitespace-separated token as a number; 0 when unreadable."""
    first = F.split(strip(raw), r"\s+").getItem(0)
    return F.coalesce(first.try_cast(MONEY), F.lit(0).cast(MONEY))


def rate(raw: Column) -> Column:
    """Text before '/' as a number; 0 when unreadable."""
    before = strip(F.split(strip(raw), "/").getItem(0))
    return F.coalesce(before.try_cast(MONEY), F.lit(0).cast(MONEY))


def tax_rate(raw: Column) -> Column:
    """A number, null when 0, blank or unreadable."""
    a = amount(raw)
    return F.when(a != 0, a.cast(RATE))


def xml_unescape(c: Column) -> Column:
    """Decode the predefined XML entities (and the known currency references)."""
    out = c
    for ent, ch in CURRENCY_ENTITIES.items():
        out = F.replace(out, F.lit(ent), F.lit(ch))
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


# Field kinds understood by normalize_fields, each a function of the raw text.
RULES = {
    "text": lambda c: c,
    "optional_text": optional_text,
    "amount": amount,
    "optional_amount": optional_amount,
    "date": date,
    "boolean": boolean,
    "integer": integer,
    "quantity": quantity,
    "rate": rate,
    "tax_rate": tax_rate,
}


def normalize_fields(df, spec: dict):
    """Type raw text columns in one projection, by rule.

    ``spec`` maps an output column to ``(rule, source column)`` or
    ``(rule, source column, default)``; rules are the keys of ``RULES``.
    Columns not in the spec are kept.  A ``parse_warnings`` array names every
    amount that was present but unreadable (and so taken as 0).
    """
    cols, warnings = [], []
    for out, item in spec.items():
        rule, source = item[0], F.col(item[1])
        value = RULES[rule](source)
        if len(item) > 2:
            value = F.coalesce(value, F.lit(item[2]))
        cols.append(value.alias(out))
        if rule in ("amount", "optional_amount"):
            warnings.append(F.when(amount_unreadable(source), F.lit(f"unreadable amount in {item[1]}")))
    keep = [c for c in df.columns if c not in spec]
    warn = F.filter(F.array(*warnings), lambda x: x.isNotNull()) if warnings else F.array().cast("array<string>")
    return df.select(*keep, *cols, warn.alias("parse_warnings"))
