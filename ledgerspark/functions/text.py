"""Character trigrams for fuzzy matching.

A string's trigrams: lower-case it, pad with two spaces in front and one
behind, and take every 3-character window as a distinct set.  Similarity is
the Jaccard index of two such sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams_py(text: str) -> list[str]:
    """Trigram set of a literal (used for the query side)."""
    s = "  " + text.lower() + " "
    return sorted({s[i:i + 3] for i in range(len(s) - 2)})


def trigrams(c: Column) -> Column:
    """Distinct trigrams of a string column, computed inside the row."""
    s = F.concat(F.lit("  "), F.lower(c), F.lit(" "))
    n = F.length(s) - 2
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(s, i, 3)))


def trigram_similarity(c: Column, text: str) -> Column:
    """Jaccard similarity of a column's trigrams with those of ``text``."""
    q = F.array(*[F.lit(t) for t in trigrams_py(text)]).cast("array<string>")
    a = trigrams(c)
    return (F.size(F.array_intersect(a, q)) / F.size(F.array_union(a, q))).cast("double")
