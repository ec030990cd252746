"""Text functions: re-casing and search-term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words dropped from film search terms.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in",
              "is", "it", "of", "on", "or", "the", "to", "under", "who", "with"]

# A word is a maximal run of letters or decimal digits, in any script.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def capitalize(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased (unlike ``initcap``,
    which re-cases every word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def words(c: Column) -> Column:
    """Lower-cased words of a text column; NULL text gives an empty array."""
    return F.coalesce(F.transform(F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0), F.lower),
                      F.array().cast("array<string>"))


def search_terms(*cols: Column) -> Column:
    """Distinct non-stop words of the given columns, sorted by code point.

    No stemming is applied: ``ghosts`` and ``ghost`` are different terms.
    """
    all_words = F.concat(*[words(c) for c in cols])
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.array_sort(F.array_except(all_words, stop))
