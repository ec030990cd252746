"""Full-text search over films: stored search terms and all-words queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.text import search_terms


def film_terms(film: DataFrame) -> DataFrame:
    """``film_id, terms``: distinct non-stop words of title and description."""
    return film.select("film_id", search_terms(F.col("title"), F.col("description")).alias("terms"))


def matching(terms: DataFrame, query: list[str], terms_col: str = "terms") -> DataFrame:
    """Rows whose terms contain every query word (case-insensitive, whole words).

    An empty query matches nothing.
    """
    words = [w.lower() for w in query]
    if not words:
        return terms.limit(0)
    wanted = F.array(*[F.lit(w) for w in words])
    return terms.filter(F.forall(wanted, lambda w: F.array_contains(F.col(terms_col), w)))


def text_search(film: DataFrame, query: list[str]) -> DataFrame:
    """``film_id, title`` of films whose text holds every query word."""
    found = matching(film_terms(film), query)
    return film.select("film_id", "title").join(found.select("film_id"), "film_id", "left_semi")
