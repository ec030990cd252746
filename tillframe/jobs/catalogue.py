"""Film catalogue jobs: search terms, text search, export round trip, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.functions.text import STOP_WORDS
from tillframe.operators import search
from tillframe.sources import export, writers
from tillframe.sources.documents import parse_documents
from tillframe.sources.tables import read_table
from tillframe.storage import new_run_dir

# Words searched for by the standing text query.
SEARCH_WORDS = ["ghost", "lighthouse"]


def film_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and store each film's search terms."""
    path = new_run_dir(spark, "film_terms")
    writers.replace_table(search.film_terms(read_table(spark, data_dir, "film")), path)
    return spark.read.parquet(path)


def film_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose title or description holds every search word."""
    return search.text_search(read_table(spark, data_dir, "film"), SEARCH_WORDS)


def film_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the film table as database-style CSV and load it back with its types."""
    path = new_run_dir(spark, "film_export")
    export.write_export(read_table(spark, data_dir, "film").select(*schemas.FILM_COLUMNS), path)
    return export.read_export(spark, path, schemas.FILM)


def load_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event properties as queryable JSON documents; invalid JSON is set aside.

    Returns the stored documents: ``event_id, last_updated, doc`` (VARIANT).
    """
    root = new_run_dir(spark, "json_documents")
    events = read_table(spark, data_dir, "events").select(
        "event_id", F.col("ts").alias("last_updated"), "props")
    parsed, rejected = parse_documents(events, "props", "doc")
    writers.replace_table(parsed, f"{root}/documents")
    writers.replace_table(rejected, f"{root}/rejected")
    return spark.read.parquet(f"{root}/documents")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), compared with the jobs by the tests.

_STOP = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
_WORDS = "'[\\p{L}\\p{Nd}]+'"

FILM_SEARCH_TERMS_SQL = f"""
SELECT film_id, list_sort(list_distinct(list_filter(
         list_concat(regexp_extract_all(lower(title), {_WORDS}),
                     coalesce(regexp_extract_all(lower(description), {_WORDS}), [])),
         lambda x: NOT list_contains({_STOP}, x)))) AS terms
FROM film
"""

FILM_TEXT_SEARCH_SQL = f"""
SELECT f.film_id, f.title FROM film f JOIN ({FILM_SEARCH_TERMS_SQL}) t ON t.film_id = f.film_id
WHERE list_has_all(t.terms, {[w.lower() for w in SEARCH_WORDS]})
"""

FILM_EXPORT_RELOAD_SQL = "SELECT * FROM film"
