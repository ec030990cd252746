import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillframe.jobs import catalogue, layouts, quality
from tillframe.operators import maintenance, search
from tillframe.sources import export

CASES = [(quality, n) for n in ["constraint_report", "film_domain_violations",
                                 "purchase_record_violations", "duplicate_customer_ids",
                                 "films_still_referenced", "purge_old_sales"]]
CASES += [(catalogue, n) for n in ["film_search_terms", "film_text_search", "film_export_reload"]]
CASES += [(layouts, n) for n in ["sales_month_partitions", "sales_product_partitions",
                                  "read_sales_range", "cluster_purchases"]]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, module, name, folder):
    data = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_" + folder)
    assert_same_rows(getattr(module, name)(spark, data), con, getattr(module, name.upper() + "_SQL"))


def test_read_range_prunes_partitions(spark, sf001):
    df = layouts.read_sales_range(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "part_month" in plan
    partition_filter = plan.split("PartitionFilters: [")[1].split("], ")[0]
    assert set(re.findall(r"20[0-9]{2}-[0-9]{2}", partition_filter)) == {"2022-03", "2022-04"}


def test_search_is_whole_word_and_skips_stop_words(spark):
    film = spark.createDataFrame([(1, "GHOSTS BAY", "A ghost of the sea"), (2, "THE SEA", None)],
                                 "film_id bigint, title string, description string")
    terms = {r.film_id: r.terms for r in search.film_terms(film).collect()}
    assert terms[1] == ["bay", "ghost", "ghosts", "sea"] and terms[2] == ["sea"]
    assert [r.film_id for r in search.text_search(film, ["Ghost", "SEA"]).collect()] == [1]
    assert search.text_search(film, ["the", "of"]).count() == 0


def test_export_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up rows with the awkward values an export must survive.
    schema = "id bigint, t string, amount decimal(5,2), tags array<string>, ts timestamp"
    ts = dt.datetime(2022, 3, 4, 5, 6, 7, 500000, tzinfo=dt.timezone.utc)
    rows = [(1, None, None, None, None),
            (2, "", Decimal("1.50"), [], ts),
            (3, 'say "hi", then\nleave', Decimal("-2.00"), ["a", "b c", "", 'q"t', "NULL", "x,y", None], ts)]
    df = spark.createDataFrame(rows, schema)
    export.write_export(df, str(tmp_path / "e"))
    back = export.read_export(spark, str(tmp_path / "e"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_reload_fails_on_value_that_does_not_fit(spark, tmp_path):
    df = spark.createDataFrame([("1", "123.45")], "id string, amount string")
    export.write_export(df, str(tmp_path / "bad"))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(4, 2))])
    with pytest.raises(Exception):
        export.read_export(spark, str(tmp_path / "bad"), schema).collect()


def test_delete_refused_while_referenced(spark):
    film = spark.createDataFrame([(1,), (2,)], "film_id bigint")
    inv = spark.createDataFrame([(1,)], "film_id bigint")
    with pytest.raises(ValueError):
        maintenance.delete_unreferenced(film, film, "film_id", {"in_inventory": inv})
    left = maintenance.delete_unreferenced(film, film.filter("film_id = 2"), "film_id", {"in_inventory": inv})
    assert [r.film_id for r in left.collect()] == [1]


def test_json_documents_reject_invalid(spark, sf001):
    from tillframe.sources.documents import parse_documents
    df = spark.createDataFrame([(1, '{"k": 5}'), (2, "{oops"), (3, None)], "id int, text string")
    parsed, rejected = parse_documents(df, "text")
    assert [r.id for r in rejected.collect()] == [2]
    got = parsed.select("id", F.expr("variant_get(doc, '$.k', 'int')").alias("k")).orderBy("id").collect()
    assert [(r.id, r.k) for r in got] == [(1, 5), (3, None)]
    stored = catalogue.load_json_documents(spark, sf001)
    assert stored.count() == spark.read.parquet(sf001 + "/events.parquet").count()


def test_export_reload_is_strict_without_ansi(spark, tmp_path):
    df = spark.createDataFrame([("1", "123.45")], "id string, amount string")
    export.write_export(df, str(tmp_path / "bad"))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(4, 2))])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            export.read_export(spark, str(tmp_path / "bad"), schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_json_documents_round_trip_exactly(spark, odd):
    import json
    stored = catalogue.load_json_documents(spark, odd)
    got = {r.event_id: (json.loads(r.j) if r.j is not None else None)
           for r in stored.select("event_id", F.to_json("doc").alias("j")).collect()}
    source = spark.read.parquet(odd + "/events.parquet").select("event_id", "props").collect()
    want = {}
    for r in source:
        try:
            want[r.event_id] = json.loads(r.props) if r.props is not None else None
        except ValueError:
            continue  # invalid JSON is set aside, not stored
    assert got == want


def test_export_round_trip_of_bytes_and_padded_text(spark, tmp_path):
    # Made-up staff rows: a picture as bytes and a fixed-width name padded with blanks.
    df = spark.createDataFrame([(1, bytearray(b"\x89PNG\x00\xff"), "English             ", True),
                                (2, None, None, False)],
                               "staff_id int, picture binary, name string, active boolean")
    export.write_export(df, str(tmp_path / "staff"))
    text = "".join(open(f).read() for f in sorted((tmp_path / "staff").glob("*.csv")))
    assert "\\x89504e4700ff" in text and ",t" in text
    back = export.read_export(spark, str(tmp_path / "staff"), df.schema, padded=["name"])
    rows = {r.staff_id: r for r in back.collect()}
    assert bytes(rows[1].picture) == b"\x89PNG\x00\xff" and rows[1].name == "English" and rows[1].active is True
    assert rows[2].picture is None and rows[2].name is None and rows[2].active is False


def test_constraint_report_reads_each_table_once(spark, sf001):
    plan = quality.constraint_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    tables = len(quality.quality.RENTAL_NOT_NULL)
    assert plan.count("FileScan parquet") == tables


def test_clustered_files_are_skipped_by_client_and_by_date(spark, sf001):
    """The ranges kept in some 64 files leave few for one client, and few for one week."""
    import datetime as dt
    import glob
    import os

    import pyarrow.parquet as pq
    # At test size adaptive execution would merge all ranges into one file.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = layouts.cluster_purchases(spark, sf001)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    folder = os.path.dirname(df.inputFiles()[0].replace("file:", ""))
    files = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(folder, "*.parquet"))]

    def touched(column, low, high):
        """Share of the files whose range of a column meets one from low to high."""
        stats = [[m.row_group(g).column(m.schema.names.index(column)).statistics for g in range(m.num_row_groups)] for m in files]
        return sum(any(s.has_min_max and s.min <= high and low <= s.max for s in some) for some in stats) / len(files)

    rare = df.where("client IS NOT NULL").groupBy("client").count().orderBy("count", "client").limit(50).collect()
    assert len(files) > 40
    # Spark samples the bounds of the files, so single shares vary between runs; ordered by client alone, a week is in all.
    for shares in ([touched("client", r.client, r.client) for r in rare],
                   [touched("purchase_date", dt.date(2022, m, 1), dt.date(2022, m, 7)) for m in range(1, 13)]):
        assert sum(shares) / len(shares) < 0.35 and max(shares) < 0.5
    one = df.filter(F.col("client") == "Maren Olvik").count()
    assert one == spark.read.parquet(sf001 + "/purchases.parquet").filter(F.col("client") == "Maren Olvik").count()
