import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.operators import rental as rental_ops
from tillframe import schemas
from tillframe.operators import hierarchy, maintenance, rental
from tillframe.operators.sequence import number_rows
from tillframe.sources import writers
from tillframe.sources.files import CSV_WRITE
from tillframe.streaming.incremental import run_raw_sales_to_silver

UTC = dt.timezone.utc


def test_tree_paths_skip_orphans_and_cycles(spark, tmp_path):
    nodes = spark.createDataFrame(
        [(1, None, "Home"), (2, 1, "Kitchen"), (3, 2, "Pans"), (4, None, "Garden"),
         (5, 99, "Orphan"), (6, 7, "CycleA"), (7, 6, "CycleB")],
        "id bigint, parent_id bigint, name string")
    out = {r.id: (r.depth, r.path) for r in hierarchy.hierarchy_paths(spark, nodes, str(tmp_path / "t")).collect()}
    assert out == {1: (0, "Home"), 2: (1, "Home > Kitchen"), 3: (2, "Home > Kitchen > Pans"), 4: (0, "Garden")}


def test_streaming_restart_processes_each_file_once(spark, tmp_path):
    landing, silver, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "ckpt"))
    schema = "CustomerId string, PurchaseDate string, Product string, Price string, ds string"
    day1 = spark.createDataFrame([("1", "2022-9-1", "TV", "10$", "2022-09-01")], schema)
    day2 = spark.createDataFrame([("2", "2022/9/2", "Phone", "USD 5", "2022-09-02"),
                                  ("3", "2022-Sep-02", " tv", "1,50", "2022-09-02")], schema)
    day1.write.partitionBy("ds").options(**CSV_WRITE).csv(landing)
    run_raw_sales_to_silver(spark, landing, silver, ckpt)
    day2.write.mode("append").partitionBy("ds").options(**CSV_WRITE).csv(landing)
    run_raw_sales_to_silver(spark, landing, silver, ckpt)
    run_raw_sales_to_silver(spark, landing, silver, ckpt)
    rows = sorted(spark.read.parquet(silver).select("client_id", "price").collect())
    assert [(r.client_id, r.price) for r in rows] == [(1, 10.0), (2, 5.0), (3, 150.0)]


def test_replace_partitions_empties_chosen_day_and_keeps_others(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "v string, ds string"
    writers.write_partitioned(spark.createDataFrame([("old", "d1"), ("old", "d2"), ("old", "d3")], schema), path, "ds")
    keep = os.path.join(path, "ds=d3")
    before = {f: open(os.path.join(keep, f), "rb").read() for f in os.listdir(keep)}
    writers.replace_partitions(spark, spark.createDataFrame([("new", "d1")], schema), path, "ds", ["d1", "d2"])
    got = sorted((r.v, r.ds) for r in spark.read.schema("v string, ds string").parquet(path).collect())
    assert got == [("new", "d1"), ("old", "d3")]
    assert {f: open(os.path.join(keep, f), "rb").read() for f in os.listdir(keep)} == before


def test_batches_are_accepted_or_rejected_whole(spark, tmp_path):
    path = str(tmp_path / "sales")
    sch = "client string, price int"
    spark.createDataFrame([("a", 1, "start")], sch + ", batch string").write.partitionBy("batch").parquet(path)
    rows = spark.createDataFrame([("b", 0), ("c", None), ("d", 5), ("e", -1)], sch)
    batch = F.when(F.col("client") < "d", "m1").otherwise("m2")
    for _ in range(2):  # a repeated run appends nothing twice
        maintenance.append_batches(path, str(tmp_path / "report"), rows, batch, F.col("price") < 0)
    report = spark.read.parquet(str(tmp_path / "report")).orderBy("batch").collect()
    assert [(r["batch"], r["accepted"], r["bad_rows"]) for r in report] == [("m1", True, 0), ("m2", False, 1)]
    assert sorted(r.client for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_audit_ids_continue_across_batches(spark, tmp_path):
    sch = "client string, purchase_date date, product string, price int"
    b1 = spark.createDataFrame([("a", None, "x", 1), (None, None, "y", 2)], sch)
    b2 = spark.createDataFrame([("c", None, "z", 3)], sch)
    s, a = str(tmp_path / "s"), str(tmp_path / "a")
    first = maintenance.record_sales(spark, s, a, b1, "2023-01-01 00:00:00", "1").collect()
    second = maintenance.record_sales(spark, s, a, b2, "2023-01-02 00:00:00", "2").collect()
    assert sorted(r.audit_id for r in first) == [1, 2] and [r.audit_id for r in second] == [3]
    assert {r.log_description for r in first} == {"A new sale has been recorded for x by client a", None}


def test_a_batch_is_recorded_once_however_often_it_is_tried(spark, tmp_path, monkeypatch):
    """The first try fails between the sales and their audit rows."""
    batch = spark.createDataFrame([("a", None, "x", 1), ("b", None, "y", 2)], "client string, purchase_date date, product string, price int")
    s, a = str(tmp_path / "s"), str(tmp_path / "a")
    with monkeypatch.context() as patched:
        patched.setattr(maintenance, "audit_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintenance.record_sales(spark, s, a, batch, "2023-01-01 00:00:00", "b1")
    for _ in range(2):
        found = maintenance.record_sales(spark, s, a, batch, "2023-01-01 00:00:00", "b1")
        assert sorted(r.audit_id for r in found.collect()) == [1, 2]
        assert spark.read.parquet(s).count() == spark.read.parquet(a).count() == 2


def test_tables_of_a_release_switch_together(spark, tmp_path):
    for version in (1, 2):
        one = spark.createDataFrame([(version,)], "v int")
        writers.publish_tables(spark, {"film": one, "copy": one}, str(tmp_path), "made_up_release")
        assert {name: df.first().v for name, df in writers.read_release(spark, "made_up_release").items()} \
            == {"film": version, "copy": version}
    spark.sql("DROP TABLE made_up_release")


def test_stamp_applies_even_without_value_change(spark):
    t0 = dt.datetime(2022, 1, 1, tzinfo=UTC)
    film = spark.createDataFrame([(1, Decimal("0.99"), t0), (2, Decimal("2.99"), t0)],
                                 "film_id bigint, rental_rate decimal(4,2), last_update timestamp")
    changes = spark.createDataFrame([(1, Decimal("0.99"))], "film_id bigint, rental_rate decimal(4,2)")
    out = {r.film_id: r.last_update for r in maintenance.update_and_stamp(film, changes, "film_id", "2022-09-01 00:00:00").collect()}
    assert out[1] != out[2]
    assert out[2] == t0.astimezone().replace(tzinfo=None) or out[2] == dt.datetime(2022, 1, 1)


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, "T", None, 1, None)],
                                  "film_id bigint, title string, description string, language_id int, length smallint")
    row = maintenance.apply_defaults(batch, schemas.FILM, schemas.FILM_DEFAULTS, at="2022-09-01 00:00:00").first()
    assert row.description is None and row.length is None
    assert row.rental_duration == 3 and row.rental_rate == Decimal("4.99") and row.rating == "G"
    assert row.release_year is None and row.special_features is None


def test_purge_keeps_undated_and_cutoff_rows(spark):
    df = spark.createDataFrame([(None,), (dt.date(2022, 1, 1),), (dt.date(2021, 12, 31),)], "d date")
    assert sorted(maintenance.purge_before(df, "d", "2022-01-01").collect(), key=str) == sorted(
        [T.Row(d=None), T.Row(d=dt.date(2022, 1, 1))], key=str)


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "k string, v int")
    assert number_rows(df, [F.col("v").asc()], ["k"], "n").count() == 0


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_balance_late_fee_and_payments(spark):
    film = spark.createDataFrame([(1, Decimal("2.99"), 3)], "film_id bigint, rental_rate decimal(4,2), rental_duration smallint")
    inv = spark.createDataFrame([(10, 1)], "inventory_id bigint, film_id bigint")
    rent = spark.createDataFrame([(100, _ts(2022, 5, 1, 23), 10, 7, _ts(2022, 5, 6, 1)),
                                  (101, _ts(2022, 6, 1), 10, 7, None),
                                  (102, _ts(2022, 7, 2), 10, 8, None)],
                                 "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp")
    pay = spark.createDataFrame([(1, 7, 100, Decimal("1.00"), _ts(2022, 5, 7))],
                                "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp")
    out = {r.customer_id: r.balance for r in rental.customer_balance(rent, inv, film, pay, "2022-07-01 00:00:00").collect()}
    # 2.99 + 2 late days, plus an open rental at 2.99, less 1.00 paid.
    assert out == {7: Decimal("6.98"), 8: Decimal("0.00")}


def test_rewards_limits_are_strict(spark):
    rows = [(i, 1, Decimal("5.00"), _ts(2022, 5, 10)) for i in range(4)]
    rows += [(10 + i, 2, Decimal("5.01"), _ts(2022, 5, 31, 23, 59)) for i in range(4)]
    pay = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp")
    out = rental.rewards_report(pay, min_count=3, min_amount="20.00", as_of="2022-08-15").collect()
    assert [r.customer_id for r in out] == [2]


def test_conform_rounds_before_integer_casts(spark):
    batch = spark.createDataFrame([("a", 99.99), ("b", 99.4)], "client string, price double")
    schema = T.StructType([T.StructField("client", T.StringType()), T.StructField("price", T.IntegerType())])
    assert [r.price for r in maintenance.conform(batch, schema).orderBy("client").collect()] == [100, 99]


def test_deep_tree_keeps_whole_paths_and_visits_an_id_once(spark, tmp_path):
    nodes = spark.createDataFrame([(1, None, "A" * 300), (2, 1, "B" * 300), (3, 2, "C"), (1, 3, "again")],
                                  "id bigint, parent_id bigint, name string")
    out = {r.id: r.path for r in hierarchy.hierarchy_paths(spark, nodes, str(tmp_path / "t")).collect()}
    assert out == {1: "A" * 300, 2: "A" * 300 + " > " + "B" * 300, 3: "A" * 300 + " > " + "B" * 300 + " > C"}


def test_path_of_a_long_chain_takes_few_rounds(spark, tmp_path):
    """1,000 nodes in a chain, beside a cycle and a node under it."""
    nodes = spark.range(1000).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"), F.col("id").cast("string").alias("name"))
    cycle = spark.createDataFrame([(2000, 2001, "a"), (2001, 2000, "b"), (2002, 2000, "c")], "id long, parent_id long, name string")
    out = hierarchy.hierarchy_paths(spark, nodes.union(cycle), str(tmp_path / "t"), sep="/")
    assert {r.id: (r.depth, r.path) for r in out.collect()} == {n: (n, "/".join(map(str, range(n + 1)))) for n in range(1000)}
    assert len(list((tmp_path / "t" / "done").glob("round=*"))) <= 12


def test_feed_pages_until_not_found():
    from tillframe.sources.feed import fetch_day
    pages = [p for p, _ in fetch_day(lambda day, page: (200, "[]") if page <= 100_001 else (404, ""), "2022-01-01")]
    assert len(pages) == 100_001


def test_search_words_are_split_before_they_are_lowered(spark):
    from tillframe.functions.text import words
    row = spark.createDataFrame([("\u0130zmir Bay",)], "t string").select(words(F.col("t")).alias("w")).first()
    assert len(row.w) == 2 and row.w[0].endswith("zmir")


def test_categories_of_one_name_stay_apart(spark):
    make = spark.createDataFrame
    info = rental_ops.actor_info(
        make([(1, "A", "B")], "actor_id long, first_name string, last_name string"),
        make([(1, 1), (1, 2)], "actor_id long, film_id long"), make([(1, 1), (2, 2)], "film_id long, category_id long"),
        make([(1, "X"), (2, "X")], "category_id long, name string"), make([(1, "T1"), (2, "T2")], "film_id long, title string"))
    assert info.first().film_info == "X: T1, X: T2"


def test_export_keeps_times_in_a_clock_change(spark):
    from tillframe.sources.export import to_export_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP '2022-03-13 02:30:00 UTC' AS t UNION ALL SELECT TIMESTAMP '2022-03-13 02:30:00.25 UTC'")
        assert {r.t for r in to_export_text(times).collect()} == {"2022-03-13 02:30:00+00", "2022-03-13 02:30:00.25+00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
