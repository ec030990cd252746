import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tillframe.functions.cleaning import clean_price, parse_dirty_date, split_full_name
from tillframe.functions.dates import age_years
from tillframe.jobs import layers as jobs
from tillframe.plans import layers


def test_dirty_dates(spark):
    rows = [("2022-Sep-1",), ("2022-SEP-01",), ("2022-9-1",), ("2022/09/01",), ("01.09.2022",),
            (" 2022-9-1",), ("2022-9-1\n",), (None,), ("2022-9-1 ",)]
    df = spark.createDataFrame(rows, "d string").select(parse_dirty_date("d").alias("v"))
    got = [r.v for r in df.collect()]
    assert got[:4] == [dt.date(2022, 9, 1)] * 4
    assert got[4:] == [None] * 5


@pytest.mark.parametrize("bad", ["2022-02-30", "2022-Foo-1", "2022/13/1"])
def test_dirty_date_impossible_fails_when_strict(spark, bad):
    df = spark.createDataFrame([(bad,)], "d string")
    with pytest.raises(Exception):
        df.select(parse_dirty_date("d")).collect()
    assert df.select(parse_dirty_date("d", strict=False).alias("v")).first().v is None


def test_prices(spark):
    df = spark.createDataFrame([("12$",), ("$1,200.50",), ("-3",), ("1,50",), ("1e3",), (None,)], "p string")
    assert [r.v for r in df.select(clean_price("p").alias("v")).collect()] == [12.0, 1200.5, 3.0, 150.0, 13.0, None]
    for bad in ["USD", "1.2.3"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "p string").select(clean_price("p")).collect()


def test_split_names(spark):
    df = spark.createDataFrame([("A B C",), ("A  B",)], "n string")
    first, last = split_full_name("n")
    assert [(r.f, r.l) for r in df.select(first.alias("f"), last.alias("l")).collect()] == [("A", "B"), ("A", "")]
    with pytest.raises(Exception):
        spark.createDataFrame([("A",)], "n string").select(*split_full_name("n")).collect()


def test_age_counts_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "b date, a date")
    assert df.select(age_years(F.col("b"), F.col("a")).alias("v")).first().v == 1


def test_newest_dump_is_by_date_not_text(spark):
    df = spark.createDataFrame([("1", "2022-08-9"), ("2", "2022-08-10"), ("3", "not-a-date")], "Id string, dump_dir string")
    assert [r.Id for r in layers.newest_dump(df).collect()] == ["2"]
    with pytest.raises(Exception):
        layers.newest_dump(df.filter("Id = '3'")).collect()


def test_enrichment_kinds(spark):
    # Made-up customers and profiles for the test.
    customers = spark.createDataFrame(
        [(1, "", "Lee", "a@x", dt.date(2020, 1, 1), "Ohio"), (2, "Bo", "Ray", "b@x", None, None)],
        "client_id bigint, first_name string, last_name string, email string, registration_date date, state string")
    profiles = spark.createDataFrame([("a@x", "Ann", "Lee", "555", dt.date(1990, 1, 1), "Utah")],
                                     "email string, first_name string, last_name string, phone_number string, birth_date date, state string")
    gold = layers.gold_user_profiles(customers, profiles).collect()
    assert [(r.client_id, r.state, r.first_name) for r in gold] == [(1, "Utah", "Ann")]
    filled = sorted(layers.gold_profiles_filled(customers, profiles).collect())
    assert [(r.client_id, r.first_name, r.state) for r in filled] == [(1, "Ann", "Ohio"), (2, "Bo", None)]


@pytest.mark.parametrize("name", ["silver_sales", "silver_customers", "silver_user_profiles",
                                  "gold_user_profiles", "gold_profiles_filled", "raw_to_gold",
                                  "sales_by_state", "top_state", "state_product_age_sales",
                                  "daily_product_sales", "late_arrivals"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layer_jobs_match_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_" + folder)
    df = getattr(jobs, name)(spark, data)
    assert_same_rows(df, con, getattr(jobs, name.upper() + "_SQL"))


def test_flagship_is_not_empty(spark, sf001):
    assert jobs.sales_by_state(spark, sf001).count() > 0


def test_layers_rerun_gives_same_tables(spark, odd, tmp_path):
    from tillframe.sources.tables import read_table
    raw, dumps, profiles = (read_table(spark, odd, t) for t in ["raw_sales", "customer_dumps", "user_profiles"])
    out = str(tmp_path / "flow")
    first = rows_of_spark(layers.run_layers(spark, raw, dumps, profiles, out))
    sales_first = spark.read.parquet(out + "/silver/sales").count()
    second = rows_of_spark(layers.run_layers(spark, raw, dumps, profiles, out))
    assert first == second and spark.read.parquet(out + "/silver/sales").count() == sales_first == raw.count()


def test_bad_value_fails_before_the_table_is_touched(spark, tmp_path):
    schema = "CustomerId string, PurchaseDate string, Product string, Price string"
    path = str(tmp_path / "silver")
    good = spark.createDataFrame([("1", "2022-9-1", "TV", "10")], schema)
    layers.write_silver_sales(good, path)
    bad = spark.createDataFrame([("2", "2022-2-30", "TV", "10")], schema)
    with pytest.raises(Exception):
        layers.write_silver_sales(bad, path)
    assert [r.client_id for r in spark.read.parquet(path).collect()] == [1]


def test_failed_first_write_publishes_no_files(spark, tmp_path):
    import glob
    schema = "CustomerId string, PurchaseDate string, Product string, Price string"
    path = str(tmp_path / "fresh")
    bad = spark.createDataFrame([("1", "2022-9-1", "TV", "10"), ("x", "2022-9-1", "TV", "10")], schema)
    with pytest.raises(Exception):
        layers.write_silver_sales(bad, path)
    assert glob.glob(path + "/**/*.parquet", recursive=True) == []
