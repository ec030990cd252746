import os

import pytest
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.functions.sql import register_sql_functions
from tillframe.jobs import rental as rental_jobs
from tillframe.jobs import sales as sales_jobs
from tillframe.plans.layers import parse_dump_date
from tillframe.sources import files, landing
from tillframe.sources.tables import read_table


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "".join(r + "\n" for r in rows))


def test_read_landed_keeps_file_lineage(spark, tmp_path):
    # Made-up landed sales files, with a quoted comma, an empty price and an empty line.
    root = tmp_path / "raw"
    _write_csv(str(root / "2022-08-01" / "a.csv"), "CustomerId,PurchaseDate,Product,Price", ["1,2022-8-1,TV,10$"])
    _write_csv(str(root / "2022-08-02" / "b.csv"), "CustomerId,PurchaseDate,Product,Price", ['2,2022-8-2,"Phone, big",""', "3,,,"])
    rows = sorted(landing.read_landed(spark, str(root), schemas.RAW_SALES).collect(), key=lambda r: r.CustomerId)
    assert [(r.CustomerId, r.landing_dir) for r in rows] == [("1", "2022-08-01"), ("2", "2022-08-02"), ("3", "2022-08-02")]
    assert rows[1].Product == "Phone, big" and rows[1].Price == "" and rows[2].Price is None
    assert rows[0].source_file.endswith("a.csv")


def test_newest_snapshot_is_chosen_by_date(spark, tmp_path):
    # Made-up customer dumps; one folder name is not a date.
    root = tmp_path / "customers"
    header = "Id,FirstName,LastName,Email,RegistrationDate,State"
    for d, n in [("2022-08-9", 1), ("2022-08-10", 2), ("notes", 3)]:
        _write_csv(str(root / d / "part.csv"), header, [f"{i},A,B,a{i}@x,2022-1-1,Ohio" for i in range(n)])
    assert landing.newest_snapshot_dirs(spark, str(root), parse_dump_date) == ["2022-08-10"]
    df = landing.read_newest_snapshot(spark, str(root), schemas.RAW_CUSTOMERS, parse_dump_date)
    assert df.count() == 2 and {r.dump_dir for r in df.collect()} == {"2022-08-10"}
    for name in ("2022-09-1", "2022-09-01"):  # one date, written in two ways
        _write_csv(str(root / name / "part.csv"), header, ["1,A,B,a@x,2022-1-1,Ohio"])
    df = landing.read_newest_snapshot(spark, str(root), schemas.RAW_CUSTOMERS, parse_dump_date)
    assert sorted(r.dump_dir for r in df.collect()) == ["2022-09-01", "2022-09-1"]


def test_json_pages_skip_other_files_and_fail_on_bad_records(spark, tmp_path):
    # Made-up page files, including deliberately broken records.
    src = tmp_path / "pages"
    os.makedirs(src)
    (src / "sales_2022-01-01_1.json").write_text('[\n    {"client": "a", "purchase_date": "2022-01-01", "product": "p", "price": 3}\n]')
    (src / "notes.txt").write_text('[{"client": "nope", "purchase_date": "x", "product": "y", "price": 1}]')
    files.json_to_avro(spark, str(src), str(tmp_path / "avro"))
    assert [r.client for r in files.read_avro(spark, str(tmp_path / "avro")).collect()] == ["a"]
    (src / "sales_2022-01-02_1.json").write_text('[{"client": "b", "purchase_date": "2022-01-02", "product": "p"}]')
    with pytest.raises(Exception):
        files.json_to_avro(spark, str(src), str(tmp_path / "avro2"))
    (src / "sales_2022-01-02_1.json").write_text('[{"client": "b", "purchase_date": "2022-01-02", "product": "p", "price": 2.5}]')
    with pytest.raises(Exception):
        files.json_to_avro(spark, str(src), str(tmp_path / "avro3"))


def test_sql_functions_agree_with_jobs(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ["purchases", "inventory", "rental", "film", "payment"]}
    register_sql_functions(spark, tables)
    total = spark.sql("SELECT total_sales_for_client('Maren Olvik') AS t").first().t
    assert total == sales_jobs.total_sales_for_client(spark, sf001).first().total_sales
    assert spark.sql("SELECT total_sales_for_client('nobody at all') AS t").first().t is None
    copy = rental_jobs.film_in_stock(spark, sf001).first()
    ids = [r.inventory_id for r in spark.sql(
        f"SELECT * FROM film_in_stock({copy.film_id}, {copy.store_id})").collect()]
    assert copy.inventory_id in ids
    held = rental_jobs.inventory_held_by_customer(spark, sf001).filter(F.col("customer_id").isNotNull()).first()
    got = spark.sql(f"SELECT inventory_held_by_customer({held.inventory_id}) AS c, "
                    f"inventory_in_stock({held.inventory_id}) AS s").first()
    assert got.c == held.customer_id and got.s is False


def test_feed_data_source_reads_every_page_of_every_day(spark):
    import json

    from tillframe.sources.feed import records_of
    from tillframe.sources.feed_source import read_feed
    # Made-up feed pages for the test.
    rec = {"client": "a", "purchase_date": "2022-03-01", "product": "p", "price": 1}
    pages = {"2022-03-01": [[rec, rec], [rec]], "2022-03-03": [[dict(rec, client="b")]]}
    df = read_feed(spark, "2022-03-01", "2022-03-03", "tests.feed_fixtures:JsonFeed", json.dumps(pages))
    assert sorted((r.ds, r.page) for r in df.collect()) == [("2022-03-01", 1), ("2022-03-01", 2), ("2022-03-03", 1)]
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.client for r in records_of(df).collect()) == ["a", "a", "a", "b"]
    broken = read_feed(spark, "2022-03-01", "2022-03-02", "tests.feed_fixtures:JsonFeed",
                       json.dumps({"2022-03-02": "fail"}))
    with pytest.raises(Exception):
        broken.collect()


def test_sql_balance_agrees_with_the_job(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ["purchases", "inventory", "rental", "film", "payment"]}
    register_sql_functions(spark, tables)
    balances = rental_jobs.customer_balance(spark, sf001).orderBy("customer_id").limit(5).collect()
    for row in balances:
        got = spark.sql(f"SELECT get_customer_balance({row.customer_id}, "
                        f"TIMESTAMP '2022-07-01 00:00:00 UTC') AS b").first().b
        assert got == row.balance


def test_sql_rewards_report_agrees_with_the_job(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ["purchases", "inventory", "rental", "film", "payment"]}
    register_sql_functions(spark, tables)
    want = sorted(tuple(r) for r in rental_jobs.rewards_report(spark, sf001).collect())
    got = sorted(tuple(r) for r in spark.sql(
        "SELECT * FROM rewards_report(7, 20.00, DATE '2022-08-15')").collect())
    assert got == want
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM rewards_report(0, 20.00, DATE '2022-08-15')").collect()


def test_json_pages_are_checked_beforehand_only_where_avro_is_replaced(spark, tmp_path, monkeypatch):
    # A made-up page file.
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "a.json").write_text('[{"client": "a", "purchase_date": "2022-01-01", "product": "p", "price": 3}]')
    checks = []
    monkeypatch.setattr(files, "validate", checks.append)
    for times in (0, 1):
        files.json_to_avro(spark, str(tmp_path / "pages"), str(tmp_path / "avro"))
        assert len(checks) == times
