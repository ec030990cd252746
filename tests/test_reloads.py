"""Reloaded feed days, purged tables and customer histories, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same_rows
from tests.feed_fixtures import JsonFeed
from tillframe.jobs import layers as layer_jobs
from tillframe.jobs import quality as quality_jobs
from tillframe.jobs import rental as rental_jobs
from tillframe.operators import rental
from tillframe.plans import feeds, layers
from tillframe.sources import files

RECORD = {"client": "a", "purchase_date": "2022-03-01", "product": "p", "price": 1}
DAYS = ["2022-03-01", "2022-03-02", "2022-03-03"]


def feed(pages):
    import json
    return JsonFeed(json.dumps(pages))


def test_reload_replaces_only_days_that_load(spark, tmp_path):
    raw, stg, ledger = (str(tmp_path / name) for name in ("raw", "stg", "ledger"))
    feeds.run_daily(spark, DAYS[0], DAYS[-1], feed({d: [[RECORD]] for d in DAYS}), raw, stg, ledger)
    changed = feed({DAYS[0]: [[RECORD, RECORD], [RECORD]], DAYS[1]: "fail"})
    for _ in range(2):
        assert [*feeds.reload_days(spark, DAYS, changed, raw, stg, ledger)] == [DAYS[1]]
        staged = {str(r.ds): r["count"] for r in files.read_avro(spark, stg).groupBy("ds").count().collect()}
        assert staged == {DAYS[0]: 3, DAYS[1]: 1}
        assert feeds.read_raw_day(spark, raw, DAYS[1]).count() == 1


def test_csv_days_are_published_again_alone(spark, tmp_path):
    raw, stg, ledger, out = (str(tmp_path / name) for name in ("raw", "stg", "ledger", "published"))
    feeds.run_daily(spark, DAYS[0], DAYS[1], feed({d: [[RECORD]] for d in DAYS}), raw, stg, ledger, "csv", out)

    def stored(day):
        folder = feeds.day_path(out, day)
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}

    before = stored(DAYS[0])
    assert feeds.reload_days(spark, [DAYS[1]], feed({DAYS[1]: [[RECORD] * 3]}), raw, stg, ledger, "csv", out) == {}
    assert stored(DAYS[0]) == before
    assert spark.read.option("header", True).csv(feeds.day_path(out, DAYS[1])).count() == 3


def test_backfill_counts_nothing_for_a_day_that_became_empty(spark, tmp_path):
    raw, ledger = str(tmp_path / "raw"), str(tmp_path / "ledger")
    feeds.land_days(spark, DAYS[:1], feed({DAYS[0]: [[RECORD]]}), raw)
    got = feeds.backfill(spark, DAYS[0], DAYS[1], feed({DAYS[1]: [[RECORD]]}), raw, ledger).collect()
    assert {str(r.ds): r.records for r in got} == {DAYS[0]: 0, DAYS[1]: 1}


def test_no_stored_file_keeps_purged_sales(spark, sf001):
    kept = quality_jobs.purge_old_sales(spark, sf001)
    root = os.path.dirname(os.path.dirname(os.path.dirname(kept.inputFiles()[0])))
    stored = spark.read.option("recursiveFileLookup", True).parquet(root)
    assert stored.where(f"purchase_date < DATE '{quality_jobs.PURGE_CUTOFF}'").isEmpty()
    assert stored.count() == kept.count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_history_matches_sql(spark, request, folder):
    assert_same_rows(layer_jobs.customer_history(spark, request.getfixturevalue(folder)),
                     request.getfixturevalue("duck_" + folder), layer_jobs.CUSTOMER_HISTORY_SQL)


def test_customer_history_of_a_version_that_returns(spark):
    def line(state, folder):
        return ("1", "A", None, "a@x", "2022-1-1", state, folder)
    dumps = [line("Ohio", "2022-08-9"), line("Ohio", "2022-08-09"), line("Utah", "2022-08-10"), line("Ohio", "2022-08-12"),
             line("Iowa", "notes")]
    got = layers.customer_history(spark.createDataFrame(
        dumps, ", ".join(f"{c} string" for c in [*layers.CUSTOMER_FIELDS, "dump_dir"])))
    days = {d: dt.date(2022, 8, d) for d in (9, 10, 12)}
    assert sorted((r.valid_from, r.State, r.valid_to) for r in got.collect()) == [
        (days[9], "Ohio", days[10]), (days[10], "Utah", days[12]), (days[12], "Ohio", None)]


def test_sold_out_days_by_hand(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id int")
    rows = [(1, "2021-12-30 10:00:00", "2022-01-03 00:00:00"), (1, "2022-01-01 10:00:00", "2022-01-02 10:00:00"),
            (2, "2022-01-02 10:00:00", None), (9, "2022-01-01 10:00:00", None)]
    rented = spark.createDataFrame(rows, "inventory_id long, a string, b string").selectExpr(
        "inventory_id", "to_timestamp(a || ' UTC', 'yyyy-MM-dd HH:mm:ss z') AS rental_date",
        "to_timestamp(b || ' UTC', 'yyyy-MM-dd HH:mm:ss z') AS return_date")
    got = rental.sold_out_days(inventory, rented, "2022-01-01", "2022-01-04").collect()
    # Copy 1 is out on the 1st, copy 2 from the 2nd to the 4th; they are never out together.
    assert sorted(map(tuple, got)) == [(7, 1, 2, 4, 0), (8, 1, 1, 0, 0)]


def test_month_of_rewards_is_pushed_to_the_scan(spark, sf001):
    plan = rental_jobs.rewards_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    # Plans print long filter lists cut short.
    assert "GreaterThanOrEqual(payment_date" in pushed and "LessThan(" in pushed
