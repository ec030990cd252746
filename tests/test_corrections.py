"""Landing folders delivered again, with files made up for the tests."""

import os
import shutil

import pytest

from tillframe.streaming import corrections
from tillframe.streaming.incremental import run_raw_sales_to_silver

HEADER = "CustomerId,PurchaseDate,Product,Price\n"


def land(root, day, name, *lines):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    with open(f"{root}/{day}/{name}.csv", "w") as f:
        f.write(HEADER + "".join(f"{line}\n" for line in lines))


@pytest.fixture
def sync(spark, tmp_path):
    landing, silver, seen = (str(tmp_path / n) for n in ("landing", "silver", "seen"))

    def run():
        changed = corrections.sync_landed_sales(spark, landing, silver, seen)
        rows = corrections.read_synced_sales(spark, silver).collect()
        return changed, sorted((r.ds, r.client_id, r.product_name) for r in rows)
    return landing, run


def test_silver_follows_every_delivery(spark, sync):
    landing, run = sync
    land(landing, "2022-08-01", "a", "1,2022-8-1,TV,1$", "1,2022-8-1,TV,1$")
    land(landing, "2022-08-02", "a", '2,2022-8-1,"two\nlines",1$')
    both = [("2022-08-01", 1, "TV")] * 2, [("2022-08-02", 2, "two\nlines")]
    assert run() == (["2022-08-01", "2022-08-02"], both[0] + both[1])
    assert run() == ([], both[0] + both[1])
    land(landing, "2022-08-01", "a", "3,2022-8-9,PC,1$")  # written in place
    land(landing, "2022-08-03", "a", "4,2022-7-9,PC,1$")
    assert run() == (["2022-08-01", "2022-08-03"], [("2022-08-01", 3, "PC"), *both[1], ("2022-08-03", 4, "PC")])
    land(landing, "2022-08-01", "b", "5,2022-8-9,PC,1$")  # one more file
    land(landing, "2022-08-02", "a")  # no rows
    shutil.rmtree(f"{landing}/2022-08-03")
    assert run() == (["2022-08-01", "2022-08-02", "2022-08-03"], [("2022-08-01", 3, "PC"), ("2022-08-01", 5, "PC")])


def test_a_run_cut_short_is_repeated(spark, sync, monkeypatch):
    """The run fails after silver is written and before the files count as seen."""
    landing, run = sync
    land(landing, "2022-08-01", "a", "1,2022-8-1,TV,1$")
    write = corrections.writers.replace_partitions
    monkeypatch.setattr(corrections.writers, "replace_partitions",
                        lambda s, df, path, *a: 1 / 0 if path.endswith("seen") else write(s, df, path, *a))
    with pytest.raises(ZeroDivisionError):
        run()
    monkeypatch.setattr(corrections.writers, "replace_partitions", write)
    assert run() == (["2022-08-01"], [("2022-08-01", 1, "TV")])


def test_the_stream_reads_line_breaks_inside_a_field(spark, tmp_path):
    landing, silver, checkpoint = (str(tmp_path / n) for n in ("landing", "silver", "checkpoint"))
    land(landing, "2022-08-01", "a", '1,2022-8-1,"two\nlines",1$', "2,2022-8-1,TV,1$")
    run_raw_sales_to_silver(spark, landing, silver, checkpoint)
    assert sorted(r.product_name for r in spark.read.parquet(silver).collect()) == ["TV", "two\nlines"]
