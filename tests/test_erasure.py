"""Erasing people from all stored layers, on rows made up for the tests."""

import pytest

from tillframe import schemas
from tillframe.plans import erasure

SALES = [("1", "2022-08-01", "TV", "1$", "2022-08-01"), ("01", "2022-08-02", "TV", "2$", "2022-08-02"),
         ("2", "2022-08-02", "TV", "3$", "2022-08-02"), (None, None, None, None, "2022-08-02"),
         ("7", None, "TV", "4$", "2022-08-03"), ("7", None, "TV", "4$", "2022-08-03")]
# Customer 1 changed the email; customer 7 shares the second dump with nobody.
DUMPS = [("1", "Ann", "A", "ANN@x.org", "2022-08-01", None, "2022-08-1"), ("2", "Bo", "B", "bo@x.org", "2022-08-01", None, "2022-08-1"),
         ("7", "Cy", "C", "cy@x.org", "2022-08-01", None, "2022-08-2"),
         ("1", "Ann", "A", "ann@new.org", "2022-08-01", None, "2022-08-10"), (None, "Di", "D", None, None, None, "2022-08-10"),
         ("2", "Bo", "B", "bo@x.org", "2022-08-01", None, "2022-08-10")]
PROFILES = [("ann@x.org", "Ann A", "1", "1990-01-01", "Ohio"), ("ann@x.org", "Ann A", "1", "1990-01-01", "Ohio"),
            ("ann@new.org", "Ann A", "1", "1990-01-01", "Ohio"), ("cy@x.org", "Cy C", "2", "1990-01-01", "Ohio"),
            ("bo@x.org", "Bo B", "3", "1990-01-01", "Ohio")]


@pytest.fixture
def stored(spark, tmp_path):
    root = str(tmp_path)
    frames = [spark.createDataFrame(rows, erasure.BRONZE[t][2] if t != "user_profiles" else schemas.RAW_PROFILES)
              for t, rows in (("raw_sales", SALES), ("customer_dumps", DUMPS), ("user_profiles", PROFILES))]
    erasure.store_layers(spark, *frames, root)
    return root


def requests(spark, *emails):
    return spark.createDataFrame([(e,) for e in emails], "email string")


def report(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def everything_stored(spark, root):
    """All values of all files below a folder, folder names included."""
    found = set()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path").collect()
    for path in {r.path for r in files if r.path.endswith(".parquet")}:
        found |= {str(v) for row in spark.read.parquet(path).collect() for v in row}
    return found


def test_no_layer_keeps_the_people(spark, stored):
    asked = requests(spark, "Ann@X.org", "cy@x.org", "cy@x.org", "nobody@x.org", None)
    assert report(erasure.forget_people(spark, stored, asked)) == {
        "raw_sales": (0, 4, 6), "customer_dumps": (3, 0, 3), "user_profiles": (3, 0, 2)}
    values = everything_stored(spark, stored)
    assert not values & {"ANN@x.org", "ann@x.org", "Cy", "Cy C", "cy@x.org", "01", "7"}
    # The profile of an email that nobody asked to erase stays.
    assert {"bo@x.org", "Bo", "Di", "ann@new.org"} <= values
    silver = spark.read.parquet(f"{stored}/silver/sales")
    assert sorted(str(r.client_id) for r in silver.collect()) == ["2"] + ["None"] * 5
    assert {r.client_id for r in spark.read.parquet(f"{stored}/gold/user_profiles_enriched").collect()} == {2}


def test_a_second_run_changes_nothing(spark, stored):
    asked = requests(spark, "ann@x.org")
    erasure.forget_people(spark, stored, asked)
    before = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{stored}/bronze").select("path", "modificationTime").collect()
    assert report(erasure.forget_people(spark, stored, asked)) == {
        "raw_sales": (0, 0, 6), "customer_dumps": (0, 0, 4), "user_profiles": (0, 0, 3)}
    after = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{stored}/bronze").select("path", "modificationTime").collect()
    assert sorted(before) == sorted(after)


def test_a_run_cut_short_can_be_repeated(spark, stored, monkeypatch):
    """The second write to the customer dumps fails: the link from email to id must still be there."""
    write, calls = erasure.writers.overwrite_partitions, []

    def failing(df, path, col):
        calls.append(path)
        if calls.count(f"{stored}/bronze/customers") == 2:
            raise OSError("made-up failure")
        write(df, path, col)

    asked = requests(spark, "ann@x.org")
    monkeypatch.setattr(erasure.writers, "overwrite_partitions", failing)
    with pytest.raises(OSError):
        erasure.forget_people(spark, stored, asked)
    monkeypatch.setattr(erasure.writers, "overwrite_partitions", write)
    assert report(erasure.forget_people(spark, stored, asked))["customer_dumps"] == (1, 0, 4)
    assert "ann@new.org" not in {r.email for r in spark.read.parquet(f"{stored}/silver/customers").collect()}
