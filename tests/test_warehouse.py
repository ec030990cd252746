"""The reporting warehouse and tables built from landed files, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tillframe.jobs import quality as quality_jobs
from tillframe.operators import maintenance
from tillframe.plans import warehouse
from tillframe.plans.landed import landed_to_gold


def test_facts_keep_rentals_with_missing_rows(spark):
    at = dt.datetime(2022, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    rental = spark.createDataFrame(
        [(1, at, 10, 5, at + dt.timedelta(hours=1), 1), (2, at, 99, 6, None, 2)],
        "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id int")
    payment = spark.createDataFrame([(1, Decimal("1.50")), (1, Decimal("2.00")), (7, Decimal("9.00"))],
                                    "rental_id long, amount decimal(5,2)")
    inventory = spark.createDataFrame([(10, 3, 1)], "inventory_id long, film_id long, store_id int")
    address = spark.createDataFrame([(1, "Oslo", "Norway")], "address_id long, city string, country string")
    customers = warehouse.customer_dimension(
        spark.createDataFrame([(5, "A", "B", 1)], "customer_id long, first_name string, last_name string, address_id long"),
        address)
    stores = warehouse.store_dimension(
        spark.createDataFrame([(1, 4, 1)], "store_id long, manager_staff_id long, address_id long"), address,
        spark.createDataFrame([(4, "Mo", "Li")], "staff_id long, first_name string, last_name string"))
    got = warehouse.rental_facts(rental, payment, inventory, customers, stores).orderBy("rental_id").collect()
    day = dt.date(2022, 1, 1)
    assert [tuple(r) for r in got] == [
        (1, day, dt.date(2022, 1, 2), 5, "Norway", 3, 1, "Oslo,Norway", "Mo Li", 1, Decimal("3.50")),
        (2, day, None, 6, None, None, None, None, None, 2, Decimal("0.00"))]
    assert warehouse.day_dimension(rental).count() == 2


def test_only_free_films_are_deleted(spark):
    film = spark.createDataFrame([(1,), (2,), (3,)], "film_id long")
    doomed = film.where("film_id < 3")
    blocked = maintenance.references(doomed, "film_id", {"in_inventory": film.where("film_id = 1")})
    assert sorted(r.film_id for r in maintenance.delete_free(film, doomed, "film_id", blocked).collect()) == [1, 3]


def test_referenced_films_stay_stored(spark, sf001):
    blocked = quality_jobs.films_still_referenced(spark, sf001)
    stored = spark.read.parquet(blocked.inputFiles()[0].rsplit("/", 2)[0] + "/film")
    old = stored.where(f"release_year < {quality_jobs.OLD_FILM_YEAR}").select("film_id")
    assert old.exceptAll(blocked.select("film_id")).isEmpty() and old.count() == blocked.count()


@pytest.fixture
def landing(tmp_path):
    files = {
        "sales/2022-09-1/a.csv": 'CustomerId,PurchaseDate,Product,Price\n1,2022-09-1,"TV, ""big""\n two",$5\n,2022-Sep-02,"",7USD\n',
        "customers/2022-08-9/a.csv": "Id,FirstName,LastName,Email,RegistrationDate,State\n1,Old,,a@x,2022-08-01,Iowa\n",
        "customers/2022-08-10/a.csv": "Id,FirstName,LastName,Email,RegistrationDate,State\n1,New,,a@x,2022-08-01,\n",
        "profiles/a.json": '{"email": "a@x", "full_name": "Ann Lee", "state": "Ohio", "birth_date": "1990-01-02"}\n',
    }
    for name, text in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True)
        path.write_text(text)
    return str(tmp_path / "landing")


def test_landed_files_reach_gold_and_reruns_change_nothing(spark, landing, tmp_path):
    for _ in range(2):
        got = landed_to_gold(spark, landing, str(tmp_path / "out")).orderBy("price").collect()
        assert [tuple(r) for r in got] == [
            (1, dt.date(2022, 9, 1), 'TV, "big"\n two', 5.0, "Ohio", dt.date(1990, 1, 2)),
            (None, dt.date(2022, 9, 2), "", 7.0, None, None)]
