"""Film recommendations: what they may list, what they learn from, and how good they are."""

import datetime as dt

import pandas as pd
import pytest

from tillframe.jobs import rental as jobs
from tillframe.operators.recommend import recommend_films

AS_OF = pd.Timestamp(jobs.RECOMMEND_AS_OF, tz="UTC")


def frames(spark, rentals, films):
    """Made-up rentals given as (customer, film, day of 2022); the copy's id is ten times the film's."""
    rows = [(c, None if f is None else f * 10, dt.datetime(2022, 1, 1) + dt.timedelta(days=day)) for c, f, day in rentals]
    return (spark.createDataFrame(rows, "customer_id long, inventory_id long, rental_date timestamp"),
            spark.createDataFrame([(f * 10 + copy, f) for f in films for copy in (0, 1)], "inventory_id long, film_id long"))


def listed(df):
    found = {}
    for r in sorted(df.collect()):
        found.setdefault(r.customer_id, []).append((r.rank, r.film_id, r.score))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_are_whole_and_better_than_chance(spark, sf001, odd, folder):
    data = sf001 if folder == "sf0.01" else odd
    found = listed(jobs.film_recommendations(spark, data))
    inventory = pd.read_parquet(f"{data}/inventory.parquet")
    rental = pd.read_parquet(f"{data}/rental.parquet").merge(inventory[["inventory_id", "film_id"]], on="inventory_id")
    early = pd.to_datetime(rental.rental_date, utc=True) < AS_OF
    films = set(inventory.film_id)
    before, after = (rental[x].groupby("customer_id").film_id.agg(set).to_dict() for x in (early, ~early))
    assert set(found) == set(before)
    hits = chance = 0
    for customer, rows in found.items():
        left = films - before[customer]
        ranks, ids, scores = zip(*rows)
        assert list(ranks) == list(range(1, min(10, len(left)) + 1)) and len(set(ids)) == len(ids) and set(ids) <= left
        assert list(scores) == sorted(scores, reverse=True)
        later = after.get(customer, set()) & left
        hits += len(later & set(ids))
        chance += len(ids) * len(later) / len(left)
    assert hits > 1.5 * chance


def test_follows_the_customer_s_own_films(spark):
    """Two groups of customers with films of their own: each is recommended its group's films first."""
    sides = [range(100, 200), range(200, 300)]
    rentals = [(c, side[(c * 7 + k * 3) % 100], 1) for s, side in enumerate(sides) for c in range(s, 200, 2) for k in range(70)]
    rentals += [(999, f, 1) for side in sides for f in side][:150]  # one customer rents nearly everything
    found = listed(recommend_films(*frames(spark, rentals, [*sides[0], *sides[1]]), "2022-06-01"))
    own = [film in sides[customer % 2] for customer, rows in found.items() if customer < 200 for _, film, _ in rows]
    assert len(own) == 2000 and sum(own) > 0.9 * len(own)


def test_later_rentals_and_unknown_copies_change_nothing(spark):
    early = [(1, 1, 0), (1, 2, 0), (2, 2, 5), (2, 2, 6), (3, 3, 5)]
    late = [(1, 3, 300), (4, 1, 300), (2, 5, 151)]
    odd_rows = [(5, 77, 0), (6, None, 0), (None, 1, 0)]
    films = range(1, 6)
    plain = listed(recommend_films(*frames(spark, early, films), "2022-06-01"))
    assert plain == listed(recommend_films(*frames(spark, early + late + odd_rows, films), "2022-06-01"))
    assert {c: len(rows) for c, rows in plain.items()} == {1: 3, 2: 4, 3: 4}
    assert recommend_films(*frames(spark, [(1, 1, 300)], films), "2022-06-01").count() == 0
