"""Recommending films to customers, learned from who rented what.

Comparing all films that one customer rented with each other, or all customers
of one film, grows with the square of a busy customer or a popular film.
Instead each film gets a short signature: the sum of random signs of its
renters, less what any film's renters add.  Films with similar renters have similar signatures, so cutting these
to a few bits puts such films in one group.  Every step then takes time in
proportion to the rentals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.dates import utc_timestamp
from tillframe.operators.sequence import number_rows
from tillframe.storage import checkpoint_root

GROUP_FILMS = 50  # films in a group of similar ones, on average
GROUPINGS = 3  # independent ways to group the films
TRUST = 20  # films a customer must have rented for their own taste to weigh half
_WHOLE = 1_000_000  # signs are weighted in whole numbers, so that sums don't depend on their order


def _grouped_films(rented: DataFrame, inventory: DataFrame) -> tuple[DataFrame, int]:
    """``film_id, renters, groups``, and how many low bits of a group tell it from others of its grouping.

    The first group, 0, holds all films; then comes one for each grouping.
    """
    films = inventory.select("film_id").where("film_id IS NOT NULL").distinct()
    bits = min(60 // GROUPINGS, max(1, math.ceil(math.log2(max(films.count(), 1) / GROUP_FILMS))))
    # A customer who rents everything says little about which films are alike.
    weights = rented.groupBy("customer_id").agg((_WHOLE / F.sqrt(F.count(F.lit(1)))).cast("long").alias("weight"))
    coin = F.xxhash64("customer_id")
    signs = [F.sum(F.when(F.shiftright(coin, k).bitwiseAND(F.lit(1)) == 1, F.col("weight")).otherwise(-F.col("weight")))
             .alias(f"sign{k}") for k in range(GROUPINGS * bits)]
    signed = (rented.join(weights, "customer_id").groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"), *signs)
              .checkpoint())
    # What an average renter adds is common to all films; the rest tells them apart.
    count, *sums = signed.agg(F.sum("renters"), *[F.sum(f"sign{k}") for k in range(GROUPINGS * bits)]).first()
    usual = [x / count if count else 0.0 for x in sums]
    groups = [sum((F.when(F.col(f"sign{k}") > F.col("renters") * usual[k], F.lit(1 << k - g * bits)).otherwise(F.lit(0))
                   for k in range(g * bits, (g + 1) * bits)), F.lit((g + 1) << bits)).cast("long") for g in range(GROUPINGS)]
    return films.join(signed, "film_id", "left").select(
        "film_id", F.coalesce("renters", F.lit(0)).alias("renters"), F.array(F.lit(0).cast("long"), *groups).alias("groups")), bits


def recommend_films(rentals: DataFrame, inventory: DataFrame, as_of, top: int = 10) -> DataFrame:
    """``customer_id, rank, film_id, score``: films each customer has not rented yet, best first.

    Only rentals before ``as_of`` of copies in ``inventory`` are looked at, and
    customers with such a rental get ``top`` films, or all that are left.  The
    score is the film's number of renters, times how much more than others the
    customer rents from the film's groups.  Equal scores go by film id.

    Candidates are the most rented films of all, and of the group that the
    customer prefers in each grouping, as many as it takes to leave ``top``
    after those already rented.
    """
    checkpoint_root(rentals.sparkSession)
    rented = (rentals.where(F.col("rental_date") < utc_timestamp(as_of)).where("customer_id IS NOT NULL")
              .join(inventory.select("inventory_id", "film_id").where("film_id IS NOT NULL"), "inventory_id")
              .select("customer_id", "film_id").distinct().checkpoint())
    films, bits = _grouped_films(rented, inventory)
    films = films.checkpoint()
    members = films.select("film_id", "renters", F.explode("groups").alias("group"))
    lists = number_rows(members, [F.desc("renters"), F.asc("film_id")], ["group"], "place")

    total = films.agg(F.sum("renters")).first()[0]
    shares = members.groupBy("group").agg((F.sum("renters") / F.lit(total)).alias("share"))
    own = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rented"))
    taste = (rented.join(members.select("film_id", "group"), "film_id").groupBy("customer_id", "group")
             .agg(F.count(F.lit(1)).alias("here")).join(shares, "group").join(own, "customer_id")
             .select("customer_id", "group", "here", "rented", F.shiftright("group", bits).alias("grouping"),
                     ((F.col("here") / F.col("share") + TRUST) / (F.col("rented") + TRUST)).alias("liking")).checkpoint())

    preferred = taste.groupBy("customer_id", "grouping").agg(
        F.max_by(F.struct("group", "here"), F.struct("liking", "group")).alias("best")).select("customer_id", "best.*")
    candidates = (preferred.select("customer_id", "group", F.explode(F.sequence(F.lit(1).cast("long"), F.col("here") + top)).alias("place"))
                  .join(lists, ["group", "place"]).select("customer_id", "film_id").distinct()
                  .join(rented, ["customer_id", "film_id"], "left_anti"))
    # A group from which the customer rented nothing counts as ``TRUST`` alone.
    scored = (candidates.join(films, "film_id").join(own, "customer_id")
              .select("customer_id", "film_id", "renters", "rented", F.explode(F.slice("groups", 2, GROUPINGS)).alias("group"))
              .join(taste.select("customer_id", "group", "liking"), ["customer_id", "group"], "left")
              .groupBy("customer_id", "film_id", "renters")
              .agg(F.sum(F.round(F.coalesce("liking", TRUST / (F.col("rented") + TRUST)) * _WHOLE)).alias("liking"))
              .withColumn("score", F.col("renters") * F.col("liking") / (GROUPINGS * _WHOLE)))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("customer_id", "rank", "film_id", F.col("score").cast("double")))
