"""Reports and lookups over the film-rental tables.

The rental database's per-key stored functions (is a copy in stock, who
holds it, what does a customer owe) become set-based plans over all keys at
once; a single-key lookup is a filter on the result.

Facts are reduced before they meet dimensions: rentals are counted per copy
before the copy is looked up, and payments are summed per rental, copy and
film on the way to categories.  A copy or customer with a large share of the
rows is then one row per step, and the joins stay balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.dates import month_label, utc_date, utc_timestamp
from tillframe.functions.text import capitalize

MONEY = "decimal(18,2)"


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals not yet returned."""
    return rental.filter(F.col("return_date").isNull())


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``film_id, rental_count``: rentals of any copy of the film; rentals of unknown copies drop out."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("_n").cast("bigint").alias("rental_count")))


def _top(df: DataFrame, k: int, *order: F.Column) -> DataFrame:
    """First ``k`` rows in ``order``; Spark plans this as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def top_actors_by_rentals(rental, inventory, film_actor, actor, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most, ties to the smaller id."""
    per_film = rentals_per_film(rental, inventory)
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("rental_count").cast("bigint").alias("rental_count")))
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return _top(named, k, F.col("rental_count").desc(), F.col("actor_id").asc()).select(
        "actor_id", "first_name", "last_name", "rental_count")


def top_actor_films_by_rentals(rental, inventory, film_actor, actor, k: int = 10) -> DataFrame:
    """The ``k`` (actor, film) pairs whose film was rented most."""
    per_film = rentals_per_film(rental, inventory)
    pairs = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
             .join(actor.select("actor_id", "first_name", "last_name"), "actor_id"))
    return _top(pairs, k, F.col("rental_count").desc(), F.col("film_id").asc(),
                F.col("actor_id").asc()).select(
        "actor_id", "first_name", "last_name", "film_id", "rental_count")


def payments_per_film(payment, rental, inventory, film: DataFrame | None = None,
                      extra_keys: list[str] | None = None) -> DataFrame:
    """``film_id, [extra keys], _amount``: payment money credited to each film.

    Payments whose rental or copy is missing are dropped; with ``film`` given,
    so are those whose film is missing.  ``extra_keys`` are payment columns
    (such as a month label) kept through the reduction.
    """
    extra = list(extra_keys or [])
    per_rental = payment.groupBy("rental_id", *extra).agg(F.sum("amount").alias("_amount"))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id", *extra).agg(F.sum("_amount").alias("_amount")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id", *extra).agg(F.sum("_amount").alias("_amount")))
    if film is not None:
        per_film = per_film.join(film.select("film_id"), "film_id", "left_semi")
    return per_film


def revenue_by_category(payment, rental, inventory, film_category, category, film=None,
                        extra_keys: list[str] | None = None) -> DataFrame:
    """``category_id, name, [extra keys], total``: each payment credited in full to
    every category of its film."""
    extra = list(extra_keys or [])
    per_film = payments_per_film(payment, rental, inventory, film, extra)
    fc = film_category.select("film_id", "category_id").distinct()
    return (per_film.join(fc, "film_id")
            .groupBy("category_id", *extra).agg(_money_sum("_amount").alias("total"))
            .join(category.select("category_id", "name"), "category_id"))


def top_category_by_revenue(payment, rental, inventory, film_category, category, k: int = 1) -> DataFrame:
    """The category with the most payment money, ties to the smaller id."""
    rev = revenue_by_category(payment, rental, inventory, film_category, category)
    return _top(rev, k, F.col("total").desc(), F.col("category_id").asc()).select(
        "category_id", "name", F.col("total").alias("total_payment"))


def sales_by_film_category(payment, rental, inventory, film, film_category, category) -> DataFrame:
    """``category, total_sales`` per category name, largest first."""
    rev = revenue_by_category(payment, rental, inventory, film_category, category, film)
    return (rev.groupBy(F.col("name").alias("category"))
            .agg(_money_sum("total").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("category").asc()))


def category_revenue_by_month(payment, rental, inventory, film, film_category, category) -> DataFrame:
    """``category, pay_month, total_sales`` with months taken in UTC."""
    paid = payment.withColumn("pay_month", month_label(utc_date("payment_date")))
    rev = revenue_by_category(paid, rental, inventory, film_category, category, film, ["pay_month"])
    return (rev.groupBy(F.col("name").alias("category"), "pay_month")
            .agg(_money_sum("total").alias("total_sales")))


def sales_by_store(payment, rental, inventory) -> DataFrame:
    """``store_id, total_sales``, credited to the store owning the rented copy."""
    per_rental = payment.groupBy("rental_id").agg(F.sum("amount").alias("_amount"))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id").agg(F.sum("_amount").alias("_amount")))
    return (per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id").agg(_money_sum("_amount").alias("total_sales")))


def films_per_category(film_category, category) -> DataFrame:
    """``category_id, name, film_count``, largest count first."""
    counts = film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("film_count"))
    return (counts.join(category.select("category_id", "name"), "category_id")
            .select("category_id", "name", "film_count")
            .orderBy(F.col("film_count").desc(), F.col("category_id").asc()))


def films_not_in_inventory(film, inventory) -> DataFrame:
    """Films with no copy."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("film_id", "title")


def top_actors_in_category(actor, film_actor, film_category, category, name: str = "Children",
                           k: int = 3) -> DataFrame:
    """The ``k`` actors in the most distinct films of the named category."""
    cat_ids = category.filter(F.col("name") == F.lit(name)).select("category_id")
    films = film_category.join(cat_ids, "category_id", "left_semi").select("film_id").distinct()
    counts = (film_actor.select("actor_id", "film_id").join(films, "film_id")
              .groupBy("actor_id").agg(F.countDistinct("film_id").alias("film_count")))
    named = counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return _top(named, k, F.col("film_count").desc(), F.col("actor_id").asc()).select(
        "actor_id", "first_name", "last_name", "film_count")


def late_rentals(rental, inventory, film, as_of, k: int = 5) -> DataFrame:
    """The first ``k`` open rentals begun before ``as_of`` (a UTC day), by title then id."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cutoff = utc_timestamp(day)
    cands = (open_rentals(rental).filter(F.col("rental_date") < cutoff)
             .select("rental_id", "customer_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(film.select("film_id", "title"), "film_id"))
    return _top(cands, k, F.col("title").asc(), F.col("rental_id").asc()).select(
        "rental_id", "customer_id", "title")


def _sorted_join(c: F.Column) -> F.Column:
    return F.array_join(F.array_sort(F.collect_list(c)), ", ")


def actor_info(actor, film_actor, film_category, category, film) -> DataFrame:
    """Per actor, ``"Cat: title, title, Cat2: title"``; NULL without categorized films."""
    titled = (film_actor.select("actor_id", "film_id")
              .join(film.select("film_id", "title"), "film_id")
              .join(film_category.select("film_id", "category_id"), "film_id")
              .join(category.select("category_id", "name"), "category_id"))
    entries = (titled.groupBy("actor_id", "category_id", "name")
               .agg(F.concat(F.col("name"), F.lit(": "), _sorted_join(F.col("title"))).alias("entry")))
    # Categories of one name can hold the same films.
    info = entries.groupBy("actor_id").agg(
        F.array_join(F.array_sort(F.collect_set("entry")), ", ").alias("film_info"))
    return (actor.select("actor_id", "first_name", "last_name")
            .join(info, "actor_id", "left"))


def film_list(film, film_category, category, film_actor, actor, capitalized: bool = False) -> DataFrame:
    """One row per film and category name, with the cast as one sorted text.

    ``capitalized`` re-cases names and runs first and last name together.
    """
    if capitalized:
        name = F.concat(capitalize(F.col("first_name")), capitalize(F.col("last_name")))
    else:
        name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    cast_text = (film_actor.select("actor_id", "film_id")
                 .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
                 .groupBy("film_id").agg(_sorted_join(name).alias("actors")))
    cats = (film_category.select("film_id", "category_id")
            .join(category.select("category_id", F.col("name").alias("category")), "category_id")
            .select("film_id", "category").distinct())
    return (film.join(cats, "film_id").join(cast_text, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def inventory_in_stock(inventory, rental) -> DataFrame:
    """``inventory_id, in_stock``: false while any rental of the copy is open."""
    out = open_rentals(rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("_out").isNull().alias("in_stock")))


def inventory_held_by_customer(inventory, rental) -> DataFrame:
    """``inventory_id, customer_id`` of the open rental (smallest id if several)."""
    holder = open_rentals(rental).groupBy("inventory_id").agg(F.min("customer_id").alias("customer_id"))
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


def film_in_stock(inventory, rental) -> DataFrame:
    """Copies with no open rental: ``inventory_id, film_id, store_id``."""
    return (inventory.join(open_rentals(rental).select("inventory_id"), "inventory_id", "left_anti")
            .select("inventory_id", "film_id", "store_id"))


def film_not_in_stock(inventory, rental) -> DataFrame:
    """Copies with at least one open rental, each once."""
    return (inventory.join(open_rentals(rental).select("inventory_id"), "inventory_id", "left_semi")
            .select("inventory_id", "film_id", "store_id"))


def days_kept(rental: DataFrame) -> F.Column:
    """UTC calendar days between rental and return; NULL while open."""
    return F.datediff(utc_date(F.col("return_date")), utc_date(F.col("rental_date")))


def customer_balance(rental, inventory, film, payment, as_of) -> DataFrame:
    """Rental fees plus late fees minus payments per customer, at ``as_of`` (UTC).

    A late fee is 1.00 per day a return came after the film's allowed
    duration; open rentals have none.  Rentals are reduced to one row per
    (customer, copy, days kept) before the copy and film are looked up.
    """
    at = utc_timestamp(as_of)
    counted = (rental.filter(F.col("rental_date") <= at)
               .groupBy("customer_id", "inventory_id", days_kept(rental).alias("_days"))
               .agg(F.count(F.lit(1)).alias("_n")))
    priced = (counted.join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    late = F.greatest(F.coalesce(F.col("_days") - F.col("rental_duration"), F.lit(0)), F.lit(0))
    charge = (F.col("_n").cast("decimal(20,0)")
              * (F.col("rental_rate").cast(MONEY) + late.cast(MONEY)))
    charges = priced.groupBy("customer_id").agg(F.sum(charge).alias("_charges"))
    paid = (payment.filter(F.col("payment_date") <= at)
            .groupBy("customer_id").agg(F.sum("amount").alias("_paid")))
    customers = (rental.select("customer_id").unionByName(payment.select("customer_id"))
                 .distinct())
    return (customers.join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id",
                    (F.coalesce(F.col("_charges"), F.lit(0)) - F.coalesce(F.col("_paid"), F.lit(0)))
                    .cast(MONEY).alias("balance")))


def rewards_report(payment, min_count: int = 7, min_amount="20.00", as_of="2022-08-15",
                   months_back: int = 3) -> DataFrame:
    """Customers whose payments in one month exceed both a count and an amount.

    The month is the calendar month ``months_back`` before ``as_of``'s month,
    by UTC date, both ends included; both limits are strict.
    """
    from decimal import Decimal
    amount = Decimal(str(min_amount))
    if min_count <= 0 or amount <= 0:
        raise ValueError("min_count and min_amount must be greater than zero")
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    month = (day.year * 12 + day.month - 1) - months_back
    first = dt.date(month // 12, month % 12 + 1, 1)
    nxt = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1)
    # Bounds on the stored column itself reach the scan.
    in_month = payment.filter((F.col("payment_date") >= utc_timestamp(f"{first} 00:00:00"))
                              & (F.col("payment_date") < utc_timestamp(f"{nxt} 00:00:00")))
    per_customer = in_month.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payment_count"), _money_sum("amount").alias("total_amount"))
    return per_customer.filter((F.col("payment_count") > min_count)
                               & (F.col("total_amount") > F.lit(amount).cast(MONEY)))


def overdue_rentals(rental, inventory, film) -> DataFrame:
    """Returned rentals kept past the film's allowed days: ``days_late`` above 0."""
    done = rental.filter(F.col("return_date").isNotNull()).select(
        "rental_id", "customer_id", "inventory_id", days_kept(rental).alias("_days"))
    return (done.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id")
            .select("rental_id", "customer_id", "film_id",
                    (F.col("_days") - F.col("rental_duration")).cast("int").alias("days_late"))
            .filter(F.col("days_late") > 0))


def orphan_payments(payment, rental) -> DataFrame:
    """Payments whose rental does not exist."""
    return payment.join(rental.select("rental_id"), "rental_id", "left_anti").select(*payment.columns)


def with_pay_month(payment) -> DataFrame:
    """Payments with ``pay_month``, the UTC ``YYYY-MM`` of the payment time."""
    return payment.withColumn("pay_month", month_label(utc_date("payment_date")))


def _directory(people, address, key: str, *columns) -> DataFrame:
    """Name and address of each person; without a known address its columns are NULL."""
    places = address.select("address_id", "address", "postal_code", "phone", "city", "country")
    return people.join(places, "address_id", "left").select(
        key, F.concat("first_name", F.lit(" "), "last_name").alias("name"), "address", "postal_code", "phone",
        "city", "country", *columns)


def customer_list(rental_customer, address) -> DataFrame:
    """Every rental customer with name, address, ``notes`` ("active" or empty) and home store."""
    notes = F.when(F.col("activebool"), "active").otherwise("").alias("notes")
    return _directory(rental_customer, address, "customer_id", notes, "store_id")


def staff_list(staff, address) -> DataFrame:
    """Every staff member with name, address and store."""
    return _directory(staff, address, "staff_id", "store_id")


def sold_out_days(inventory, rental, first_day: str, last_day: str) -> DataFrame:
    """Per film and store: ``copies, copy_days_out, sold_out_days`` between two days, both included.

    A copy is out on a day if it is with a customer at the midnight (UTC) that
    ends the day; a film is sold out when all its copies in the store are out.
    """
    first, last = (F.lit(dt.date.fromisoformat(d)) for d in (first_day, last_day))
    # A copy returned at midnight sharp is back by then.
    back = utc_date(F.expr("return_date - INTERVAL '0.000001' SECOND"))
    out = (rental.select("inventory_id", F.greatest(utc_date(F.col("rental_date")), first).alias("_from"),
                         F.least(F.coalesce(F.date_sub(back, 1), last), last).alias("_to"))
           .where("_from <= _to").select("inventory_id", F.explode(F.sequence("_from", "_to")).alias("_day")).distinct())
    per_day = (out.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
               .groupBy("film_id", "store_id", "_day").agg(F.count(F.lit(1)).alias("_out")))
    copies = inventory.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    return (copies.join(per_day, ["film_id", "store_id"], "left").groupBy("film_id", "store_id", "copies")
            .agg(F.coalesce(F.sum("_out"), F.lit(0)).alias("copy_days_out"),
                 F.count_if(F.col("_out") == F.col("copies")).alias("sold_out_days")))


def customer_activity(rental, inventory) -> DataFrame:
    """Per rental customer: first and last rental, rental count, open rentals and home store.

    The home store is the store owning most of the copies the customer
    rented (ties to the smaller store id).  Rentals are counted per
    (customer, copy) before copies are looked up, so a customer with a large
    share of the rentals is a handful of rows by then.
    """
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("return_date").isNull()).alias("_open"),
        F.min("rental_date").alias("_first"), F.max("rental_date").alias("_last"))
    per_store = (per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
                 .groupBy("customer_id", "store_id")
                 .agg(F.sum("_n").alias("_n"), F.sum("_open").alias("_open"),
                      F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    known = F.col("store_id").isNotNull()
    return per_store.groupBy("customer_id").agg(
        F.min("_first").alias("first_rental"), F.max("_last").alias("last_rental"),
        F.sum("_n").cast("bigint").alias("rentals"), F.sum("_open").cast("bigint").alias("open_rentals"),
        F.max_by(F.when(known, F.col("store_id")),
                 F.when(known, F.struct(F.col("_n"), (-F.col("store_id")).alias("_s")))).alias("home_store"))


def staff_activity(rental, payment) -> DataFrame:
    """Per staff member: rentals handled, payments taken and their exact total."""
    rentals = rental.groupBy("staff_id").agg(F.count(F.lit(1)).alias("rentals"))
    payments = payment.groupBy("staff_id").agg(F.count(F.lit(1)).alias("payments"),
                                               _money_sum("amount").alias("payment_total"))
    return (rentals.join(payments, "staff_id", "full")
            .select("staff_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("payment_total", F.lit(0).cast(MONEY)).alias("payment_total")))
