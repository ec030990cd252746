"""Declared schemas of the tables tillframe reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze sales: one row per landed CSV line, every field text.
RAW_SALES = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("PurchaseDate", T.StringType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Price", T.StringType()),
])

# Bronze customers: one cumulative dump per day, every field text.
RAW_CUSTOMERS = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("RegistrationDate", T.StringType()),
    T.StructField("State", T.StringType()),
])

# Profile feed, one JSON object per line.
RAW_PROFILES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("state", T.StringType()),
])

SILVER_SALES = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

SILVER_CUSTOMERS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("state", T.StringType()),
])

SILVER_PROFILES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("state", T.StringType()),
])

# The flat sales table used by the sales analytics.
PURCHASES = T.StructType([
    T.StructField("client", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

# A purchase record as the paged sales feed serves it; every field required.
FEED_RECORD = T.StructType([
    T.StructField("client", T.StringType(), False),
    T.StructField("purchase_date", T.StringType(), False),
    T.StructField("product", T.StringType(), False),
    T.StructField("price", T.IntegerType(), False),
])

# Avro schema of a staged purchase record: four required fields.
FEED_RECORD_AVRO = """{
  "type": "record",
  "name": "Purchase",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""

FILM = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("language_id", T.IntegerType()),
    T.StructField("original_language_id", T.IntegerType()),
    T.StructField("rental_duration", T.ShortType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("length", T.ShortType()),
    T.StructField("replacement_cost", T.DecimalType(5, 2)),
    T.StructField("rating", T.StringType()),
    T.StructField("special_features", T.ArrayType(T.StringType())),
    T.StructField("last_update", T.TimestampType()),
])

FILM_COLUMNS = [f.name for f in FILM.fields]

# Allowed film ratings, in their natural order.
MPAA_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

# The film table's column defaults for rows inserted without them.
FILM_DEFAULTS = {
    "rental_duration": 3,
    "rental_rate": "4.99",
    "replacement_cost": "19.99",
    "rating": "G",
}

# Release years a film may carry.
RELEASE_YEAR_RANGE = (1901, 2155)
