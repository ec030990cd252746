"""Data-quality checks.

Declared rules of a schema (required columns, keys, references, value
domains) are checked in bulk.  A check returns the rows that break a rule, or
a count of them; nothing is enforced row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.schemas import MPAA_RATINGS, RELEASE_YEAR_RANGE


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Domain:
    table: str
    column: str
    values: tuple | None = None
    low: int | None = None
    high: int | None = None

    def broken(self) -> F.Column:
        c = F.col(self.column)
        if self.values is not None:
            bad = ~c.isin(*self.values)
        else:
            bad = ~c.between(self.low, self.high)
        return c.isNotNull() & bad


# Required columns of the rental tables.
RENTAL_NOT_NULL = {
    "film": ["film_id", "language_id", "last_update", "rental_duration", "rental_rate",
             "replacement_cost", "title"],
    "actor": ["actor_id", "first_name", "last_name", "last_update"],
    "category": ["category_id", "last_update", "name"],
    "film_actor": ["actor_id", "film_id", "last_update"],
    "film_category": ["category_id", "film_id", "last_update"],
    "inventory": ["film_id", "inventory_id", "last_update", "store_id"],
    "rental": ["customer_id", "inventory_id", "last_update", "rental_date", "rental_id", "staff_id"],
    "payment": ["amount", "customer_id", "payment_date", "payment_id", "rental_id", "staff_id"],
}

# Primary keys of the rental tables.
RENTAL_PRIMARY_KEYS = {
    "film": ["film_id"],
    "actor": ["actor_id"],
    "category": ["category_id"],
    "inventory": ["inventory_id"],
    "rental": ["rental_id"],
    "film_actor": ["actor_id", "film_id"],
    "film_category": ["film_id", "category_id"],
    "payment": ["payment_date", "payment_id"],
}

# Other unique keys of the rental tables.
RENTAL_UNIQUE_KEYS = {
    "rental": [["rental_date", "inventory_id", "customer_id"]],
}

# References between the rental tables.
RENTAL_FOREIGN_KEYS = [
    ForeignKey("film_actor", "actor_id", "actor", "actor_id"),
    ForeignKey("film_actor", "film_id", "film", "film_id"),
    ForeignKey("film_category", "film_id", "film", "film_id"),
    ForeignKey("film_category", "category_id", "category", "category_id"),
    ForeignKey("inventory", "film_id", "film", "film_id"),
    ForeignKey("rental", "inventory_id", "inventory", "inventory_id"),
    ForeignKey("payment", "rental_id", "rental", "rental_id"),
]

# Value domains of the rental tables.
RENTAL_DOMAINS = [
    Domain("film", "rating", values=tuple(MPAA_RATINGS)),
    Domain("film", "release_year", low=RELEASE_YEAR_RANGE[0], high=RELEASE_YEAR_RANGE[1]),
]


def _rule(kind: str, cols: list[str]) -> str:
    return f"{kind}({','.join(cols)})"


def null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def _key(df: DataFrame, cols: list[str]) -> str:
    """SQL for the values of key columns as texts that are equal where the values are."""
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    return f"array({', '.join(f'string(unix_micros(`{c}`))' if c in times else f'string(`{c}`)' for c in cols)})"


def constraint_report(tables: dict[str, DataFrame],
                      not_null: dict[str, list[str]] = RENTAL_NOT_NULL,
                      primary_keys: dict[str, list[str]] = RENTAL_PRIMARY_KEYS,
                      unique_keys: dict[str, list[list[str]]] = RENTAL_UNIQUE_KEYS,
                      foreign_keys: list[ForeignKey] = RENTAL_FOREIGN_KEYS,
                      domains: list[Domain] = RENTAL_DOMAINS) -> DataFrame:
    """``table_name, rule, violations`` for every rule, zero counts included.

    Every table is read once and all rules share one shuffle: a row sends, for
    each rule it takes part in, the rule's number and its key, and for a
    reference both sides send.  A rule on keys counts the rows without a NULL
    key part that share their key; a reference, those whose key no parent sent;
    a rule on single rows, the rows that break it.
    """
    rules: list[tuple[str, str, str]] = []  # table, kind of check and name of each rule
    sent: dict[str, list[Column]] = {table: [] for table in tables}

    def sends(key: str = "CAST(NULL AS ARRAY<STRING>)", parent: bool = False) -> str:
        return f"struct({len(rules)} AS number, {key} AS key, {int(not parent)}L AS rows, {parent} AS parent)"

    def send_key(table: str, cols: list[str], parent: bool = False) -> None:
        complete = " AND ".join(f"`{c}` IS NOT NULL" for c in cols)
        sent[table].append(F.expr(f"IF({complete}, {sends(_key(tables[table], cols), parent)}, NULL)"))

    for table, cols in not_null.items():
        for c in cols:
            sent[table].append(F.expr(f"IF(`{c}` IS NULL, {sends()}, NULL)"))
            rules.append((table, "row", _rule("not_null", [c])))
    for d in domains:
        sent[d.table].append(F.when(d.broken(), F.expr(sends())))
        rules.append((d.table, "row", _rule("domain", [d.column])))
    keys = [("primary_key", t, k) for t, k in primary_keys.items()]
    keys += [("unique", t, k) for t, ks in unique_keys.items() for k in ks]
    for kind, table, key in keys:
        send_key(table, key)
        rules.append((table, "key", _rule(kind, key)))
    for fk in foreign_keys:
        send_key(fk.table, [fk.column])
        send_key(fk.parent, [fk.parent_column], parent=True)
        rules.append((fk.table, "reference", _rule("foreign_key", [fk.column])))

    rows = reduce(DataFrame.unionByName, [
        tables[table].select(F.inline(F.array_compact(F.array(*parts)))) for table, parts in sent.items() if parts])
    per_key = rows.groupBy("number", "key").agg(F.sum("rows").alias("rows"), F.max("parent").alias("parent"))
    numbered = rows.sparkSession.createDataFrame(
        [(n, *rule) for n, rule in enumerate(rules)], "number int, table_name string, kind string, rule string")
    broken = (F.when(F.col("kind") == "key", F.when(F.col("rows") > 1, F.col("rows")))
              .when(F.col("kind") == "reference", F.when(~F.col("parent"), F.col("rows"))).otherwise(F.col("rows")))
    # One row for each rule: its size does not depend on the tables.
    counts = (per_key.join(F.broadcast(numbered.select("number", "kind")), "number")
              .groupBy("number").agg(F.sum(broken).alias("violations")))
    return numbered.join(counts, "number", "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def film_domain_violations(film: DataFrame, domains: list[Domain] = RENTAL_DOMAINS) -> DataFrame:
    """``film_id, rule`` for each film value outside its domain."""
    rules = [d for d in domains if d.table == "film"]
    flagged = film.select("film_id", F.array(*[F.when(d.broken(), F.lit(d.column)) for d in rules])
                          .alias("_rules"))
    return flagged.select("film_id", F.explode(F.filter("_rules", lambda r: r.isNotNull())).alias("rule"))


def missing_fields(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a NULL required field, plus ``missing``: those fields' names in column order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.withColumn("missing", F.filter(names, lambda n: n.isNotNull()))
            .filter(F.size("missing") > 0))


def repeated_values(df: DataFrame, col: str, name: str = "copies") -> DataFrame:
    """Non-NULL values of ``col`` on two or more rows, with their row count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) > 1))
