"""Bulk table maintenance.

Changes a database would apply row by row - deletes, stamped updates, key
cascades, column defaults, validated appends - are applied here to whole
tables.  Each operator returns the new table contents; the caller stores them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillframe.functions.dates import utc_timestamp
from tillframe.sources import writers
from tillframe.sources.tables import path_or_none


def purge_before(df: DataFrame, col: str, cutoff) -> DataFrame:
    """Rows that remain after deleting those dated before ``cutoff``; undated rows stay."""
    day = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    return df.filter(F.col(col).isNull() | (F.col(col) >= F.lit(day)))


def references(keys: DataFrame, key: str, children: dict[str, DataFrame]) -> DataFrame:
    """Keys still referenced by child tables, with one flag per child.

    ``children`` maps a flag name to a child DataFrame holding ``key``.  Only
    keys referenced at least once are returned; deleting them would break a
    reference, so a delete must be refused while this is non-empty.
    """
    out = keys.select(key).distinct()
    flags = []
    for flag, child in children.items():
        present = child.select(key).distinct().withColumn(flag, F.lit(True))
        out = out.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        flags.append(flag)
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return out.filter(any_flag)


def delete_unreferenced(table: DataFrame, doomed: DataFrame, key: str,
                        children: dict[str, DataFrame]) -> DataFrame:
    """Table rows left after deleting ``doomed`` keys; refused if any is referenced."""
    blocking = references(doomed, key, children)
    if blocking.limit(1).count() > 0:
        raise ValueError(f"delete refused: some {key} values are still referenced")
    return table.join(doomed.select(key), key, "left_anti")


def delete_free(table: DataFrame, doomed: DataFrame, key: str, blocked: DataFrame) -> DataFrame:
    """Table rows left after deleting the ``doomed`` keys, save those that ``blocked`` lists."""
    return table.join(doomed.select(key).join(blocked, key, "left_anti"), key, "left_anti")


def update_and_stamp(table: DataFrame, changes: DataFrame, key: str, at,
                     stamp_col: str = "last_update") -> DataFrame:
    """Apply ``changes`` (key plus new column values) and stamp every updated row.

    A row counts as updated when its key is in ``changes``, even if no value
    actually changed; other rows are untouched, stamp included.
    """
    changed_cols = [c for c in changes.columns if c != key]
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed_cols]).withColumn(
        "_hit", F.lit(True))
    joined = table.join(renamed, key, "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for f in table.schema.fields:
        if f.name in changed_cols:
            cols.append(F.when(hit, F.col(f"_new_{f.name}").cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        elif f.name == stamp_col:
            cols.append(F.when(hit, _ts(at)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


def _ts(at) -> Column:
    return at if isinstance(at, Column) else utc_timestamp(at)


def cascade_key_update(child: DataFrame, fk: str, mapping: DataFrame,
                       old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Carry changed parent keys into a child table (``ON UPDATE CASCADE``)."""
    m = mapping.select(F.col(old).alias(fk), F.col(new).alias("_new"))
    return (child.join(m, fk, "left")
            .withColumn(fk, F.coalesce(F.col("_new"), F.col(fk)))
            .select(*child.columns))


def rename_keys(parent: DataFrame, key: str, mapping: DataFrame,
                old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Apply an old-to-new key mapping to the parent table itself."""
    return cascade_key_update(parent, key, mapping, old, new)


def apply_defaults(batch: DataFrame, schema: T.StructType, defaults: dict[str, object],
                   at=None, stamp_col: str = "last_update") -> DataFrame:
    """Complete a batch with the table's columns, filling omitted ones.

    Columns the batch carries keep their values, NULLs included.  Omitted
    columns take their default, the stamp column takes ``at``, and the rest
    are NULL.  The result has the table's schema and column order.
    """
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        elif f.name == stamp_col and at is not None:
            cols.append(_ts(at).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a batch to a table's schema; numbers are rounded before integer casts."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            c = F.round(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def assign_ids(df: DataFrame, order: list[Column], start: int = 1, name: str = "id") -> DataFrame:
    """Give rows increasing ids ``start, start+1, ...`` in ``order``, without a one-task window."""
    from tillframe.operators.sequence import number_rows
    return number_rows(df, order, None, name).withColumn(name, F.col(name) + (start - 1))


def audit_rows(batch: DataFrame, at, first_id: int = 1) -> DataFrame:
    """One audit row per inserted sale, ids ``first_id`` onwards.

    The text names product and client and is NULL if either is NULL.
    """
    described = batch.select(
        F.concat(F.lit("A new sale has been recorded for "), F.col("product"),
                 F.lit(" by client "), F.col("client")).alias("log_description"))
    numbered = assign_ids(described, [F.col("log_description").asc_nulls_last()], first_id, "audit_id")
    stamp = F.lit(dt.datetime.fromisoformat(at) if isinstance(at, str) else at).cast("timestamp_ntz")
    return numbered.select(F.col("audit_id").cast("bigint"), "log_description",
                           stamp.alias("log_timestamp"))


def append_batches(table_path: str, report_path: str, rows: DataFrame, batch: Column, rule: Column) -> DataFrame:
    """Append ``rows`` to a stored table, each of their batches accepted or rejected whole.

    ``batch`` names a row's batch and ``rule`` is true for a bad row; one bad
    row rejects its batch.  All batches are checked in one pass, the outcome
    replaces the report at ``report_path``, and the accepted ones are written in
    one job.  The table is partitioned by ``batch``, and a batch replaces its
    own partition, so a repeated run appends nothing twice.  Returns the
    report: ``batch, accepted, bad_rows``.
    """
    named = rows.withColumn("batch", batch)
    (named.groupBy("batch").agg(F.count_if(rule).alias("bad_rows"))
     .select("batch", (F.col("bad_rows") == 0).alias("accepted"), "bad_rows").write.mode("overwrite").parquet(report_path))
    report = rows.sparkSession.read.parquet(report_path)
    accepted = report.where("accepted").select(F.col("batch").alias("_accepted"))
    writers.overwrite_partitions(named.join(accepted, F.col("batch").eqNullSafe(F.col("_accepted")), "left_semi"),
                                 table_path, "batch")
    return report


def record_sales(spark, sales_path: str, audit_path: str, batch: DataFrame, at, batch_id: str) -> DataFrame:
    """Add a batch to the sales table and one audit row per sale to the audit log.

    Both tables are partitioned by ``batch_id``.  Audit ids continue after the
    largest id of the log.  A batch whose audit rows are stored is complete,
    and recording it again changes nothing; one that was cut short before that
    replaces its own sales.  Returns the batch's audit rows.
    """
    logged = path_or_none(spark, audit_path)
    own = None if logged is None else logged.where(F.col("batch_id").cast("string") == batch_id)
    if own is None or own.isEmpty():
        last = 0 if logged is None else logged.agg(F.max("audit_id")).first()[0] or 0
        name = F.lit(batch_id)
        writers.overwrite_partitions(batch.withColumn("batch_id", name), sales_path, "batch_id")
        writers.overwrite_partitions(audit_rows(batch, at, last + 1).withColumn("batch_id", name), audit_path, "batch_id")
        own = spark.read.parquet(audit_path).where(F.col("batch_id").cast("string") == batch_id)
    return own.drop("batch_id")
