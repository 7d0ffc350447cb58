"""Sinks: landing raw tables, publishing the conformed and serving layers, the audit log, exports.

Every table write goes through `tables.publish`, so a rerun or a restart after a stop ends
with the same committed contents and a half-written table is never readable by name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lifebook.schemas import APP_EVENTS
from lifebook.session import checkpoint_base
from lifebook.sources import tables
from lifebook.sources.raw import read_raw


def _counts(parts: Sequence[tuple[str, str | None, DataFrame]]) -> DataFrame:
    """One row per object with its row count; one small aggregate each, unioned."""
    rows = []
    for name, layer, df in parts:
        cols = [F.lit(name).alias("object_name")]
        if layer is not None:
            cols.append(F.lit(layer).alias("layer"))
        rows.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(*cols, "n_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _publish_counted(df: DataFrame, root: str, name: str, run_id: str) -> int:
    """Commit `df` as table `name` and return its number of rows, counted while they are written."""
    written = Observation()
    tables.publish(df.observe(written, F.count(F.lit(1)).alias("n_rows")), root, name, run_id=run_id)
    return written.get["n_rows"]


def land_tables(spark: SparkSession, source: str, target: str, names: Sequence[str]) -> DataFrame:
    """Copy raw tables, read with their declared schemas, unchanged into bronze tables under `target`.

    Returns (table_name, n_rows), counted on what was committed.
    """
    run_id = tables.new_run_id()
    for name in names:
        tables.publish(read_raw(spark, source, name), target, name, run_id=run_id)
    counts = _counts([(n, None, tables.read_table(spark, target, n)) for n in names])
    return counts.withColumnRenamed("object_name", "table_name")


def publish_layers(spark: SparkSession, bronze: str, target: str,
                   silver: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
                   gold: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> DataFrame:
    """Full refresh of a domain.

    `silver` maps each silver table name to (bronze table, conform function); they are
    stored under `target`.  `gold` maps each serving view name to a function of the
    stored silver tables.  Tables and views are both registered by name in the session.  Returns
    (object_name, layer, n_rows) as of the end of the run.
    """
    run_id = tables.new_run_id()
    rows = [(name, "silver", _publish_counted(conform(tables.read_table(spark, bronze, raw_name)), target, name, run_id))
            for name, (raw_name, conform) in silver.items()]
    stored = {name: tables.read_table(spark, target, name) for name in silver}
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    views = {}
    for name, build in gold.items():
        view = build(stored)
        view.createOrReplaceTempView(name)
        views[name] = spark.table(name)
    counted = spark.createDataFrame(rows, "object_name string, layer string, n_rows long")
    return counted.unionByName(_counts([(n, "gold", df) for n, df in views.items()]))


# Actions an assessor may record against a claim.
ACCEPTED_ACTIONS = ("accept_synopsis", "edit_synopsis", "record_referral")


def append_actions(actions: DataFrame, target: str) -> DataFrame:
    """Append accepted actions to the audit log at `target`; return the rejected rows.

    Each accepted row gets a new `event_id` and the time of the write; a NULL payload is
    stored as ''.  Appending never rewrites earlier log files.
    """
    ok = F.col("action").isin(*ACCEPTED_ACTIONS)
    accepted = actions.filter(F.coalesce(ok, F.lit(False))).select(
        F.expr("uuid()").alias("event_id"), "claim_no", "user_role", "action",
        F.coalesce(F.col("payload"), F.lit("")).alias("payload"), F.current_timestamp().alias("ts"),
    )
    accepted.select([f.name for f in APP_EVENTS.fields]).write.mode("append").parquet(target)
    return actions.filter(~F.coalesce(ok, F.lit(False)))


def read_actions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(APP_EVENTS).parquet(target)


def export_partitioned(df: DataFrame, root: str, name: str, partition_by: str) -> DataFrame:
    """Write an export to `<root>/<name>` as Parquet partitioned by one column, in place of the previous one."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def merge_into(root: str, name: str, batch: DataFrame, merge) -> DataFrame:
    """Merge a batch into stored table `name` under `root`: a new committed version of the same name.

    `merge(stored, batch)` returns the merged rows with an `action` column.  They are
    checkpointed once, the table without `action` is committed under `name`, and the rows with
    their actions are returned.  Merging the same batch again commits the same table.
    """
    spark = batch.sparkSession
    checkpoint_base(spark)
    merged = merge(tables.read_table(spark, root, name), batch).checkpoint()
    tables.publish(merged.drop("action"), root, name)
    return merged
