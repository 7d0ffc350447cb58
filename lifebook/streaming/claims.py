"""Structured-streaming jobs that keep claims tables current as raw rows arrive.

Each job is one streaming aggregation keyed by claim (state kept in RocksDB, checkpointed), emitting changed
keys in update mode.  Those rows, and only those, are written to a Parquet folder partitioned by micro-batch; a
reader takes the newest row of each key.  A batch that is run again replaces its own partition.

Arrival order and batch boundaries do not change the result: the aggregates (minimum, counts, preferred row by a
total order) are order-independent and no row is dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lifebook.operators.cases import sla_from_times
from lifebook.operators.conform import state_rank
from lifebook.schemas import RAW
from lifebook.sources import tables
from lifebook.sources.raw import table_path

CLAIM_COLUMNS = [f.name for f in RAW["claim"].fields]


def read_raw_stream(spark: SparkSession, base: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of a raw table (a folder of files, or a single file) with its declared schema.

    `max_files` caps the files taken per micro-batch.
    """
    path = table_path(base, table)
    reader = spark.readStream.schema(RAW[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if tables.is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def claim_preference_key() -> Column:
    """A struct whose minimum over a claim's snapshots is the row that conforming keeps.

    Latest decided, lodge and event dates first (NULLs last), then the state furthest along,
    then every column ascending with NULLs first.  The whole row rides along at the end.
    """
    def latest(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_missing"), (-F.unix_date(F.col(c))).alias(f"{c}_neg")]

    return F.struct(
        *latest("decided_date"), *latest("lodge_date"), *latest("event_date"),
        (-state_rank(F.col("state"))).alias("state_neg"),
        *[F.col(c) for c in CLAIM_COLUMNS if c != "claim_no"],
    )


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_rows(spark: SparkSession, folder: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The row of each key from the latest micro-batch that has one; `schema` names the columns stored.

    Before the first batch there are none.
    """
    if not tables.exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "batch_id").alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in columns])


def changes_sink(folder: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that stores a batch's rows in its own partition, in place of an earlier attempt."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        shape(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)

    return sink


def start_keyed(df: DataFrame, sink, checkpoint: str, name: str, every: str | None = None) -> StreamingQuery:
    """Start a query whose state is in RocksDB, off the Java heap; the session keeps its own settings.

    It ends once everything present is processed, or goes on and looks for more `every` so often.  Only then are
    batches without new rows run, which timers may need.
    """
    conf, own = df.sparkSession.conf, {_STATE_PROVIDER: _ROCKSDB, "spark.sql.streaming.noDataMicroBatches.enabled": str(every is not None).lower()}
    before = {k: conf.get(k, None) for k in own}
    for k, v in own.items():
        conf.set(k, v)
    try:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name)
            .foreachBatch(sink).trigger(**trigger).start()
        )
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


# ------------------------------------------------------------ event history

HISTORY = "claim_event_history"
HISTORY_KEYS = ["claim_no", "event"]
HISTORY_SCHEMA = "claim_no string, event string, event_ts timestamp"


def event_history_changes(events: DataFrame) -> DataFrame:
    """Running first time per (claim, event), with a count of rows that had no time."""
    return events.filter(F.col("claim_no").isNotNull()).groupBy("claim_no", "event").agg(
        F.min("event_ts").alias("first_ts"), F.count_if(F.col("event_ts").isNull()).alias("n_untimed")
    )


def _history_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "claim_no", "event",
        F.when(F.col("n_untimed") > 0, F.lit(None)).otherwise(F.col("first_ts")).cast("timestamp").alias("event_ts"),
    )


def start_claim_event_history(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files: int | None = None) -> StreamingQuery:
    """Keep the conformed event history under `root` current from the raw claim_event stream."""
    changes = event_history_changes(read_raw_stream(spark, source, "claim_event", max_files))
    return start_keyed(changes, changes_sink(f"{root}/{HISTORY}", _history_rows), checkpoint, HISTORY)


# ------------------------------------------------------------ service level

SLA = "claim_sla"
SLA_KEYS = ["claim_no"]
SLA_SCHEMA = ("claim_no string, claim_type string, assessor string, lodge_ts timestamp, decided_ts timestamp, "
              "days_lodge_to_decision int, sla_days int, sla_breach boolean")


def sla_changes(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Per claim: its preferred snapshot so far and its lodged/decided event times so far.

    Claims and events are one stream (a union on a shared shape) aggregated by claim, so a
    late snapshot or event simply updates that claim's aggregate.
    """
    c = claims.filter(F.col("claim_no").isNotNull()).select(
        "claim_no", claim_preference_key().alias("pref"),
        F.lit(None).cast("string").alias("event"), F.lit(None).cast("timestamp").alias("event_ts"),
    )
    e = events.filter(F.col("claim_no").isNotNull()).select(
        "claim_no", F.lit(None).cast(c.schema["pref"].dataType).alias("pref"), "event", "event_ts"
    )
    ev, ts = F.col("event"), F.col("event_ts")
    return c.unionByName(e).groupBy("claim_no").agg(
        F.min("pref").alias("pref"),
        F.min(F.when(ev == "lodged", ts)).alias("lodge_min"),
        F.count_if((ev == "lodged") & ts.isNull()).alias("lodge_untimed"),
        F.min(F.when(ev == "decided", ts)).alias("decided_min"),
        F.count_if((ev == "decided") & ts.isNull()).alias("decided_untimed"),
    )


def _sla_rows(batch: DataFrame) -> DataFrame:
    known = batch.filter(F.col("pref").isNotNull())
    times = known.select(
        "claim_no", F.col("pref.claim_type").alias("claim_type"), F.col("pref.assessor").alias("assessor"),
        F.when(F.col("lodge_untimed") > 0, F.lit(None)).otherwise(F.col("lodge_min")).cast("timestamp")
        .alias("lodge_ts"),
        F.when(F.col("decided_untimed") > 0, F.lit(None)).otherwise(F.col("decided_min")).cast("timestamp")
        .alias("decided_ts"),
    )
    return sla_from_times(times)


def start_claim_sla(spark: SparkSession, source: str, root: str, checkpoint: str,
                    max_files: int | None = None) -> StreamingQuery:
    """Keep the claims service-level table under `root` current from the claim and claim_event streams."""
    changes = sla_changes(read_raw_stream(spark, source, "claim", max_files),
                          read_raw_stream(spark, source, "claim_event", max_files))
    return start_keyed(changes, changes_sink(f"{root}/{SLA}", _sla_rows), checkpoint, SLA)


# ------------------------------------------------------------ funnel

CURRENT = "claim_current"
CURRENT_KEYS = ["claim_no"]
CURRENT_SCHEMA = "claim_no string, claim_type string, state string, is_ntu boolean"


def current_claim_changes(claims: DataFrame) -> DataFrame:
    """Preferred snapshot per claim so far."""
    return claims.filter(F.col("claim_no").isNotNull()).groupBy("claim_no").agg(
        F.min(claim_preference_key()).alias("pref")
    )


def _current_rows(batch: DataFrame) -> DataFrame:
    return batch.select("claim_no", "pref.claim_type", "pref.state", "pref.is_ntu")


def start_current_claims(spark: SparkSession, source: str, root: str, checkpoint: str,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep each claim's current place in the funnel under `root` current from the raw claim snapshot stream.

    A claim that moves on is one new row; the funnel is counted from the narrow rows when it is read.
    """
    changes = current_claim_changes(read_raw_stream(spark, source, "claim", max_files))
    return start_keyed(changes, changes_sink(f"{root}/{CURRENT}", _current_rows), checkpoint, CURRENT)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, then stop it."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
