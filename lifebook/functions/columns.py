"""Column and DataFrame helpers shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifebook.session import checkpoint_base

_MICROS_PER_DAY = 86_400_000_000


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first row under `order`, then every other column ascending, NULLs first.

    The trailing tie-breakers make the choice a total order, so the result does not depend
    on input order and exact repeats collapse to one row.  `row_number() == 1` lets Spark
    insert a partial per-partition group limit before the shuffle, so a hot key sends at most
    one row per map task.
    """
    others = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order, *others)
    return df.withColumn("_keep_rn", F.row_number().over(w)).filter(F.col("_keep_rn") == 1).drop("_keep_rn")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from `start` to `end` (dates); NULL if either is NULL, may be negative."""
    return F.datediff(end, start)


def round_ratio(num: Column, den: Column, scale: int, times: int = 1) -> Column:
    """times * num / den for integer num and den, rounded half away from zero at `scale`.

    Exact at any size: with m = times * 10^scale, the rounded value is the integer quotient
    of (2|num|m + den) by 2 den, with the sign of num, scaled back.  The quotient is taken as
    (a - a % b) / b, which divides exactly, so no intermediate decimal rounding can flip a
    digit.  NULL when den is 0 or NULL.
    """
    m = times * 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(2 * m).cast("decimal(38,0)") + d).cast("decimal(38,0)")
    b = (d * F.lit(2).cast("decimal(38,0)")).cast("decimal(38,0)")
    quotient = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(d > 0, F.signum(n) * quotient.cast("double") / F.lit(float(10 ** scale)))


def pct(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole rounded half up at `scale` on the exact value; NULL for a zero whole."""
    return round_ratio(part, whole, scale, times=100)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def as_date(value) -> Column:
    """A report date literal from a `datetime.date` or ISO string."""
    return F.lit(str(value)).cast("date")


def string_list(values: Sequence[str]) -> Column:
    """Literal array<string>."""
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def compact_list(*items: Column) -> Column:
    """Array of the non-NULL items, in order."""
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted over all partitions and stored, with their position from 0 in `_at`; `_rows` is their number.

    The rows are dealt out in ranges once.  Positions and range sizes both come from the stored rows,
    so they belong together; only one small row per range is broadcast.
    """
    checkpoint_base(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the id are the partition, the lower 33 the row in it.
    stored = stored.withColumn("_range", F.shiftright("_id", 33)).withColumn("_id", F.col("_id").bitwiseAND((1 << 33) - 1))
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_start"),
                          F.sum("_size").over(Window.partitionBy()).alias("_rows"))
    return stored.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_id")).alias("_at"), "_rows")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      total: str | None = None) -> DataFrame:
    """Number every row 1..n in `order` (a total order) without funnelling rows through one task.

    With `total`, the row count n is added as a column.
    """
    more = [F.col("_rows").cast("bigint").alias(total)] if total else []
    return _in_order(df, order).select((F.col("_at") + 1).cast("bigint").alias(name), *df.columns, *more)


def row_number_within(df: DataFrame, key: str, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1.. within each `key` in `order`, even when one key holds most rows."""
    placed = _in_order(df, [F.col(key).asc_nulls_first(), *order])
    first = placed.groupBy(F.col(key).alias("_key")).agg(F.min("_at").alias("_first"))
    joined = placed.join(first, placed[key].eqNullSafe(first["_key"]))
    return joined.select(*df.columns, (F.col("_at") - F.col("_first") + 1).cast("int").alias(name))
