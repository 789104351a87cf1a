"""Window helpers shared by the cleaning and feature operators.

All frames are ordered by time within one key and count rows, never clock
time.  Wide sliding frames are put together from running statistics, which
costs O(n) per key instead of O(n x width).
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(key: str, ts: str):
    return Window.partitionBy(key).orderBy(ts)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def next_non_null(value: str, key: str, ts: str) -> Column:
    """The next non-null value of ``value`` after the current row, in time order."""
    return F.expr(
        f"lead({_q(value)}, 1) IGNORE NULLS OVER (PARTITION BY {_q(key)} ORDER BY {_q(ts)})"
    )


def prev_non_null(value: str, key: str, ts: str) -> Column:
    """The previous non-null value of ``value`` before the current row, in time order."""
    return F.expr(
        f"lag({_q(value)}, 1) IGNORE NULLS OVER (PARTITION BY {_q(key)} ORDER BY {_q(ts)})"
    )


def fill_edges(df: DataFrame, key: str, ts: str, cols, order: str = "backward") -> DataFrame:
    """Fill nulls per key from the next non-null value, then from the previous one.

    ``order="forward"`` tries the previous value first.  Values never cross keys.
    """
    out = df
    for c in cols:
        nxt = next_non_null(c, key, ts)
        prv = prev_non_null(c, key, ts)
        first, second = (nxt, prv) if order == "backward" else (prv, nxt)
        out = out.withColumn(c, F.coalesce(F.col(c), first, second))
    return out


def rolling_stats(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    rows: int,
    min_rows: int,
    mean_col: str | None = None,
    std_col: str | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Trailing mean and sample deviation over ``rows`` rows, null below ``min_rows`` values.

    The frame is the current row and the ``rows - 1`` before it, or, with
    ``include_current=False``, the ``rows`` rows before it.  Each series is cut
    into blocks as long as the frame, so a frame is the end of one block and
    the start of the next.  Both parts come from running statistics that never
    leave their block: the cost is linear, and busy stretches elsewhere in the
    series cannot blur a quiet one.  A constant frame has deviation 0.
    """
    w = ordered(key, ts)
    v = F.col(value)

    def running(frame) -> Column:
        return F.struct(
            F.count(v).over(frame).alias("n"), F.avg(v).over(frame).alias("mean"),
            (F.var_pop(v).over(frame) * F.count(v).over(frame)).alias("m2"),
            F.min(v).over(frame).alias("lo"), F.max(v).over(frame).alias("hi"))

    tmp = df.withColumn("_rn", F.row_number().over(w) - 1).withColumn("_block", F.floor(F.col("_rn") / rows))
    block = Window.partitionBy(key, "_block")
    upto = (Window.unboundedPreceding, Window.currentRow)
    tmp = tmp.withColumn("_tail", running(block.orderBy(F.desc("_rn")).rowsBetween(*upto)))
    tmp = tmp.withColumn("_head", running(block.orderBy("_rn").rowsBetween(*upto)))
    fills_block = F.col("_rn") % rows == rows - 1
    tmp = tmp.withColumn("_tail", F.when(~fills_block, F.lag("_tail", rows - 1).over(w)))
    if not include_current:
        tmp = tmp.withColumns({c: F.lag(c, 1).over(w) for c in ("_head", "_tail")})
    a, b = F.coalesce("_tail.n", F.lit(0)), F.coalesce("_head.n", F.lit(0))
    n = a + b
    mean_a, mean_b = F.coalesce("_tail.mean", "_head.mean"), F.coalesce("_head.mean", "_tail.mean")
    gap = mean_b - mean_a
    m2 = F.coalesce("_tail.m2", F.lit(0.0)) + F.coalesce("_head.m2", F.lit(0.0)) + gap * gap * a * b / n
    constant = F.least("_tail.lo", "_head.lo") == F.greatest("_tail.hi", "_head.hi")
    if mean_col:
        tmp = tmp.withColumn(mean_col, F.when(n >= max(min_rows, 1), mean_a + gap * b / n))
    if std_col:
        tmp = tmp.withColumn(std_col, F.when(n >= max(min_rows, 2), F.when(constant, F.lit(0.0)).otherwise(F.sqrt(m2 / (n - 1)))))
    return tmp.drop("_rn", "_block", "_tail", "_head")


def run_position(df: DataFrame, key: str, order: str, condition: Column, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its run of rows meeting ``condition``.

    Rows that fail the condition (or where it is null) get 0.  The position
    is the row number minus that of the latest failing row, so one ordered
    window per key suffices (gaps and islands without a second sort).
    """
    w = ordered(key, order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = F.coalesce(condition, F.lit(False))
    tmp = df.withColumn("_ok", ok).withColumn("_rn", F.row_number().over(w))
    last_fail = F.coalesce(F.max(F.when(~F.col("_ok"), F.col("_rn"))).over(run), F.lit(0))
    return tmp.withColumn(
        out, F.when(F.col("_ok"), F.col("_rn") - last_fail).otherwise(F.lit(0)).cast("long")
    ).drop("_ok", "_rn")


def global_position(df: DataFrame, order, out: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them into one task.

    Rows are range-partitioned and sorted within partitions by ``order``;
    each row gets its index inside its partition, and partition offsets come
    from the running sum of per-partition counts, a table of at most one row
    per partition.  The tagged rows are checkpointed first, so the indices
    stay fixed however often the result is read.
    """
    from meterwise.plans.storage import checkpoint

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = checkpoint(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_off") + local + 1).cast("int")
    ).drop("_pid", "_mid", "_off")
