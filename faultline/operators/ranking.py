"""Ordering within a group without sending the whole group to one task.

``Window.partitionBy(group)`` places every row of a group in one task; with one
repository holding a large share of all rows that task becomes the job.  These
helpers instead range-partition the rows by (group, order), so a large group is
spread over many consecutive partitions, and fix up each partition's offsets
from a small per-partition summary (at most partitions + groups rows).

The sorted rows are stored once (in the shared checkpoint folder) so the
partition numbers used by the summary and by the rows are the same computation
even if tasks are retried.  The summary is sent to the rows, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import stored

_PID = "__pid"
_IDX = "__idx"


def _sorted_tagged(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    tagged = (
        df.orderBy(*[F.col(g).asc() for g in group], *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
    )
    return stored(tagged)


def position_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order within the group (end it with a unique key)
    for positions to be reproducible.
    """
    group = list(group)
    tagged = _sorted_tagged(df, group, order)
    per_part = tagged.groupBy(_PID, *group).agg(
        F.min(_IDX).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = tagged.join(F.broadcast(per_part.select(_PID, *group, "__first", "__before")), [_PID, *group])
    pos = (F.col(_IDX) - F.col("__first") + F.col("__before") + 1).cast("long")
    return out.withColumn(name, pos).drop(_PID, _IDX, "__first", "__before")


def previous_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the previous row of the group.

    The first row of each group gets NULLs.  Rows are range-partitioned by
    (group, order); the previous row of a partition's first row comes from the
    last row of the same group in an earlier partition.
    """
    group = list(group)
    tagged = _sorted_tagged(df, group, order)
    in_part = Window.partitionBy(_PID, *group).orderBy(_IDX)
    out = tagged
    for c in columns:
        out = out.withColumn(prefix + c, F.lag(c).over(in_part))
    last_struct = F.struct(*[F.col(c) for c in columns])
    per_part = tagged.groupBy(_PID, *group).agg(
        F.min(_IDX).alias("__first"), F.max_by(last_struct, F.col(_IDX)).alias("__last")
    )
    across = Window.partitionBy(*group).orderBy(_PID)
    per_part = per_part.withColumn("__carry", F.lag("__last").over(across)).select(
        _PID, *group, "__first", "__carry"
    )
    out = out.join(F.broadcast(per_part), [_PID, *group])
    for c in columns:
        out = out.withColumn(
            prefix + c,
            F.when(F.col(_IDX) == F.col("__first"), F.col("__carry")[c]).otherwise(F.col(prefix + c)),
        )
    return out.drop(_PID, _IDX, "__first", "__carry")


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int, name: str | None = None
) -> DataFrame:
    """Keep the first ``limit`` rows of each group by ``order``.

    Uses ``row_number() <= limit``, which Spark plans as a partial group limit
    before the shuffle, so at most ``limit`` rows per group leave each task.
    With ``name`` the 1-based rank is kept as that column.
    """
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    out = df.withColumn("__rn", rn).where(F.col("__rn") <= limit)
    if name:
        return out.withColumnRenamed("__rn", name).withColumn(name, F.col(name).cast("int"))
    return out.drop("__rn")
