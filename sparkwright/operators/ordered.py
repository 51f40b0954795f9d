"""Order-dependent operators that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into
one task. Both operators here cut each key's ordered sequence into blocks of
the ordering column (line-number blocks, time buckets), do the ordered work
inside each bounded block, and stitch blocks together through a small table
with one row per block. The result is exact and does not depend on how the
input was split into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import materialize


def running_count(df: DataFrame, keys: Sequence[str], pos: str, flag: Column,
                  out: str = "record_no", block_size: int = 1 << 16) -> DataFrame:
    """Add ``out``: how many rows with ``flag`` true lie at or before ``pos`` in the key.

    ``flag`` may also be a number, which is then summed.

    Rows are grouped into blocks of ``block_size`` consecutive ``pos`` values;
    each block is counted locally and offset by the flagged rows of all earlier
    blocks of the same key.
    """
    keys = list(keys)
    block = F.floor(F.col(pos) / F.lit(block_size)).alias("_block")
    flagged = df.withColumn("_flag", flag.cast("int")).withColumn("_block", block)
    local = flagged.withColumn("_local", F.sum("_flag").over(
        Window.partitionBy(*keys, "_block").orderBy(pos)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = flagged.groupBy(*keys, "_block").agg(F.sum("_flag").alias("_total"))
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, "_block"], "inner")
                 .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
                 .drop("_flag", "_block", "_local", "_offset"))


def number_in_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "number",
                     size: str | None = None) -> DataFrame:
    """Add ``out``, each row's place in its group from 0 in ``order``, and optionally the group's ``size``.

    Spark sorts the rows over all tasks, whatever their groups; a task's rows are
    then offset by how many of their group stand in the tasks before. Group columns
    must not be null. Rows equal in ``order`` are numbered in any order.
    """
    groups = list(groups)
    ordered = materialize(df.orderBy(*groups, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of such an id are the number of the task.
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33))
    runs = materialize(ordered.groupBy(*groups, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")), "runs")
    whole = Window.partitionBy(*groups)
    before = F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")
    shifts = runs.select(*groups, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("_size"))
    numbered = ordered.join(shifts, [*groups, "_task"]).withColumn(out, F.col("_at") + F.col("_shift"))
    if size:
        numbered = numbered.withColumn(size, F.col("_size"))
    return numbered.drop("_at", "_task", "_shift", "_size")


def next_in_order(df: DataFrame, keys: Sequence[str], ts: str, out: str = "next_ts",
                  bucket_seconds: int = 300) -> DataFrame:
    """Add ``out``: the key's next ``ts`` in time order (null for its last row).

    Rows with equal ``ts`` follow each other with a zero gap. Rows are ranked
    within ``bucket_seconds`` time buckets; the last row of a bucket takes the
    first time of the key's next non-empty bucket.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_timestamp(F.col(ts)) / F.lit(bucket_seconds))
    bucketed = df.withColumn("_bucket", bucket)
    local = bucketed.withColumn("_next", F.lead(ts).over(
        Window.partitionBy(*keys, "_bucket").orderBy(ts)))
    firsts = bucketed.groupBy(*keys, "_bucket").agg(F.min(ts).alias("_first"))
    following = firsts.select(*keys, "_bucket", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_next_bucket"))
    return (local.join(following, [*keys, "_bucket"], "inner")
                 .withColumn(out, F.coalesce("_next", "_next_bucket"))
                 .drop("_bucket", "_next", "_next_bucket"))


def dense_index(keys: DataFrame, col: str, out: str = "index", buckets: int = 1024) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1, without ordering them in one task.

    Values are hashed into ``buckets`` groups, numbered within each group and
    offset by the sizes of the groups before it (a table of ``buckets`` rows).
    """
    distinct = keys.select(col).where(F.col(col).isNotNull()).distinct()
    grouped = distinct.withColumn("_bucket", F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)))
    sizes = grouped.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = grouped.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)))
    return (local.join(F.broadcast(offsets), "_bucket", "inner")
                 .select(col, (F.col("_offset") + F.col("_rn") - 1).alias(out)))
