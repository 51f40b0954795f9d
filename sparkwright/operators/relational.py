"""General relational operators: projections, filters, joins, counts, top-k.

Most rows of a report are a single built-in call; these helpers add the
parts Spark leaves to the caller: deterministic tie-breaking before a limit,
a top-k per group that stays exact when one group is huge, and broadcasting a
lookup table only after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table, in rows and in bytes, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 100_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows of the lookup side, and counts
    eight bytes for every column besides the length of its text. Larger
    tables are returned unmarked, so the join falls back to a shuffle join
    (with adaptive skew handling) instead of overflowing executor memory.
    """
    width = F.lit(8 * len(dim.columns))
    for name, kind in dim.dtypes:
        if kind == "string":
            width += F.coalesce(F.octet_length(name), F.lit(0))
    n, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return F.broadcast(dim) if n <= max_rows and (size or 0) <= max_bytes else dim


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "left",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table onto ``df``, broadcasting it when provably small."""
    return df.join(bounded_broadcast(dim, max_rows), on, how)


def semi_join(df: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` with a match in ``keys``; never multiplies rows."""
    return df.join(bounded_broadcast(keys, max_rows), on, "left_semi")


def count_by(df: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Rows per key combination; nulls form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate_columns(df: DataFrame, keys: Sequence[str], fn: str = "sum",
                      cols: Sequence[str] | None = None) -> DataFrame:
    """Apply one aggregate (sum, min, max, mean) to chosen or all columns.

    The key columns are aggregated too, as in a per-column reduction.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    func = {"sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg, "avg": F.avg}[fn]
    return df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        *[func(c).alias(c) for c in cols]).drop(*[f"_key_{k}" for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ``order`` must break every tie.

    Planned as a per-partition top-k and a merge of ``k`` rows per partition,
    never a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: int = 64,
                    spread_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Exact and skew-safe: rows are first ranked within ``spread`` hash buckets
    of each group (on ``spread_by``, default all columns), keeping ``k`` per
    bucket, and only those survivors are ranked per group. One huge group is
    thus never sorted in a single task.
    """
    group = list(group)
    spread_cols = [F.col(c) for c in (spread_by or [c for c in df.columns if c not in group])]
    bucket = F.pmod(F.xxhash64(*spread_cols), F.lit(spread))
    first = (df.withColumn("_bucket", bucket)
               .withColumn("_r", F.row_number().over(
                   Window.partitionBy(*group, "_bucket").orderBy(*order)))
               .where(F.col("_r") <= k)
               .drop("_bucket", "_r"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
                 .where(F.col(rank_col) <= k))


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Combine several one-row aggregates into one row holding all their columns.

    The inputs are padded with typed nulls, unioned and collapsed with
    ``first(ignorenulls)``: a tiny global aggregation instead of a cross join.
    """
    fields = [f for df in aggregates for f in df.schema.fields]
    padded = []
    for df in aggregates:
        own = set(df.columns)
        padded.append(df.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
            for f in fields]))
    return union_all(*padded).agg(*[F.first(f.name, ignorenulls=True).alias(f.name)
                                    for f in fields])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
