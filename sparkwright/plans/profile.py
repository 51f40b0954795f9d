"""Profiles of any table: what each column holds, per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.sources.tables import load


def column_profile(df: DataFrame, group: str) -> DataFrame:
    """Per value of ``group`` and column: rows, filled and distinct values, range, sum and mean.

    Columns come from the schema. Equal values are counted before the groups are
    summed up, so neither a common value nor a large group meets in one task.
    Numbers are compared as numbers, and other values as text.
    """
    entries = []
    for f in df.schema.fields:
        number = F.col(f.name) if isinstance(f.dataType, T.NumericType) else F.lit(None)
        entries.append(F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value"),
                                number.cast("decimal(38,9)").alias("number")))
    values = (df.select(F.col(group).alias(group), F.explode(F.array(*entries)).alias("e")).select(group, "e.*")
                .groupBy(group, "column", "value", "number").agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    order = F.when(filled, F.struct("number", "value"))
    total = F.sum(F.col("number").cast("double") * F.col("n"))
    n_filled = F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0))
    return values.groupBy(group, "column").agg(
        F.sum("n").alias("n"), n_filled.alias("n_filled"), F.count("value").alias("n_distinct"),
        F.min(order)["value"].alias("lowest"), F.max(order)["value"].alias("highest"),
        total.alias("total"), (total / F.nullif(n_filled, F.lit(0))).alias("average"))


def member_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the columns of the ``members`` table hold in each region."""
    return column_profile(load(spark, data_dir, "members"), "region")


def _profile_sql(column: str, numeric: bool) -> str:
    stats = f"CAST(sum({column}) AS DOUBLE), avg({column})" if numeric else "NULL, NULL"
    return (f"SELECT region, '{column}', count(*), count({column}), count(DISTINCT {column}), "
            f"CAST(min({column}) AS VARCHAR), CAST(max({column}) AS VARCHAR), {stats} FROM members GROUP BY region")


MEMBER_COLUMN_PROFILE_SQL = (
    'SELECT * FROM (' + " UNION ALL ".join(_profile_sql(c, c in ("age", "height_cm")) for c in (
        "user_id", "gender", "age", "register_date", "role", "region", "height_cm"))
    + ') AS p(region, "column", n, n_filled, n_distinct, lowest, highest, total, average)')
