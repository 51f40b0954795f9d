"""Synthetic tables of people, shop users and orders.

Rows come from ``spark.range`` and every random value is a hash of the row
id, the seed and a per-column salt, so the same (n, seed) gives the same rows
however the range is partitioned and whichever task is re-run after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Role and region codes of generated shop users.
ROLES = ["ROLE001", "ROLE002", "ROLE003", "ROLE004", "ROLE005"]
REGIONS = ["REG001", "REG002", "REG003", "REG004", "REG005"]


def uniform(n_values: int, seed: int, salt: str, key: str = "id") -> Column:
    """Integer in ``[0, n_values)`` drawn from the row's ``key``, ``seed`` and ``salt``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit(salt)), F.lit(n_values)).cast("int")


def generate_ages(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` rows: id 1..n and a uniform age 0-99."""
    return spark.range(1, n + 1).select(F.col("id"), uniform(100, seed, "age").alias("age"))


def generate_heights(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` people: gender drawn once, height from 0-219 lifted into 100-219.

    Under 50 adds 50; if still under 100, men add 100 and women 50.
    """
    base = spark.range(1, n + 1).select(
        "id", F.when(uniform(2, seed, "gender") == 0, "M").otherwise("F").alias("gender"),
        uniform(220, seed, "height").alias("h"))
    h = F.when(F.col("h") < 50, F.col("h") + 50).otherwise(F.col("h"))
    lifted = F.when(h < 100, h + F.when(F.col("gender") == "M", 100).otherwise(50)).otherwise(h)
    return base.select("id", "gender", lifted.cast("int").alias("height"))


def _register_date(seed: int, salt: str) -> Column:
    """Unpadded ``yyyy-M-d`` in 2000-2015 with day 1-28 (always a real date)."""
    return F.concat_ws("-", (uniform(16, seed, salt + "y") + 2000).cast("string"),
                       (uniform(12, seed, salt + "m") + 1).cast("string"),
                       (uniform(28, seed, salt + "d") + 1).cast("string"))


def generate_users(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` shop users with gender, age 10-59, registration date, role and region."""
    age = uniform(60, seed, "age")
    return spark.range(1, n + 1).select(
        F.col("id").cast("string").alias("user_id"),
        F.when(uniform(2, seed, "gender") == 0, "M").otherwise("F").alias("gender"),
        F.when(age < 10, age + 10).otherwise(age).cast("int").alias("age"),
        _register_date(seed, "reg").alias("register_date"),
        F.element_at(F.array(*[F.lit(r) for r in ROLES]), uniform(len(ROLES), seed, "role") + 1).alias("role"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), uniform(len(REGIONS), seed, "region") + 1)
         .alias("region"))


def generate_orders(spark: SparkSession, n: int, n_users: int, seed: int = 0) -> DataFrame:
    """``n`` orders: id 0..n-1, date as for users, product 1-10, price floored at 10."""
    return spark.range(0, n).select(
        F.col("id").cast("string").alias("order_id"),
        _register_date(seed, "order").alias("order_date"),
        (uniform(10, seed, "product") + 1).cast("int").alias("product_id"),
        F.greatest(uniform(2000, seed, "price"), F.lit(10)).cast("int").alias("price"),
        (uniform(n_users, seed, "user") + 1).cast("string").alias("user_id"))
