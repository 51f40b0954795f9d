"""File and catalog sources and sinks.

Readers return DataFrames whose scans Spark can prune and filter (Parquet,
JSON, CSV with a declared schema); text is read line by line and split with
built-in expressions. Writers fail on an existing path unless told to append
or replace, and catalog writes go through Spark's own table commands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.text import split_fields


# ----------------------------------------------------------------------------
# Sources
# ----------------------------------------------------------------------------

def read_lines(spark: SparkSession, path: str | Sequence[str], with_file: bool = False) -> DataFrame:
    """Lines of a file, folder or glob as ``value`` (optionally with the source ``file``)."""
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("file", F.col("_metadata.file_path"))
    return df


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str,
                   header: bool = False) -> DataFrame:
    """Typed rows from separator-delimited text with no quoting.

    Multi-character separators such as ``::`` are supported; values that do
    not fit the schema become null.
    """
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("header", str(header).lower()).option("mode", "PERMISSIVE").csv(path))


def apply_schema(lines: DataFrame, names: dict[str, int], sep: str = ",", col: str = "value") -> DataFrame:
    """A run-time schema: one nullable text column per name, from the position it stands for.

    Trailing separators are dropped before splitting; see ``cast_columns`` for types.
    """
    f = split_fields(col, sep)
    return lines.select(*[F.get(f, position).alias(name) for name, position in names.items()])


def cast_columns(df: DataFrame, types: dict[str, str], default: dict[str, object] | None = None,
                 trim: bool = False) -> DataFrame:
    """Convert text columns to int, long, double or boolean.

    Values that do not convert become null, or the column's ``default`` (for
    example 9999 for unknown integers). With ``trim``, surrounding spaces are
    removed first.
    """
    default = default or {}
    out = df
    for name, kind in types.items():
        c = F.trim(F.col(name)) if trim else F.col(name)
        value = c.try_cast(kind)
        if name in default:
            value = F.coalesce(value, F.lit(default[name]).cast(kind))
        out = out.withColumn(name, value)
    return out


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM text as (label, features)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


# ----------------------------------------------------------------------------
# Sinks and catalog
# ----------------------------------------------------------------------------

def write_text(df: DataFrame, path: str, sep: str = ",", mode: str = "error") -> None:
    """One line per row, fields joined by ``sep`` (null as empty)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")) \
      .write.mode(mode).text(path)


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Create or replace (or append to) a catalog table from a result."""
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def save_partitioned(df: DataFrame, name: str, by: Sequence[str], path: str | None = None) -> DataFrame:
    """Append to a Parquet catalog table partitioned by ``by``, creating it if absent."""
    writer = df.write.mode("append").format("parquet").partitionBy(*by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def create_text_table(spark: SparkSession, name: str, schema: str, sep: str = "\u0001",
                      location: str | None = None) -> None:
    """Create a catalog table kept as delimited text, unless it exists.

    Text comes back as it went in: outer spaces, quotes and backslashes stay, and
    an empty text is told from a null. A null is stored as U+FFFF, which Unicode
    reserves as no character, so that no text can be taken for it.
    """
    loc = f" LOCATION '{location}'" if location else ""
    sep_sql = "\\u%04x" % ord(sep) if len(sep) == 1 else sep
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv OPTIONS (sep '{sep_sql}', escape '\"', nullValue '\\uFFFF', "
              f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'){loc}")


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Append a result to an existing table (columns by position) and return the table."""
    df.write.insertInto(name)
    return df.sparkSession.table(name)


def insert_overwrite(name: str, df: DataFrame) -> DataFrame:
    """Replace a table's rows with a query result (columns by position)."""
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def register_json_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """An external catalog table over a folder of JSON lines, with types as Spark infers them."""
    spark.catalog.createTable(name, path=path, source="json")
    return spark.table(name)
