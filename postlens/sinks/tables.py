"""Output tables laid out by run.

An output table is a folder of parquet files partitioned by ``run``
(``<root>/run=<id>/``), or by month and run (``<root>/shard=<yyyy_MM>/run=<id>/``)
for the monthly backfills.  Every write names its own run, so batch runs and
streaming micro-batches can share one table; a run is never rewritten by a
later run.  The schema is fixed: a write whose columns, order or types differ
is refused before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import path_exists


class SchemaMismatch(ValueError):
    """Raised when rows do not have the output table's fixed schema."""


def _shape(dt: T.DataType):
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly ``schema``'s
    columns, nested fields, order and types (nullability aside)."""
    if _shape(df.schema) != _shape(schema):
        raise SchemaMismatch(f"expected {schema.simpleString()}, got {df.schema.simpleString()}")


def append_run(df: DataFrame, root: str, run: str, schema: T.StructType) -> None:
    """Append ``df`` as run ``run`` of the table at ``root``, creating it if missing."""
    check_schema(df, schema)
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(root)


def overwrite_run(df: DataFrame, root: str, run: str, schema: T.StructType) -> None:
    """Write ``df`` as run ``run``, replacing only that run's earlier files.

    Used by streaming micro-batches: a replayed batch rewrites its own run and
    leaves every other run alone.
    """
    check_schema(df, schema)
    df.withColumn("run", F.lit(run)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(root)


def replace_partitions(df: DataFrame, root: str, schema: T.StructType, partitions: Sequence[str]) -> None:
    """Write ``df``, replacing the partitions that its rows name; all others keep their rows."""
    check_schema(df.drop(*partitions), schema)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(root)


def month_path(root: str, shard: str) -> str:
    return f"{root.rstrip('/')}/shard={shard}"


def append_month(df: DataFrame, root: str, shard: str, run: str, schema: T.StructType) -> None:
    """Append ``df`` as run ``run`` of month ``shard``."""
    append_run(df, month_path(root, shard), run, schema)


def append_months(df: DataFrame, root: str, run: str, schema: T.StructType) -> None:
    """Append ``df`` as run ``run`` of the month that each row names in ``shard``."""
    check_schema(df.drop("shard"), schema)
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("shard", "run").parquet(root)


def append_days(df: DataFrame, root: str, run: str, schema: T.StructType) -> None:
    """Append ``df`` as run ``run`` of the day that each row names in ``day``.

    The rows of a day are brought together first, or every task would write a
    small file for every day.  A day with very many rows is still written by
    several tasks.
    """
    check_schema(df.drop("day"), schema)
    df.hint("rebalance", "day").withColumn("run", F.lit(run)).write.mode("append").partitionBy("day", "run").parquet(root)


def replace_month(df: DataFrame, root: str, shard: str, run: str, schema: T.StructType) -> None:
    """Replace month ``shard`` with ``df`` as its only run; other months keep
    their rows.  Empty input still empties the month."""
    check_schema(df, schema)
    df.withColumn("run", F.lit(run)).write.mode("overwrite").partitionBy("run") \
        .parquet(month_path(root, shard))


def read_output(spark: SparkSession, root: str, schema: T.StructType,
                partitions: Sequence[str] = ("run",)) -> DataFrame:
    """Read an output table with its fixed schema plus partition columns; a
    missing table reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in partitions])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)
