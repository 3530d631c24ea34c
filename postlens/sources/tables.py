"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table that may not exist yet; a missing table reads as empty."""
    path = table_path(root, name)
    if path_exists(spark, path):
        return read_table(spark, root, name)
    return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
