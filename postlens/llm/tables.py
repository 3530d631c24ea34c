"""Intermediate tables in the shared folder, and small column helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postlens.session import fresh_dir


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder below the cluster's shared folder, removed at the end with all that was written to it.

    Meanwhile shuffle files go as soon as the query that made them has ended.
    """
    path, setting = fresh_dir(spark, label), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield path
    finally:
        spark.conf.set(setting, before)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder and read back.

    Cuts the lineage: a lost executor re-reads the files, and several readers
    share one computation.  The files stay until the shared folder is cleaned,
    because the returned rows are read lazily, or go with ``folder`` if they are
    written there.
    """
    path = f"{folder}/{label}" if folder else fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` equals that for pure ASCII text and is much faster there.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
