"""Table access shared by the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.posts import read_posts
from postlens.sources.tables import read_table, read_table_or_empty


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "posts":
            return read_posts(self.spark, self.root)
        if name in ("scored_ids", "prior_rejects"):
            return read_table_or_empty(self.spark, self.root, name)
        return read_table(self.spark, self.root, name)
