"""Alerts on the live stream: days on which opinion about an entity falls well below its usual level.

Each micro-batch stores, per day and entity, the number of messages and the
sum of their scores.  These small totals are all that an alert needs, so a
batch computes again only the days that its messages bear on: their own and
the seven that follow.  A late message thereby corrects earlier alerts, and a
batch replayed after a stop replaces what it wrote before.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.annotate import entity_table
from postlens.operators.posts import with_body
from postlens.sinks import tables as K
from postlens.sources.messages import read_message_stream
from postlens.streaming.common import foreach_batch, publish_day

# Days before a day that make up the usual level.
USUAL_DAYS = 7
TOTALS = T.StructType().add("name", "string").add("messages", "long").add("total", "double")
ALERTS = T.StructType().add("name", "string").add("messages", "long").add("score", "double").add("usual", "double")
# Means of equal scores can differ by this much, depending on the order of their sums.
ROUNDING = 1e-9


def opinion_falls(totals: DataFrame, min_messages: int, fall: float) -> DataFrame:
    """Days on which an entity's mean score is at least ``fall`` below that of the seven days before.

    ``totals`` holds ``day, name, messages, total`` in any number of rows per
    day and entity.  The day and the seven days together need
    ``min_messages`` messages each.
    """
    days = totals.groupBy("day", "name").agg(F.sum("messages").alias("messages"), F.sum("total").alias("total"))
    before = Window.partitionBy("name").orderBy(F.unix_date(F.to_date("day"))).rangeBetween(-USUAL_DAYS, -1)
    seen = days.withColumn("seen", F.sum("messages").over(before)).withColumn("sum", F.sum("total").over(before))
    means = seen.where((F.col("messages") >= min_messages) & (F.col("seen") >= min_messages)).select(
        "day", "name", "messages", (F.col("total") / F.col("messages")).alias("score"),
        (F.col("sum") / F.col("seen")).alias("usual"))
    return means.where(F.col("usual") - F.col("score") >= F.lit(fall - ROUNDING))


def _around(days: set[date], first: int, last: int) -> set[date]:
    return {day + timedelta(days=i) for day in days for i in range(first, last + 1)}


def _names(days: set[date]) -> list[str]:
    return sorted(day.isoformat() for day in days)


def start_alert_stream(spark: SparkSession, messages: str, totals: str, alerts: str, checkpoint: str,
                       lexicon: DataFrame, negators: DataFrame, gazetteer: DataFrame, min_messages: int = 3,
                       fall: float = 0.2, lang: str = "en", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the table of ``alerts`` up to date with every micro-batch of the post stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"alerts-{batch_id:06d}"
        ok = with_body(batch.where(F.col("error").isNull() & F.col("publish_time").isNotNull())).where(~F.col("empty"))
        docs = ok.select("msg_id", publish_day().alias("day"), F.lit(lang).alias("lang"), "body")
        found = entity_table(docs, ["msg_id"], lexicon, negators, gazetteer, carry=["day"])
        new = found.groupBy("day", "name").agg(F.count(F.lit(1)).alias("messages"), F.sum("score").alias("total"))
        K.replace_partitions(new.withColumn("run", F.lit(run)), totals, TOTALS, ("day", "run"))
        days = {date.fromisoformat(r["day"]) for r in docs.select("day").distinct().collect()}
        if not days:
            return
        touched = _around(days, 0, USUAL_DAYS)
        stored = K.read_output(spark, totals, TOTALS, ("day", "run"))
        near = stored.where(F.col("day").isin(_names(_around(touched, -USUAL_DAYS, 0))))
        now = opinion_falls(near, min_messages, fall).where(F.col("day").isin(_names(touched)))
        # A row without a name stands for each day, so that a day whose alerts are all withdrawn is replaced too.
        checked = spark.createDataFrame([(day,) for day in _names(touched)], "day string")
        K.replace_partitions(checked.unionByName(now, allowMissingColumns=True).select(*ALERTS.names, "day"),
                             alerts, ALERTS, ("day",))

    source = read_message_stream(spark, messages, max_files_per_trigger)
    return foreach_batch(source, handle, checkpoint, "alerts", available_now)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that hold now: ``day, name, messages, score, usual``."""
    rows = K.read_output(spark, alerts, ALERTS, ("day",)).where(F.col("name").isNotNull())
    return rows.select(F.to_date("day").alias("day"), *ALERTS.names)
