"""Publishing post messages to the topic folder that the stream job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def publish(messages: DataFrame, topic: str, run: str, carry: tuple[str, ...] = (), after: str | None = None) -> int:
    """Append one message per row of ``messages`` (column ``value``) to the topic.

    Each message gets a ``msg_id`` derived from the run and the row's position
    and the publish time of the write.  A failed write fails the job; nothing
    is skipped silently.  Columns named in ``carry`` are stored with the messages;
    the stream's readers ignore them.  A message is always later than the time
    in its row's column ``after``, whatever this machine's clock says.  Returns the number of published messages, counted
    while writing.
    """
    seen = Observation(f"published-{run}")
    now = F.current_timestamp()
    if after:
        now = F.greatest(now, F.col(after) + F.expr("INTERVAL '0.000001' SECOND"))
    out = messages.select(
        F.xxhash64(F.lit(run), F.monotonically_increasing_id()).alias("msg_id"),
        now.alias("publish_time"),
        F.encode(F.col("value"), "UTF-8").alias("value"), *carry)
    out.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(topic)
    return int(seen.get.get("n", 0) or 0)
