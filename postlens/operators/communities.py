"""What each community talks about more than the others do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed


def over_represented(posts: DataFrame, mentions: DataFrame, k: int = 10, min_posts: int = 3) -> DataFrame:
    """The ``k`` entities of each community that it mentions most above expectation.

    ``posts`` has one row per post with ``id`` and ``community``, ``mentions``
    one row per post and entity with ``id`` and ``name``.  ``expected`` is the
    community's number of posts times the entity's share of all posts.
    Entities are compared by ``posts * all - community's * entity's`` in whole
    numbers, so that equal differences stay equal; ties go to the smaller name.
    """
    posts = checkpointed(posts.select("id", "community"))
    total = posts.count()
    sizes = posts.groupBy("community").agg(F.count(F.lit(1)).alias("of_community"))
    pairs = mentions.join(posts, "id").groupBy("community", "name").agg(F.count(F.lit(1)).alias("posts"))
    pairs = checkpointed(pairs)
    entities = pairs.groupBy("name").agg(F.sum("posts").alias("of_entity"))
    whole = lambda c: c.cast("decimal(18,0)")
    excess = whole(F.col("posts")) * whole(F.lit(total)) - whole(F.col("of_community")) * whole(F.col("of_entity"))
    order = Window.partitionBy("community").orderBy(F.desc("excess"), "name")
    ranked = pairs.where(F.col("posts") >= min_posts).join(sizes, "community").join(entities, "name") \
        .withColumn("excess", excess).where("excess > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "community", F.col("rank").cast("int").alias("rank"), "name", "posts",
        (F.col("of_community") * F.col("of_entity") / F.lit(float(max(total, 1)))).alias("expected"))
