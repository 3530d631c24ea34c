"""Entity reports: each annotation reshaped into name-keyed maps and JSON.

If a name occurs twice in an annotation's entity list (only an external
model can produce that), the later entry wins in both maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _last_per_name(entity: Column) -> Column:
    indexed = F.transform(entity, lambda e, i: F.struct(i.alias("i"), e.alias("e")))
    return F.transform(F.filter(indexed, lambda x: ~F.exists(
        indexed, lambda y: (y["e"]["name"] == x["e"]["name"]) & (y["i"] > x["i"]))), lambda x: x["e"])


def entity_report(annotations: DataFrame) -> DataFrame:
    """``id, score, magnitude, entity_metadata, entity_measures, report`` per annotation row."""
    last = _last_per_name(F.coalesce(F.col("entity"), F.array()))
    links = F.transform(last, lambda e: F.struct(e["name"].alias("key"), F.map_filter(
        F.create_map(F.lit("wikipedia_url"), e["wikipedia"], F.lit("mid"), e["mid"]),
        lambda k, v: v.isNotNull()).alias("value")))
    measures = F.transform(last, lambda e: F.struct(e["name"].alias("key"), F.struct(
        e["salience"].alias("salience"), e["magnitude"].alias("magnitude"),
        e["score"].alias("score")).alias("value")))
    out = annotations.select(
        "id", "score", "magnitude",
        F.map_from_entries(links).alias("entity_metadata"),
        F.map_from_entries(measures).alias("entity_measures"))
    doc = F.struct("score", "magnitude", "entity_metadata", "entity_measures")
    return out.withColumn("report", F.to_json(doc))
