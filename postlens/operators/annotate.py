"""Nested annotations: post sentiment plus its sorted list of entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.operators.entities import analysed_sentences, post_analysis
from postlens.operators.sentiment import document_scores, sentence_scores


def empty_entities() -> Column:
    """An empty, typed entity list."""
    return F.array().cast(T.ArrayType(schemas.ENTITY))


def entity_field(entities: Column) -> Column:
    """The annotation's ``entity`` list: the six public fields of each entity."""
    return F.transform(entities, lambda e: F.struct(
        *[e[f.name].cast(f.dataType).alias(f.name) for f in schemas.ENTITY.fields]))


def analysed_posts(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame | None,
                   negators: DataFrame | None, gazetteer: DataFrame,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per key: ``score``, ``magnitude`` and the full ``entities`` array, from
    one pass over the text."""
    return post_analysis(analysed_sentences(docs, keys, lexicon, negators, gazetteer, carry), keys, carry)


def entity_table(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame | None,
                 negators: DataFrame | None, gazetteer: DataFrame,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Flat entities: (keys, carry, name, salience, magnitude, score,
    wikipedia, mid, mentions, first).  Without a lexicon the sentiment fields
    are 0.0."""
    per = analysed_posts(docs, keys, lexicon, negators, gazetteer, carry)
    return per.select(*keys, *carry, F.explode("entities").alias("e")).select(
        *keys, *carry, "e.name", "e.salience", "e.magnitude", "e.score", "e.wikipedia", "e.mid",
        "e.mentions", "e.first")


def annotate(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame, negators: DataFrame,
             gazetteer: DataFrame | None, carry: Sequence[str] = ()) -> DataFrame:
    """Annotation of docs with a token: (keys, carry, score, magnitude, entity).

    ``docs`` has unique ``keys``, ``lang`` and ``body``.  Without a gazetteer
    (post-level scoring) the entity list is empty.
    """
    if gazetteer is None:
        sent = sentence_scores(docs, keys, lexicon, negators, carry)
        return document_scores(sent, keys, carry).withColumn("entity", empty_entities())
    per = analysed_posts(docs, keys, lexicon, negators, gazetteer, carry)
    return per.withColumn("entity", entity_field(F.col("entities"))).drop("entities")


def annotation_columns(df: DataFrame) -> DataFrame:
    """The output columns in their fixed order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ANNOTATION.fields])
