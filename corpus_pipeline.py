"""From raw documents to a tokenised training corpus.

Stages run in order; each works on all that its predecessor kept, and its
result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.llm.byte_pairs import encode_documents
from postlens.llm.exact_dedup import drop_exact_duplicates
from postlens.llm.mixing import letter_share, mixed_documents, n_words
from postlens.llm.quality import score_quality
from postlens.llm.queries import GOOD, METADATA, quality_model, tokenizer_file
from postlens.llm.similarity import drop_similar_documents
from postlens.llm.tables import stored
from postlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality classifier, fitted to the folder's labels."""
    score = "quality of " + " ".join(docs.columns)  # no column of docs has this name
    scored = score_quality(docs, quality_model(spark, root), metadata=METADATA, name=score)
    return scored.where(F.col(f"`{score}`") >= GOOD).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target proportions; a document comes as often as the mix takes it."""
    return mixed_documents(docs, n_words("text"), letter_share("text"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", F.col("tokens.ids").alias("ids"), same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenised corpus made from the documents of one folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
