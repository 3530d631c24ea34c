"""The corpus operators applied, with production parameters, to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postlens.llm.byte_pairs import encode_documents
from postlens.llm.chats import render_conversations
from postlens.llm.embeddings import similar_vectors
from postlens.llm.exact_dedup import mark_exact_duplicates
from postlens.llm.language_model import score_texts, train_language_model
from postlens.llm.mixing import letter_share, mix_sources, n_words
from postlens.llm.quality import FactorisationMachine, score_quality, train_quality
from postlens.llm.similarity import similar_documents
from postlens.llm.token_files import read_token_files, write_token_files
from postlens.llm.toxicity import score_toxicity, train_toxicity
from postlens.llm.url_filter import judge_urls
from postlens.session import fresh_dir
from postlens.sources.tables import read_table

METADATA = ("n_chars",)
GOOD = 0.3
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(key: Column, parts: int = 5) -> Column:
    """One of ``parts`` parts that a document belongs to, for holding parts out of training."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return mark_exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how many of its words the mix of all sources takes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", n_words("text").alias("words"), letter_share("text").alias("quality"))
    mixed = mix_sources(docs, F.col("words"), F.col("quality"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.times")).alias("taken"), "source")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return similar_documents(read_table(spark, root, "documents"))


def quality_model(spark: SparkSession, root: str) -> FactorisationMachine:
    """The quality classifier, fitted to the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(remainder(F.col("doc_id")) != 0)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text", *METADATA)
    return train_quality(docs, labels, METADATA)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", *METADATA)
    scored = score_quality(docs, quality_model(spark, root), metadata=METADATA)
    return scored.select("doc_id", F.coalesce(remainder(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs.withColumnRenamed("doc_id", "id"), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def byte_pair_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of links and the group it belongs to."""
    return similar_vectors(read_table(spark, root, "embeddings"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back, as digests."""
    folder = fresh_dir(spark, "tokens")
    parts = write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end=2)
    return read_token_files(spark, folder, parts).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url with the rule that fits it and whether it is allowed."""
    return judge_urls(read_table(spark, root, "pages"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, as training text."""
    return render_conversations(read_table(spark, root, "conversations"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model learned from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id")) == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
