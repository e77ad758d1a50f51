"""Turns raw documents into tokens for training, in five stages.

Each stage takes (spark, docs, table_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents:

1. quality: documents that the compression classifier rejects go
2. lines: lines whose template recurs across documents go
3. near duplicates: one document of each group stays
4. mix: documents are taken in proportion to their source's weight
5. tokens: texts are encoded, and decoded again as a check
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, compression_quality, line_templates, near_duplicates, source_mix
from tripflow.llm.common import free_name, read_table, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    labels = read_table(spark, table_dir, "labels")
    model = compression_quality.fit_quality_model(compression_quality.training_rows(docs, labels))
    score = free_name(docs, "score")
    scored = compression_quality.score_quality(docs, model, score)
    return scored.where(F.col(score) >= compression_quality.ACCEPT_SCORE).select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    kept = line_templates.drop_recurring_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return source_mix.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return bpe.token_digests(bpe.encode_documents(docs), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = read_table(spark, table_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, table_dir), "corpus-" + name.replace(" ", "-"))
    return docs
