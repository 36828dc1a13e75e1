"""Corpus pipeline: language ID, quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last return rows of ``docs``. Each output is checkpointed as Parquet in the
session's shared directory, so losing an executor only recomputes work from the current stage.
"""

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from ratecraft.llm.bpe import Tokenizer
from ratecraft.llm.frames import store
from ratecraft.llm.jaccard_join import drop_near_duplicates
from ratecraft.llm.language import fit_language_model, filter_by_language_score
from ratecraft.llm.mixing import Mixture, with_topic, word_count
from ratecraft.llm.quality_rules import filter_by_rules, learn_rules
from ratecraft.llm.queries import TRAINING_MIX
from ratecraft.llm.tables import read_table
from ratecraft.sources.scratch import release, short_lived_intermediates


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no detectable language, and fill in missing ``lang``."""
    return filter_by_language_score(docs, fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail the rules learned from labels."""
    return filter_by_rules(docs, learn_rules(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` and all texts with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to half the word count, balanced by source, language and topic; null is a category."""
    df = with_topic(
        docs.select(struct("*").alias("row"), "doc_id", "source", "lang", "text")
    )
    return Mixture.rake(df, TRAINING_MIX, word_count()).sample(df).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no tokens."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return (
        Tokenizer.load(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            size("token_ids").cast("long").alias("n_tokens"),
            "token_ids",
            (col("decoded") == text_bytes).alias("round_trip"),
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized final output.

    Once a stage's output is written, its intermediates and the previous output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    outer_context = copy_context()
    for _, stage in STAGES:
        with short_lived_intermediates(spark):
            previous_docs, docs = docs, outer_context.run(
                store, stage(spark, docs, sf_dir)
            )
        release(previous_docs)
    return docs
