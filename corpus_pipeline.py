"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
whatever their names. Null text is treated as empty, and empty input produces empty output. See the
operators' docstrings for tie-breaking and duplicate row handling.
"""

from pyspark.sql import DataFrame, SparkSession

from casewright.llm.bpe import Vocabulary, encode_with_round_trip_check
from casewright.llm.exact_dedup import drop_exact_duplicates
from casewright.llm.mixing import Mixture
from casewright.llm.near_dedup import drop_near_duplicates
from casewright.llm.quality_classifier import (
    fit_quality_model,
    quality_ratings,
    select_by_quality,
)
from casewright.sources.tables import read_table, repartition_small_table
from casewright.sources.workspace import stage


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of ``docs``.

    If no document is labelled, all are kept.
    """
    ratings = quality_ratings(read_table(spark, sf_dir, "labels"))
    return select_by_quality(
        repartition_small_table(docs, least_gain=1), fit_quality_model(docs, ratings)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing at most in whitespace, keeping the longest, then lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones."""
    return Mixture(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, source, ids, n_tokens and a round-trip decoding flag."""
    encoded_df = encode_with_round_trip_check(docs, Vocabulary.load())
    return encoded_df.select("doc_id", "source", "ids", "n_tokens", "round_trips")


STAGES = [
    ("quality_classifier", reject_junk),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
