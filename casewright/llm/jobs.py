"""Jobs that run the operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``conversations`` (conv_id, turn, role, text). Every job processes its entire input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from casewright.llm import bpe
from casewright.llm.chat import format_chats, with_text_parts
from casewright.llm.exact_dedup import find_exact_duplicates
from casewright.llm.language_model import fit_language_model
from casewright.llm.mixing import Mixture
from casewright.llm.near_dedup import find_near_duplicates
from casewright.llm.quality_classifier import (
    fit_quality_model,
    grade_quality,
    quality_ratings,
)
from casewright.llm.quality_rules import ablate_rules, apply_policy, evaluate_rules
from casewright.llm.token_counts import count_tokens
from casewright.llm.toxicity import fit_severity_model_on_flags, grade_toxicity
from casewright.sources.tables import read_table, repartition_small_table
from casewright.sources.workspace import stage


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and build the token tree used for incremental updates."""
    token_counts = count_tokens(_read_documents(spark, data_dir), bpe.Vocabulary.load())
    return token_counts.select("doc_id", "n_tokens", "token_tree")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("text_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture that balances the sources, repeating each at most four times."""
    return Mixture(_read_documents(spark, data_dir)).draws()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics, record its failed rules and apply the default policy."""
    verdicts = apply_policy(stage(evaluate_rules(_read_documents(spark, data_dir))))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of each quality rule under each policy version."""
    return ablate_rules(stage(evaluate_rules(_read_documents(spark, data_dir))))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels, grade every document and flag low-quality ones."""
    ratings = quality_ratings(read_table(spark, data_dir, "labels"))
    model = fit_quality_model(read_table(spark, data_dir, "documents"), ratings)
    graded = grade_quality(_read_documents(spark, data_dir), model)
    return graded.select(
        "doc_id", "kept", "tail_probability", "grade", "expected_grade"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep per group."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "recipe", "text_key"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity model on the labels and predict each document's expected severity."""
    labels = read_table(spark, data_dir, "labels")
    model = fit_severity_model_on_flags(
        read_table(spark, data_dir, "documents"), labels
    )
    graded = grade_toxicity(_read_documents(spark, data_dir), model)
    return graded.select(
        "doc_id", "toxic", "toxic_probability", "severity", "expected_severity"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation and compute its loss mask and token count."""
    turns = with_text_parts(read_table(spark, data_dir, "conversations"))
    return format_chats(turns, bpe.Vocabulary.load())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    docs = _read_documents(spark, data_dir)
    is_holdout = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = fit_language_model(docs.where(~is_holdout)).score(docs)
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both its token IDs and its decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(
        read_table(spark, data_dir, "documents"), least_gain=1
    )
