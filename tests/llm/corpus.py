"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from casewright.sources.tables import create_local_df

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el ir os un dé".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ta")]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's  I'LL we've\n\n  don't 's \n",
    "no\u00a0break\u2003wide\x1c\x85\u2028gaps",
    "𐐎𐐎 日本語のテキスト。 é İß \0 🙂🙂",
    "a<|endoftext|> b <|endoftext|><|endoftext|>c <|endoftext",
    "x" * 30_000,
    "again and " * 20_000,
]
# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "kept ids n_tokens row node root block rank epoch text_key recipe count word words lines grade"
    " size chunk sketch decoded token_tree quality_score toxic severity piece start stretch parts"
).split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    sentences = []
    while n_words > 0:
        sentence_length = min(rng.randint(5, 12), n_words)
        sentences.append(
            " ".join(rng.choices(WORDS, k=sentence_length)).capitalize() + "."
        )
        n_words -= sentence_length
    return "\n".join(sentences)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return table(spark, [(i, text, f"s{i % 3}") for i, text in enumerate(texts)])


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {
        name: create_map(lit("mine"), lit(name))
        for name in [*CONFLICTING_COLUMNS, "a.b"]
    }
    return docs.withColumns(extra_columns)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
