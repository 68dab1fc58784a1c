"""What a text and a word are, as column expressions and for Arrow batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

# The characters that separate words, as the inside of a regular expression's character class.
WHITESPACE = r"\x20\x09-\x0D"


def clean_text(name: str = "text") -> Column:
    """A text column, with null as the empty text and malformed bytes as U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def word_count(text: Column) -> Column:
    return size(extract_words(text)).cast("long")


def text_key(text: Column) -> Column:
    """The SHA-256 of a text, which stands in for it in shuffles."""
    return unhex(sha2(text, 256))


class WordBatch(NamedTuple):
    """The words of a batch of texts: word i is ``distinct[codes[i]]``, in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.not_equal(flat, "")
    words = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    lengths = np.bincount(owners, minlength=len(texts))
    return WordBatch(words.dictionary, words.indices.to_numpy(), owners, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one, random-looking map of unsigned 64-bit numbers."""
    # The increment, shifts and multipliers of the SplitMix64 generator.
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
