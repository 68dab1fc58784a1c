"""Sparse hashed document features, shared by the quality and toxicity models."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.texts import hash_strings, mix64, split_words

FEATURE_BITS = 22
PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…"
REPEATED_WORD = 0

# Smoothing term added to the word count, so words in very short texts are not overweighted.
_LENGTH_PRIOR = 40


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = self.values * weights.take(self.columns)
        return np.bincount(self.rows, products, self.n_rows).astype(np.float64)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights.take(self.rows), n_columns
        )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return one feature row per text. Values are square roots of smoothed term frequencies.

    Each word contributes itself and two prefix stems, lower-cased and stripped of surrounding
    punctuation, plus its first and last two raw characters, which capture all-caps text and
    markup. One additional feature counts consecutive repeated words.
    """
    unique_words, word_ids, doc_indices, lengths = split_words(texts)
    normalised = pc.utf8_lower(pc.utf8_trim(unique_words, PUNCTUATION))
    forms = (
        normalised,
        pc.utf8_slice_codeunits(normalised, 0, 4),
        pc.utf8_slice_codeunits(normalised, 0, 6),
        pc.utf8_slice_codeunits(unique_words, 0, 2),
        pc.utf8_slice_codeunits(unique_words, -2),
    )
    row_bits = doc_indices << FEATURE_BITS
    keys = [
        row_bits | _hash_to_buckets(form, salt)[word_ids]
        for salt, form in enumerate(forms)
    ]
    is_repeat = (word_ids[1:] == word_ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    keys.append(row_bits[1:][is_repeat] | REPEATED_WORD)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    values = np.sqrt(counts / (lengths[rows] + _LENGTH_PRIOR)).astype(np.float32)
    return SparseRows(rows, keys & ((1 << FEATURE_BITS) - 1), values, len(texts))


def _hash_to_buckets(strings: pa.Array, salt: int) -> np.ndarray:
    encoded = strings.dictionary_encode()
    hashes = mix64(hash_strings(encoded.dictionary) + np.uint64(salt))
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int64)[encoded.indices.to_numpy()]
