"""Byte-level BPE encoding and decoding of text columns, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, 2023). So of all tokens that end a
prefix, only one is compatible with the preceding token. An Aho-Corasick automaton lists the
candidates, the compatible token is stored for each prefix, and backtracking from the end gives
the ids. No merge queue is needed, and run time is linear even for a single very long word.
"""

import json
import os
import re
import unicodedata
import weakref
from array import array
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from casewright.llm.tasks import (
    BatchFunction,
    to_list_array,
    to_struct_array,
    sliced_udf,
)
from casewright.llm.texts import clean_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer pattern over letters (L), numbers (N) and whitespace (Z), and the
# bytes that tokenizer files store without remapping.
_PRE_TOKEN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{Z}{L}{N}]+|[{Z}]+(?![^{Z}])|[{Z}]+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_BMP_SIZE = 0x10000
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xff]+")
_ID_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges (left, right, result) in rank order, and special tokens."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None, match_specials: bool = True) -> "Vocabulary":
        """Load a byte-level BPE file in ``tokenizers`` format, by default from TOKENIZER_DIR.

        If ``match_specials`` is false, special token strings are encoded as ordinary text.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_byte_level
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=256))
        ids = model["vocab"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in ids.items()
        }
        tokens |= {i: content.encode() for content, i in specials.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            tuple(tokens.get(i, b"") for i in range(max(tokens) + 1)),
            tuple((ids[left], ids[right], ids[left + right]) for left, right in pairs),
            specials if match_specials else {},
        )

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
        return pa.array([*self.tokens, b""], pa.binary())


class Encoder:
    """Per-task BPE encoder with its own Aho-Corasick automaton and bounded caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._specials = vocabulary.specials
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        self._origins = {
            i: (-1, i, i) for i, size in enumerate(self._sizes) if size == 1
        }
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            both_reachable = left in self._origins and right in self._origins
            if both_reachable and self._stay_apart(left, right, until=rank):
                self._origins[token] = (rank, left, right)
        self._suffixes = ahocorasick.Automaton()
        for token in self._origins:
            token_str = vocabulary.tokens[token].decode("latin-1")
            self._suffixes.add_word(token_str, (token, len(token_str)))
        self._suffixes.make_automaton()
        # Avoid a reference cycle so that the caches are freed as soon as the task ends.
        weak_self = weakref.proxy(self)
        self._compatible = _BoundedCache(
            lambda pair: weak_self._stay_apart(*pair, until=len(vocabulary.merges))
        )
        self._packed = _BoundedCache(
            lambda pre_token: weak_self._encode_pre_token(pre_token)
        )

    @property
    def context(self) -> int:
        """The number of lookahead characters that can affect where a pre-token ends."""
        return 3 + max(map(len, self._specials), default=0)

    def split(self, text: str) -> list[str]:
        """Split ``text`` losslessly into pre-tokens. Tokens never cross a pre-token boundary."""
        pre_tokens = []
        for i, part in enumerate(self._special.split(text)):
            pre_tokens += [part] if i % 2 else _pre_tokenize(part)
        return pre_tokens

    def ids(self, pre_tokens: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._packed.__getitem__, pre_tokens)), np.int32
        )

    def count(self, pre_tokens: list[str]) -> int:
        return len(b"".join(map(self._packed.__getitem__, pre_tokens))) // _ID_BYTES

    def _encode_pre_token(self, pre_token: str) -> bytes:
        if pre_token in self._specials:
            return array("i", [self._specials[pre_token]]).tobytes()
        compatible = self._compatible
        last_tokens = []
        pos = 0
        for end, (token, size) in self._suffixes.iter(
            pre_token.encode().decode("latin-1")
        ):
            if end == pos and (size > end or compatible[last_tokens[-size], token]):
                last_tokens.append(token)
                pos += 1
        ids = array("i")
        while pos:
            ids.append(last_tokens[pos - 1])
            pos -= self._sizes[ids[-1]]
        return ids[::-1].tobytes()

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes both tokens' merges in reverse rank order, checking each pair at the boundary.
        """
        while self._ranks.get((left, right), until) >= until:
            left_rank, _, inner_left = self._origins[left]
            right_rank, inner_right, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge takes precedence.
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` to every row, including duplicates. Empty text has no ids."""
    ids = encoder_udf(docs_df.sparkSession, vocabulary, "array<int>", _encode_batch)(
        clean_text()
    )
    return docs_df.withColumn("ids", ids).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(vocabulary.spellings())
    decode_udf = sliced_udf(
        df.sparkSession, "string", lambda: partial(_decode_batch, token_bytes_bc.value)
    )
    return df.withColumn("decoded", decode_udf(col("ids")))


def encode_with_round_trip_check(
    docs_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode as in ``encode`` and add ``round_trips``: whether the ids decode back to the text.

    Uses one Python worker per task, whereas ``encode`` followed by ``decode`` needs two.
    """
    token_bytes_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary.spellings())

    def encode_and_check(encoder: Encoder, texts: pa.Array) -> pa.Array:
        ids = _encode_batch(encoder, texts)
        return to_struct_array(
            ids=ids,
            round_trips=pc.equal(_decode_batch(token_bytes_bc.value, ids), texts),
        )

    return_type = "struct<ids: array<int>, round_trips: boolean>"
    encoded_df = docs_df.withColumn(
        "ids",
        encoder_udf(docs_df.sparkSession, vocabulary, return_type, encode_and_check)(
            clean_text()
        ),
    )
    checked_df = encoded_df.withColumns(
        {name: col("ids")[name] for name in ("ids", "round_trips")}
    )
    return checked_df.withColumn("n_tokens", F.size("ids").cast("long"))


def encoder_udf(
    spark: SparkSession,
    vocabulary: Vocabulary,
    return_type: str,
    batch_fn: Callable[[Encoder, pa.Array], pa.Array],
) -> Callable[[Column], Column]:
    """Build a single-column UDF that calls ``batch_fn`` with the task's encoder and each slice."""
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    def init_task() -> BatchFunction:
        encoder = Encoder(vocabulary_bc.value)
        return lambda values: batch_fn(encoder, values)

    return sliced_udf(spark, return_type, init_task)


def _encode_batch(encoder: Encoder, texts: pa.Array) -> pa.Array:
    ids = [encoder.ids(encoder.split(text)) for text in texts.to_pylist()]
    return to_list_array(np.concatenate(ids), [len(row) for row in ids])


def _decode_batch(spellings: pa.Array, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(spellings) - 1
    tokens = spellings.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    texts = pc.binary_join(
        to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    ENTRIES, LONGEST_KEY = 340_000, 64

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) == self.ENTRIES:
                self.clear()
            self[key] = value
        return value


def _pre_tokenize(text: str) -> list[str]:
    """Pre-tokenize with ``re`` for speed, falling back to ``tokenizers`` for rare characters."""
    non_latin1 = "" if text.isascii() else "".join(_NON_LATIN1_PATTERN.findall(text))
    if any(map(_needs_tokenizer_fallback, set(non_latin1))):
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]
    return _compile_pre_token_pattern().findall(text)


def _needs_tokenizer_fallback(character: str) -> bool:
    """Return True for non-BMP letters and numbers, and code points unknown to ``unicodedata``."""
    category = unicodedata.category(character)
    return category == "Cn" or (category[0] in "LN" and ord(character) >= _BMP_SIZE)


@cache
def _compile_pre_token_pattern() -> re.Pattern:
    char_classes = defaultdict(str, Z=r"\t-\r\x85")
    for category, run in groupby(
        range(_BMP_SIZE), lambda cp: unicodedata.category(chr(cp))[0]
    ):
        code_points = list(run)
        char_classes[category] += f"\\u{code_points[0]:04x}-\\u{code_points[-1]:04x}"
    return re.compile(_PRE_TOKEN_TEMPLATE.format_map(char_classes))
