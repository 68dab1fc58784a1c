"""A hidden Markov language model over the full vocabulary of a corpus.

Tokens are ASCII-lower-cased words, plus one end token per text. States emit symbols. Frequent words
get a dedicated symbol; rarer words share one by suffix hash and split its probability by their
exact counts. This bounds the size of the trained matrices so they can be broadcast, while the word
counts, which grow with the corpus, stay in a DataFrame.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    right,
)

from casewright.llm.hmm import HiddenMarkovModel
from casewright.llm.tasks import (
    to_list_array,
    to_struct_array,
    ship_package,
    sliced_udf,
    iter_slices,
)
from casewright.llm.texts import WordBatch, split_words, clean_text
from casewright.operators.joins import attach
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import Workspace, stage

END_TOKEN = ""
SUFFIX_SYMBOLS = 1_024

_SUFFIX_CHARS = 3
_MAX_COMMON_WORD_LENGTH = 64
_MIN_DEDICATED_SYMBOL_COUNT = 5
_PRIOR_PER_SYMBOL = 0.1
# The HMM runs one step per token of a slice's longest text, so larger slices are more efficient.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Settings:
    """Hyperparameters, including the number of states and of full-corpus Baum-Welch iterations.

    Words with a relative frequency of at least ``own_share`` get a dedicated symbol. Words that
    reach ``common_share`` use a broadcast lookup instead of a join, which does not affect results.
    At most 1 / threshold words can reach a threshold, which bounds the broadcast size.
    """

    states: int = 8
    iterations: int = 4
    own_share: float = 2e-5
    common_share: float = 5e-7
    seed: int = 0


class Lexicon(NamedTuple):
    """The common words, most frequent first. The first ``n_own`` have a dedicated symbol."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        ranks = pc.index_in(words, self.words.cast(words.type))
        ranks = ranks.fill_null(len(self.words)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
        hashes = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        suffix_symbols = np.array(hashes)[suffixes.indices.to_numpy()] % SUFFIX_SYMBOLS
        symbols = np.where(ranks < self.n_own, SUFFIX_SYMBOLS + ranks, suffix_symbols)
        return symbols.astype(np.int32), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``vocabulary`` holds (word, count) for every training word.

    A word with count c gets (c + 1) / ``masses[symbol]`` of its symbol's probability. The mass of
    each suffix symbol includes a pseudocount of 1 for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    hmm: HiddenMarkovModel

    def save(self, workspace: Workspace, name: str) -> None:
        words, counts, n_dedicated = self.lexicon
        params = {
            "totals": [self.n_tokens, self.n_distinct],
            "lexicon": [words.to_pylist(), counts.tolist(), n_dedicated],
            "masses": self.masses.tolist(),
            "hmm": [self.hmm.transitions.tolist(), self.hmm.emissions.tolist()],
        }
        with workspace.publishing(name) as path:
            self.vocabulary.write.parquet(f"{path}/vocabulary")
            FileSystemClient(workspace.spark, path).write_json(
                f"{path}/model.json", params
            )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "LanguageModel":
        path = workspace.location(name)
        params = FileSystemClient(workspace.spark, path).read_json(f"{path}/model.json")
        words, counts, n_dedicated = params["lexicon"]
        return cls(
            workspace.spark.read.parquet(f"{path}/vocabulary"),
            *params["totals"],
            Lexicon(pa.array(words, pa.string()), np.array(counts), n_dedicated),
            np.array(params["masses"]),
            HiddenMarkovModel(*map(np.array, params["hmm"])),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity per row.

        ``score`` is the exact log10 probability of the full text, summed over all state paths.
        ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing. An
        empty text is scored as just the end token, and duplicate rows get the same score.
        """
        partial_scores = stage(self._score_in_tasks(docs))
        rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
        rare_stats = (
            attach(rare_words, self.vocabulary, ["word"], "count")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("log_rare"),
            )
        )
        log_counts = col("log_common") + coalesce("log_rare", lit(0.0))
        score = col("log_symbols") + log_counts
        log_normaliser = math.log10(self.n_tokens + self.n_distinct + 1)
        return partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_normaliser).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    def _score_in_tasks(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores map-side, and list the rare words whose counts require a join."""
        spark = docs.sparkSession
        model_bc = spark.sparkContext.broadcast(
            (self.lexicon, np.log10(self.masses), self.hmm)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            lexicon, log_masses, hmm = model_bc.value
            unique_words, word_ids, doc_indices, lengths = _tokenize(texts)
            symbols, counts = lexicon.look_up(unique_words)
            symbols = symbols[word_ids]
            is_rare = (counts == 0)[word_ids]
            n_rare = np.bincount(doc_indices[is_rare], minlength=len(texts))
            return to_struct_array(
                n_tokens=lengths,
                n_common=lengths - n_rare,
                log_common=np.bincount(doc_indices, np.log10(counts + 1)[word_ids]),
                log_symbols=hmm.log10_likelihoods(symbols, lengths)
                - np.bincount(doc_indices, log_masses[symbols]),
                rare_words=to_list_array(unique_words.take(word_ids[is_rare]), n_rare),
            )

        return_type = (
            "struct<n_tokens: bigint, n_common: bigint, log_common: double, log_symbols: double,"
            " rare_words: array<string>>"
        )
        parts = sliced_udf(spark, return_type, lambda: score_batch, _SLICE_BYTES)(
            clean_text()
        )
        scored = docs.select("doc_id", parts.alias("parts"))
        return scored.select(
            monotonically_increasing_id().alias("row"), "doc_id", "parts.*"
        )


def fit_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Count all tokens and run Baum-Welch on the full text of every row, including duplicates.

    Empty input produces a model with an empty vocabulary that still gives every text a finite score.
    """
    spark = docs.sparkSession
    texts = docs.select(clean_text().alias("text"))
    vocabulary = stage(_count_tokens(texts))
    n_distinct, n_tokens = vocabulary.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()

    symbol_cutoff = max(_MIN_DEDICATED_SYMBOL_COUNT, n_tokens * settings.own_share)
    is_short = octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    is_common = is_short & (
        col("count") >= min(symbol_cutoff, n_tokens * settings.common_share)
    )
    common = vocabulary.where(is_common).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    counts = common["count"].to_numpy()
    lexicon = Lexicon(
        common["word"].combine_chunks(), counts, int((counts >= symbol_cutoff).sum())
    )

    suffix_symbol = crc32(right("word", lit(_SUFFIX_CHARS))) % SUFFIX_SYMBOLS
    bucketed_words = vocabulary.where(~is_short | (col("count") < symbol_cutoff))
    masses = np.r_[np.ones(SUFFIX_SYMBOLS), counts[: lexicon.n_own] + 1]
    for symbol, mass in (
        bucketed_words.groupBy(suffix_symbol).agg(F.sum(col("count") + 1)).collect()
    ):
        masses[symbol] += mass

    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    def encode_batch(texts: pa.Array) -> pa.Array:
        unique_words, word_ids, _, lengths = _tokenize(texts)
        return to_list_array(
            lexicon_bc.value.look_up(unique_words)[0][word_ids], lengths
        )

    symbols = sliced_udf(spark, "array<int>", lambda: encode_batch, _SLICE_BYTES)(
        "text"
    )
    sequences = stage(texts.select(symbols.alias("symbols")))
    symbol_probs = masses / masses.sum()
    hmm = HiddenMarkovModel.initial(symbol_probs, settings.states, settings.seed)
    prior = symbol_probs * len(symbol_probs) * _PRIOR_PER_SYMBOL
    for _ in range(settings.iterations):
        hmm = HiddenMarkovModel.from_counts(_expected_counts(sequences, hmm), prior)
    return LanguageModel(vocabulary, n_tokens, n_distinct, lexicon, masses, hmm)


def _tokenize(texts: pa.Array) -> WordBatch:
    unique_words, word_ids, doc_indices, lengths = split_words(pc.ascii_lower(texts))
    end_offsets = np.cumsum(lengths)
    return WordBatch(
        pa.concat_arrays([unique_words, pa.array([END_TOKEN], unique_words.type)]),
        np.insert(word_ids, end_offsets, len(unique_words)),
        np.insert(doc_indices, end_offsets, np.arange(len(texts))),
        lengths + 1,
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, word_ids, _, _ in map(
                _tokenize, iter_slices(batch["text"], _SLICE_BYTES)
            ):
                yield pa.record_batch({"word": words, "count": np.bincount(word_ids)})

    ship_package(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run the E-step: sum expected counts within each partition, then aggregate by matrix cell."""
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(hmm)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            rows = batch["symbols"]
            symbols = rows.flatten().to_numpy()
            lengths = rows.value_lengths().to_numpy()
            total = total + hmm_bc.value.expected_counts(symbols, lengths).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "uses": total[cells]})

    partial_counts = sequences.mapInArrow(count_partition, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    hmm_bc.destroy()
    counts = np.zeros((len(hmm.transitions) + len(hmm.emissions), hmm.states))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts
