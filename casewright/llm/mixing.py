"""Temperature-based source mixing, using block permutations to sample within a token budget.

A source with token share p is weighted in proportion to p ** exponent: 1 preserves the original
distribution, and 0 weights all sources equally. Each source is hash-partitioned into blocks, which
are permuted every epoch. Full epochs are sampled first, then blocks up to the source's budget.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casewright.llm.texts import clean_text, word_count
from casewright.operators.joins import attach
from casewright.sources.workspace import stage


@dataclass(frozen=True)
class MixtureTarget:
    """Target entropy and token budget for a mixture.

    ``entropy_bits`` is the target entropy of the weights. By default it is interpolated by
    ``evenness`` between the corpus entropy and that of uniform weights. The exponent is bounded
    below so that no source exceeds ``max_epochs`` epochs. ``budget`` is the total token count; it
    defaults to the corpus size and is capped at ``max_epochs`` times that size.
    """

    entropy_bits: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.evenness <= 1
            or self.max_epochs <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "evenness must lie in [0, 1], and epochs and budget be positive"
            )


class Mixture:
    """A weighted sample of documents. ``tokens`` is each row's token count (default: word count).

    A null source is treated as a separate source, and null or negative token counts as 0. Sources
    with no tokens are never sampled. A document is included if its midpoint is within the budget,
    so each source is within half a document of its target. Rows with the same id and source are
    sampled together. Sampling depends on the seed and the data, not on row order or partitioning.

    ``weights`` has a row per source: n_docs, n_tokens, share, weight, target_tokens and epochs.
    """

    def __init__(
        self,
        docs: DataFrame,
        target: MixtureTarget = MixtureTarget(),
        tokens: Column | None = None,
    ):
        self._docs, self._seed = docs, target.seed
        tokens = word_count(clean_text()) if tokens is None else tokens
        token_count = greatest(tokens.cast("long"), lit(0))
        self._sizes = stage(
            docs.select("doc_id", "source", token_count.alias("n_tokens"))
        )
        # The square root roughly bounds both the blocks per source and the documents per block.
        self._n_blocks = math.isqrt(self._sizes.count()) + 1
        agg_exprs = [count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")]
        source_stats = stage(self._sizes.groupBy("source").agg(*agg_exprs))
        self.exponent, self.weights = _apply_temperature(source_stats, target)
        self._plan = stage(self._plan_blocks())

    def draws(self) -> DataFrame:
        """Return one row per sampled occurrence: doc_id, source, n_tokens, epoch, block, position.

        Sorting by ``position``, which is in [0, 1], interleaves the sources evenly.
        """
        sampled = self._drawn(self._sizes)
        position = (col("epoch") + self._turn(col("epoch"))) / col("span")
        return sampled.select("row.*", "epoch", "block", position.alias("position"))

    def documents(self) -> DataFrame:
        """Return the sampled documents with the input schema, one row per occurrence."""
        return self._drawn(self._docs).select("row.*")

    def _drawn(self, df: DataFrame) -> DataFrame:
        with_blocks = df.select(struct("*").alias("row"), "source", *self._place())
        with_plan = attach(with_blocks, self._plan, ["source", "block"], "n_docs")
        in_last_epoch = coalesce(col("rank") <= col("last_rank"), lit(False))
        n_epochs = (col("full_epochs") + in_last_epoch.cast("int")).cast("int")
        epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
        return with_plan.withColumn("epoch", explode(epochs))

    def _place(self) -> list[Column]:
        """Return columns for a document's block and its rank within that block."""
        rank = xxhash64(col("doc_id").cast("long"), lit(self._seed))
        return [pmod(rank, lit(self._n_blocks)).alias("block"), rank.alias("rank")]

    def _turn(self, epoch: Column) -> Column:
        """Return a block's sort key, in [0, 1), in the given epoch's permutation."""
        block_hash = xxhash64("source", "block", epoch.cast("long"), lit(self._seed))
        return shiftrightunsigned(block_hash, 11) / 2.0**53

    def _plan_blocks(self) -> DataFrame:
        """Compute the full epoch count and the partial epoch's cutoff rank per source and block."""
        with_blocks = self._sizes.select("source", "n_tokens", *self._place())
        quotas = self.weights.selectExpr(
            "source",
            f"least(n_docs, {self._n_blocks}) AS n_blocks",
            "target_tokens DIV greatest(n_tokens, 1) AS full_epochs",
            "target_tokens % greatest(n_tokens, 1) AS rest",
        )
        blocks = with_blocks.groupBy("source", "block").agg(
            count("*").alias("n_docs"), F.sum("n_tokens").alias("size")
        )
        permutation_window = Window.partitionBy("source").orderBy("turn", "block")
        remaining_budget = (
            col("rest") - F.sum("size").over(permutation_window) + col("size")
        )
        partial_span = F.max(when(col("room") > 0, col("turn"))).over(
            Window.partitionBy("source")
        )
        blocks = stage(
            attach(blocks, quotas, ["source"], "n_blocks")
            .withColumn("turn", self._turn(col("full_epochs")))
            .withColumn("room", remaining_budget)
            .withColumn("span", col("full_epochs") + coalesce(partial_span, lit(0)))
        )
        keys = ["source", "block"]
        partial_blocks = blocks.where("0 < room AND room < size").select(
            *keys, "n_docs", "room"
        )
        rank_window = Window.partitionBy(keys).orderBy("rank")
        cutoffs = stage(
            attach(with_blocks, partial_blocks, keys, "n_docs")
            .groupBy(*keys, "room", "rank")
            .agg(F.sum("n_tokens").alias("size"))
            .withColumn("middle", F.sum("size").over(rank_window) - col("size") / 2)
            .where("middle <= room")
            .groupBy(keys)
            .agg(F.max("rank").alias("last_rank"))
        )
        fits_budget = (col("room") > 0) & (col("room") >= col("size"))
        last_rank = when(fits_budget, np.iinfo(np.int64).max).otherwise(
            col("last_rank")
        )
        return attach(blocks, cutoffs, keys, how="left").select(
            *keys, "n_docs", "full_epochs", "span", last_rank.alias("last_rank")
        )


def _apply_temperature(
    source_stats: DataFrame, target: MixtureTarget
) -> tuple[float, DataFrame]:
    """Return the exponent and the source statistics with sampling weights added."""
    # Grouping sources by size limits the collected result to sqrt(2 T) rows for T tokens.
    histogram = source_stats.where("n_tokens > 0").groupBy("n_tokens").count().toArrow()
    sizes, counts = (
        column.to_numpy() for column in histogram.sort_by("n_tokens").columns
    )
    total = int(sizes @ counts)
    budget = min(
        total if target.budget is None else target.budget, target.max_epochs * total
    )
    exponent = _solve_exponent(sizes, counts, budget, target) if total else 1.0
    normalizer = float(sizes**exponent @ counts) or 1.0
    n_tokens = col("n_tokens")
    weight = when(n_tokens > 0, F.pow(n_tokens, exponent) / normalizer).otherwise(0.0)
    target_tokens = F.round(weight * budget).cast("long")
    return exponent, source_stats.withColumns(
        {
            "share": n_tokens / max(total, 1),
            "weight": weight,
            "target_tokens": target_tokens,
            "epochs": target_tokens / greatest(n_tokens, lit(1)),
        }
    )


def _solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixtureTarget
) -> float:
    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent))) @ counts
        )

    def compute_max_epochs(exponent: float) -> float:
        return (budget * compute_weights(exponent) / sizes).max()

    target_bits = target.entropy_bits
    if target_bits is None:
        target_bits = compute_entropy(1.0) + target.evenness * (
            compute_entropy(0.0) - compute_entropy(1.0)
        )
    return max(
        _bisect(compute_entropy, target_bits),
        _bisect(compute_max_epochs, target.max_epochs),
    )


def _bisect(decreasing_fn: Callable[[float], float], threshold: float) -> float:
    """Return the smallest x in [0, 1] with ``decreasing_fn(x) <= threshold``, or 1 if none exists."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if decreasing_fn(mid) > threshold else (low, mid)
    return high if low else 0.0
