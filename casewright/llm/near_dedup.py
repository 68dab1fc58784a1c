"""Near-duplicate clustering with BagMinHash: LSH banding followed by exact verification.

Two texts match if the weighted Jaccard similarity of their shingle bags meets a threshold, and a
cluster is a connected component of the match graph. Buckets are never expanded into all pairs:

1. Identical texts are deduplicated into one node, and nodes that agree on a band share a bucket.
2. Buckets are split into bounded blocks. Each block emits a spanning forest of its most similar
   members, with fewer edges than members. Verifying these edges resolves nearly every bucket.
3. If a bucket still has multiple clusters, the sketches outside its largest cluster are compared
   with all others, one tile (pair of blocks) at a time, to find edges the forests missed. Large
   buckets are first pruned of texts with provably too much unique content, such as templated pages.
4. Candidates that the sketches cannot rule out are compared exactly between shards, bounded sets of
   similar texts. A text is shuffled once per candidate shard, however many texts there resemble it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from casewright.llm.bag_minhash import (
    jaccard_matrix,
    compute_parity_bitmaps,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from casewright.llm.components import connected_components, contract_to_stars
from casewright.llm.tasks import to_list_array, to_struct_array, sliced_udf
from casewright.llm.texts import text_key, clean_text
from casewright.llm.verdicts import filter_documents
from casewright.operators.joins import attach
from casewright.sources.workspace import stage

# A signature uses as much memory as a moderately long text, so slices also need a row limit.
_TEXTS_PER_SLICE = 256
# Skip a pair if its signature agreement is this many standard errors below the threshold.
_ESTIMATE_ERRORS = 5
_SHINGLES_PER_SHELF = 500_000
_SKETCH_COLUMNS = ("node", "size", "signature", "parity")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Banding misses a pair exactly at ``threshold`` with probability at most ``miss_rate``, and more
    similar pairs far less often. Each task compares about two blocks of ``block_size`` sketches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 4
    miss_rate: float = 1e-5
    block_size: int = 2_048

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.spare_bands < 0:
            raise ValueError(
                "these bands cannot find links at this threshold and miss rate"
            )

    @property
    def spare_bands(self) -> int:
        """Number of buckets each text can skip, since matching texts agree on more bands than this.

        Skipping the largest buckets drops those caused by boilerplate. All texts rank buckets in
        the same order, so both texts in a matching pair keep their smallest shared bucket.
        """
        p, n = self.threshold**self.band_slots, self.bands
        cdf = np.cumsum([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)])
        return int((cdf <= self.miss_rate).sum()) - 1


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id, class_size, kept and text_key for each input row.

    Words are lowercased for comparison. A text shorter than one shingle only matches texts with the
    same words, and null, empty and blank texts form one cluster. ``class_id`` is the cluster's
    smallest doc_id (nulls last), and that row is kept. Repeated rows count as duplicates, and
    exactly one row per cluster is kept.
    """
    texts = docs.select("doc_id", clean_text().alias("text"))
    texts = texts.withColumn("text_key", text_key(col("text")))
    sketches = stage(_compute_sketches(texts, similarity))
    nodes = _distinct_texts(sketches)
    candidates = _find_candidates(nodes, similarity)
    candidate_texts = _get_candidate_texts(candidates, texts)
    roots = connected_components(
        _verified(_forests(candidates, similarity), candidate_texts, similarity)
    )
    unresolved = stage(
        _find_cross_class_candidates(candidates, roots, candidate_texts, similarity)
    )
    if not unresolved.isEmpty():
        missed_edges = _links_between_shelves(unresolved, candidate_texts, similarity)
        if not missed_edges.isEmpty():
            roots = connected_components(missed_edges.union(roots))

    members = _with_roots(nodes.select("node", "doc_id", "text_key", "copies"), roots)
    clusters = stage(
        members.groupBy("root")
        .agg(_first("node").alias("keeper"), F.sum("copies").alias("class_size"))
        .where("class_size > 1")
        .selectExpr(
            "root", "keeper.doc_id AS class_id", "keeper.node AS keep_row", "class_size"
        )
    )
    assignments = stage(
        attach(members, clusters, ["root"], "class_size").drop("doc_id", "node", "root")
    )
    is_singleton = col("class_size").isNull()
    return attach(sketches, assignments, ["text_key"], "copies", "left").select(
        "doc_id",
        when(is_singleton, col("doc_id")).otherwise(col("class_id")).alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (is_singleton | (col("row") == col("keep_row"))).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with the input schema."""
    return filter_documents(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_slice(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_slots)
        return to_struct_array(
            size=bags.sizes,
            signature=_matrix_to_binary(signatures),
            parity=_matrix_to_binary(compute_parity_bitmaps(bags)),
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        offsets = range(0, len(texts), _TEXTS_PER_SLICE)
        return pa.concat_arrays(
            [sketch_slice(texts.slice(offset, _TEXTS_PER_SLICE)) for offset in offsets]
        )

    return_type = "struct<size: bigint, signature: binary, parity: binary>"
    sketches = sliced_udf(texts.sparkSession, return_type, lambda: sketch_batch)("text")
    row_id = monotonically_increasing_id().alias("row")
    return texts.withColumn("sketch", sketches).select(
        row_id, "doc_id", "text_key", "sketch.*"
    )


def _first(id_col: str) -> Column:
    """Return an aggregate that selects the row to keep: smallest doc_id, nulls last."""
    return F.min(struct(isnull("doc_id"), "doc_id", "text_key", id_col))


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Deduplicate by text, using the first row as ``node`` and the row count as ``copies``."""
    agg_exprs = _first("row")["row"].alias("node"), count("*").alias("copies")
    duplicates = stage(sketches.groupBy("text_key").agg(*agg_exprs).where("copies > 1"))
    deduplicated = attach(sketches, duplicates, ["text_key"], "copies", "left").where(
        "nvl(node, row) = row"
    )
    return stage(
        deduplicated.drop("node").withColumnRenamed("row", "node").fillna(1, "copies")
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that may have a match, each with the buckets to search."""
    largest_first = sort_array(collect_list(struct("n_members", "name")), asc=False)
    buckets = array_distinct(
        F.slice(largest_first, similarity.spare_bands + 1, similarity.bands)
    )
    node_buckets = stage(
        _find_shared_buckets(nodes, similarity)
        .groupBy("node")
        .agg(buckets.alias("buckets"))
        .where(F.size("buckets") > 0)
    )
    return stage(attach(nodes, node_buckets, ["node"]))


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, name, n_members) for each band in which a node collides with another.

    The bands are shuffled once. Skewed buckets, too large for one task, are detected up front from
    a sample of the nodes; they need no exact size and are salted. Every other bucket is keyed by a
    hash of its members, which merges the many bands in which similar texts collide.
    """
    band_bytes = 2 * similarity.band_slots
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = nodes.select("node", "signature", band).select(
        "node", bucket.alias("bucket")
    )
    sample_interval = math.isqrt(similarity.block_size)
    skewed_buckets = stage(
        members.where(F.hash("node") % sample_interval == 0)
        .groupBy("bucket")
        .agg((count("*") * sample_interval).alias("estimate"))
        .where(col("estimate") > similarity.block_size)
    )
    is_skewed = col("estimate").isNotNull()
    partition_key = when(is_skewed, xxhash64("bucket", "node")).otherwise(col("bucket"))
    bucket_window = Window.partitionBy("route")
    return (
        attach(members, skewed_buckets, ["bucket"], "estimate", "left")
        .withColumns({"route": partition_key, "name": when(is_skewed, col("bucket"))})
        .select(
            "node",
            coalesce("name", bit_xor(xxhash64("node")).over(bucket_window)).alias(
                "name"
            ),
            coalesce("estimate", count("*").over(bucket_window)).alias("n_members"),
        )
        .where("n_members > 1")
    )


def _get_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (node, text) per candidate. Only possible duplicates are shuffled for deduplication."""
    candidate_keys = stage(candidates.select("doc_id", "text_key", "node", "copies"))
    joined = stage(attach(texts, candidate_keys, ["doc_id", "text_key"], "copies"))
    unique, duplicated = (
        joined.where(cond).select("node", "text")
        for cond in ("copies = 1", "copies > 1")
    )
    return unique.union(duplicated.distinct())


def _forests(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_forest_edges(block: pa.Table) -> pa.Table:
        indices = np.array(
            list(_Sketches(block, similarity).spanning_forest()), np.int64
        )
        nodes = block["node"].to_numpy()[indices.reshape(-1, 2)]
        return pa.table({"a": nodes.min(axis=1), "b": nodes.max(axis=1)})

    members = candidates.select(*_SKETCH_COLUMNS, inline("buckets"))
    blocks = members.withColumn("block", _block_id(col("n_members"), similarity))
    return (
        blocks.groupBy("name", "block")
        .applyInArrow(build_forest_edges, "a long, b long")
        .distinct()
    )


def _find_cross_class_candidates(
    candidates: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return (node, root, shelf, rival) where a node may match another cluster in shard ``rival``.

    Non-negative blocks hold the members outside the bucket's largest cluster. Negative blocks hold
    that cluster, which does not need to be compared with itself. A tile is a pair of blocks.
    """
    members = _with_roots(candidates, roots).select(
        *_SKETCH_COLUMNS, "root", inline("buckets")
    )
    members = members.drop("n_members")
    unresolved_buckets = _find_unresolved_buckets(members)
    large_buckets = unresolved_buckets.where(col("n_members") > similarity.block_size)
    if not large_buckets.isEmpty():
        members = _prune_unlinkable_members(members, large_buckets, texts, similarity)
        unresolved_buckets = _find_unresolved_buckets(members)
    n_largest = col("largest.count")
    n_other = col("n_members") - n_largest
    in_largest = col("root") == col("largest.root")
    largest_cluster_block = -1 - _block_id(n_largest, similarity)
    other_block = _block_id(n_other, similarity)
    block = when(in_largest, largest_cluster_block).otherwise(other_block)
    min_partner_block = when(in_largest, 0).otherwise(
        -ceil(n_largest / similarity.block_size)
    )
    partner_blocks = sequence(
        min_partner_block, ceil(n_other / similarity.block_size) - 1
    )
    unresolved_members = attach(members, unresolved_buckets, ["name"], "n_members")
    tiles = attach(
        unresolved_members, _shelves(unresolved_members, similarity), ["node"]
    ).select(
        *members.columns,
        "shelf",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        return _Sketches(tile, similarity).suspects()

    return (
        tiles.withColumns(_tile_key("block", "partner"))
        .groupBy("name", "low", "high")
        .applyInArrow(
            find_tile_candidates, "node long, root long, shelf long, rival long"
        )
        .distinct()
    )


def _shelves(contested: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, shelf), hashing nodes with the same largest bucket across the same shards."""
    largest_bucket = F.max(struct("n_members", "name"))["name"].alias("name")
    node_buckets = stage(contested.groupBy("node", "size").agg(largest_bucket))
    load = greatest(
        count("*") / similarity.block_size, F.sum("size") / _SHINGLES_PER_SHELF
    )
    bucket_loads = stage(
        node_buckets.groupBy("name").agg(
            count("*").alias("n_nodes"), load.alias("load")
        )
    )
    shard = xxhash64("name", pmod(xxhash64("node"), ceil("load"))).alias("shelf")
    return stage(
        attach(node_buckets, bucket_loads, ["name"], "n_nodes").select("node", shard)
    )


def _links_between_shelves(
    suspects: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize verified edges (a, b) between clusters. Each tile emits fewer edges than texts."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        shards = tile["shelf"].to_numpy()
        left_idx, right_idx = (
            np.flatnonzero(shards == tile[side].to_numpy()) for side in ("low", "high")
        )
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        rows, columns = np.nonzero(
            jaccard_matrix(bags, left_idx, right_idx) >= similarity.threshold
        )
        return contract_to_stars(
            roots[left_idx[rows]], roots[right_idx[columns]]
        ).rename_columns(["a", "b"])

    tiles = _with_texts(suspects, texts).withColumns(_tile_key("shelf", "rival"))
    return stage(
        tiles.groupBy("low", "high").applyInArrow(find_tile_edges, "a long, b long")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the size, largest cluster and minimum text size of each multi-cluster bucket."""
    return stage(
        members.groupBy("name", "root")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("name")
        .agg(
            F.sum("count").alias("n_members"),
            F.max(struct("count", "root")).alias("largest"),
            F.min("size").alias("shortest"),
        )
        .where("n_members > largest.count")
    )


def _prune_unlinkable_members(
    members: DataFrame,
    large_buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Remove texts from large buckets when they have too many unique shingles to match there.

    A shingle is unique if no other member of any large bucket contains it. At threshold t, matching
    texts share at least t / (1 + t) of their combined size, and a match is at least t times as long.
    """
    with_stats = attach(members, large_buckets, ["name"], "n_members", "left")
    nodes = stage(with_stats.where("n_members > 0").select("node").distinct())

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        return to_list_array(bags.occurrences().view(np.int64), bags.sizes)

    shingles = sliced_udf(
        texts.sparkSession, "array<bigint>", lambda: extract_shingles
    )("text")
    unique_counts = stage(
        attach(texts, nodes, ["node"])
        .select("node", shingles.alias("shingles"))
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("uses"))
        .where("uses = 1")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    t, size = similarity.threshold, col("size")
    min_overlap = floor(t / (1 + t) * (size + greatest(t * size, "shortest")))
    is_unmatchable = isnotnull("shortest") & (
        size - zeroifnull("n_private") < min_overlap
    )
    with_counts = attach(with_stats, unique_counts, ["node"], how="left")
    return stage(with_counts.where(~is_unmatchable).select(members.columns))


def _block_id(n_members: Column, similarity: SimilarityConfig) -> Column:
    return pmod(xxhash64("node", "name"), ceil(n_members / similarity.block_size))


def _tile_key(left_col: str, right_col: str) -> dict[str, Column]:
    """Return an order-independent grouping key for a pair of blocks or shards."""
    return {"low": least(left_col, right_col), "high": greatest(left_col, right_col)}


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node to its text. The join key may be heavily skewed."""
    degrees = stage(df.groupBy("node").agg(count("*").alias("degree")))
    return attach(df, stage(attach(texts, degrees, ["node"])), ["node"], "degree")


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the pairs whose exact weighted Jaccard similarity meets the threshold."""
    pairs = stage(pairs)
    if pairs.isEmpty():
        return pairs
    endpoints = pairs.withColumn("node", explode(array("a", "b")))
    text_exprs = [
        expr(f"max(if(node = {side}, text, null)) AS text_{side}")
        for side in ("a", "b")
    ]
    text_pairs = _with_texts(endpoints, texts).groupBy("a", "b").agg(*text_exprs)

    def compute_jaccard(texts: pa.Array) -> pa.Array:
        bags = (
            build_shingle_bags(side, similarity.shingle_words)
            for side in texts.flatten()
        )
        return pa.array(weighted_jaccard(*bags))

    jaccard = sliced_udf(pairs.sparkSession, "double", lambda: compute_jaccard)(
        struct("text_a", "text_b")
    )
    scored_pairs = text_pairs.withColumn("overlap", jaccard)
    return stage(
        scored_pairs.where(col("overlap") >= similarity.threshold).select("a", "b")
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


class _Sketches:
    """Sketches for the members of one block or tile. Pairs are identified by row indices."""

    def __init__(self, members: pa.Table, similarity: SimilarityConfig):
        self._members = members
        self._threshold = similarity.threshold
        self._sizes = members["size"].to_numpy()
        self._signatures = _binary_to_matrix(members["signature"], np.uint16)
        self._parities = _binary_to_matrix(members["parity"], np.uint64)
        std_error = math.sqrt(
            self._threshold * (1 - self._threshold) / self._signatures.shape[1]
        )
        self._least_agreement = self._threshold - _ESTIMATE_ERRORS * std_error

    def spanning_forest(self) -> Iterator[tuple[int, int]]:
        """Yield forest edges using Prim's algorithm on candidate pairs, most similar first."""
        unvisited = np.arange(1, len(self._sizes))
        best_scores = np.zeros(len(unvisited))
        nearest = np.zeros_like(unvisited)
        current = 0
        while len(unvisited):
            scores = self._closeness(current, unvisited)
            nearest[scores > best_scores] = current
            best_scores = np.maximum(best_scores, scores)
            best_idx = best_scores.argmax()
            current = unvisited[best_idx]
            if best_scores[best_idx]:
                yield nearest[best_idx], current
            remaining = unvisited != current
            unvisited = unvisited[remaining]
            best_scores = best_scores[remaining]
            nearest = nearest[remaining]

    def suspects(self) -> pa.Table:
        """Return each member with the shards of its candidate matches in the tile's other block."""
        roots, blocks, low, high, shards = (
            self._members[name].to_numpy()
            for name in ("root", "block", "low", "high", "shelf")
        )
        shards, shard_indices = np.unique(shards, return_inverse=True)
        is_candidate = np.zeros((len(roots), len(shards)), bool)
        low_indices = np.flatnonzero(blocks == low)
        compare_roots = np.less if low[0] == high[0] else np.not_equal
        for index in np.flatnonzero(blocks == high):
            other_indices = low_indices[compare_roots(roots[low_indices], roots[index])]
            similar = other_indices[self._closeness(index, other_indices) > 0]
            is_candidate[index, shard_indices[similar]] = is_candidate[
                similar, shard_indices[index]
            ] = True
        row_indices, candidate_shards = np.nonzero(is_candidate)
        candidate_rows = self._members.select(["node", "root", "shelf"]).take(
            row_indices
        )
        return candidate_rows.append_column("rival", pa.array(shards[candidate_shards]))

    def _closeness(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return similarity scores for ranking, with zero where the sketches rule out a match."""
        total_size = self._sizes[other_indices] + self._sizes[index]
        hamming_distance = np.bitwise_count(
            self._parities[other_indices] ^ self._parities[index]
        ).sum(axis=1)
        upper_bound = (total_size - hamming_distance) / (total_size + hamming_distance)
        feasible = np.flatnonzero(upper_bound >= self._threshold)
        scores = np.zeros(len(other_indices))
        agreement = (
            self._signatures[other_indices[feasible]] == self._signatures[index]
        ).mean(axis=1)
        scores[feasible] = (agreement >= self._least_agreement) * (
            agreement + upper_bound[feasible]
        )
        return scores


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)
