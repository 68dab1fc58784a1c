"""Exact token counts, updated incrementally on edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are chunks of pre-tokens, and each node stores the
character and token counts of its subtree. An edit re-encodes only the affected leaves, with enough
context to determine their boundaries, and then updates the sums in their ancestors.
"""

from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casewright.functions.columns import column
from casewright.llm.bpe import Encoder, Vocabulary, encoder_udf
from casewright.llm.texts import clean_text
from casewright.operators.joins import attach, temp_column_name
from casewright.operators.ordering import with_row_number
from casewright.sources.workspace import stage

PRE_TOKENS_PER_LEAF = 16
EDITS_PER_PASS = 100_000
EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, replacement: string>>"

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, token_tree: {_TREE_SCHEMA}, reencoded_chars: bigint>"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` to every row, including duplicates.

    Empty text has 0 tokens. Store the tree with the text, and pass both to ``apply_edits`` with the
    same vocabulary.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_TREE_SCHEMA))

    def build_trees(encoder: Encoder, texts: pa.Array) -> pa.Array:
        leaves_per_doc = (
            _build_leaves(encoder, encoder.split(text)) for text in texts.to_pylist()
        )
        return pa.array(
            [vars(_SegmentTree.over(leaves)) for leaves in leaves_per_doc], arrow_type
        )

    tree = encoder_udf(docs.sparkSession, vocabulary, _TREE_SCHEMA, build_trees)(
        clean_text()
    )
    return _with_token_count(docs.withColumn("token_tree", tree))


def apply_edits(counted_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's ``edits`` to its text, token_tree and n_tokens, and add reencoded_chars.

    An edit replaces ``length`` code points at the 0-based offset ``start`` with ``replacement``.
    Offsets refer to the text after all preceding edits, and spans are clamped to its bounds. A null
    list, null edit or null start is a no-op; a null length or replacement is treated as empty. A
    row whose tree is null or does not match its text length is fully re-encoded first.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_EDIT_RESULT_SCHEMA))

    def edit_batch(encoder: Encoder, rows: pa.Array) -> pa.Array:
        return pa.array(
            [_apply_document_edits(encoder, **row) for row in rows.to_pylist()],
            arrow_type,
        )

    result_col = temp_column_name()
    text = clean_text().alias("text")
    edits = col("edits").cast(EDITS_SCHEMA).alias("edits")
    edit_udf = encoder_udf(
        counted_docs.sparkSession, vocabulary, _EDIT_RESULT_SCHEMA, edit_batch
    )
    edited = counted_docs.withColumn(
        result_col, edit_udf(struct(text, "token_tree", edits))
    )
    fields = {
        name: col(result_col)[name]
        for name in ("text", "token_tree", "reencoded_chars")
    }
    return _with_token_count(edited.withColumns(fields).drop(result_col))


def apply_edit_log(
    counted_docs: DataFrame,
    edit_log: DataFrame,
    vocabulary: Vocabulary,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply a log of (doc_id, sequence, start, length, replacement) edits, as in ``apply_edits``.

    A document's edits are ordered by ``sequence``, with the other fields as tiebreakers and nulls
    last. Edits with an unknown or null doc_id are ignored, and rows that share a doc_id all receive
    its edits. Edits are applied in batches, so no row ever holds more than ``edits_per_pass``. The
    output has the same columns as the input.
    """
    fields = ["doc_id", "sequence", "start", "length", "replacement"]
    numbered_edits = stage(
        with_row_number(
            stage(edit_log.select(fields).where("doc_id IS NOT NULL")), fields
        )
    )
    range_aggs = F.min("row_no").alias("first"), count("*").alias("n")
    sorted_edits = sort_array(collect_list(struct("row_no", *fields[2:])))
    edit_batches = stage(
        attach(
            numbered_edits,
            stage(numbered_edits.groupBy("doc_id").agg(*range_aggs)),
            ["doc_id"],
            "n",
        )
        .groupBy("doc_id", expr(f"(row_no - first) DIV {edits_per_pass} AS pass"))
        .agg(
            transform(sorted_edits, lambda edit: edit.dropFields("row_no")).alias(
                "edits"
            ),
            expr("bool_and(row_no < first + n - 1) AS has_more"),
        )
    )
    updated_cols = ("text", "token_tree", "n_tokens")
    passthrough = struct("*").dropFields(*updated_cols).alias("others")
    pending = counted_docs.select(passthrough, *updated_cols)
    completed = []
    for pass_index in range(1 + (edit_batches.agg(F.max("pass")).first()[0] or 0)):
        pass_edits = edit_batches.where(col("pass") == pass_index)
        keyed_docs = pending.withColumn("doc_id", col("others.doc_id"))
        edited = stage(
            apply_edits(
                attach(keyed_docs, pass_edits, ["doc_id"], how="left"), vocabulary
            )
        )
        completed.append(
            edited.where("has_more IS NOT TRUE").select("others.*", *updated_cols)
        )
        pending = edited.where("has_more").select("others", *updated_cols)
    return reduce(DataFrame.union, completed).select(
        [column(name) for name in counted_docs.columns]
    )


class _SegmentTree:
    """Array-backed tree: node 1 is the root, i has children 2i and 2i + 1, leaves fill the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "_SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        return cls(
            *map(_build_sum_tree, zip(*leaves, *[(0, 0)] * (width - len(leaves))))
        )

    def locate(self, position: int) -> tuple[int, int]:
        """Return (node, start offset) of the leaf at ``position``, or the last leaf if past the end."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last``, rebuilding only if the leaf count changes."""
        if len(leaves) != last - first + 1:
            old_nodes = list(zip(self.chars, self.tokens))
            spliced = (
                old_nodes[len(old_nodes) // 2 : first] + leaves + old_nodes[last + 1 :]
            )
            rebuilt = self.over([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*leaves)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _apply_document_edits(
    encoder: Encoder, text: str, token_tree: dict | None, edits: list | None
) -> dict:
    if token_tree and token_tree["chars"][1] == len(text):
        tree = _SegmentTree(**token_tree)
        reencoded_chars = 0
    else:
        tree = _SegmentTree.over(_build_leaves(encoder, encoder.split(text)))
        reencoded_chars = len(text)
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        text = text[:start] + (edit["replacement"] or "") + text[end:]
        reencoded_chars += _recount_span(encoder, tree, text, start, end)
    return {"text": text, "token_tree": vars(tree), "reencoded_chars": reencoded_chars}


def _recount_span(
    encoder: Encoder, tree: _SegmentTree, text: str, start: int, end: int
) -> int:
    """Update the tree after an edit and return the number of characters re-encoded.

    ``text`` is the result of replacing the span from ``start`` to ``end``. Pre-tokenization has no
    lookbehind, so once a new boundary aligns with an old one, the remaining leaves are unchanged.
    """
    first, left = tree.locate(max(start - encoder.context, 0))
    last, right = tree.locate(end)
    right += tree.chars[last] + len(text) - tree.chars[1]
    while True:
        pre_tokens = encoder.split(text[left : right + encoder.context])
        boundaries = list(accumulate(map(len, pre_tokens), initial=left))
        if right in boundaries:
            break
        last += 1
        right += tree.chars[last]
    affected_pre_tokens = pre_tokens[: boundaries.index(right)]
    tree.replace(
        first, last, _build_leaves(encoder, affected_pre_tokens, room=last - first + 1)
    )
    return right - left


def _build_leaves(
    encoder: Encoder, pre_tokens: list[str], room: int = 0
) -> list[tuple[int, int]]:
    """Return (chars, tokens) counts per leaf, using ``room`` leaves unless they would overflow."""
    fits = 0 < len(pre_tokens) <= 2 * PRE_TOKENS_PER_LEAF * room
    chunk_size = -(-len(pre_tokens) // room) if fits else PRE_TOKENS_PER_LEAF
    chunks = [
        pre_tokens[i : i + chunk_size] for i in range(0, len(pre_tokens), chunk_size)
    ]
    return [(len("".join(chunk)), encoder.count(chunk)) for chunk in chunks] + [
        (0, 0)
    ] * (room - len(chunks))


def _build_sum_tree(leaves: tuple[int, ...]) -> list[int]:
    sums = [0] * len(leaves) + list(leaves)
    for node in range(len(leaves) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))
