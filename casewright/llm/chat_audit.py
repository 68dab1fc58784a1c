"""Checksums of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewright.llm.chat import extract_loss_text, parse_turns
from casewright.llm.tasks import ship_package, iter_slices
from casewright.sources.workspace import stage

_REPORT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_attachments long, media_tokens long, n_tokens long"
)
_SUM_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_attachments",
    "media_tokens",
    "n_tokens",
)


def audit_chats(segments: DataFrame) -> DataFrame:
    """Return one audit row per conversation, computed only from the output of ``format_chats``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text covered by the loss mask. Single-segment conversations are hashed without a
    shuffle. Hashing is order-sensitive, so the segments of a longer conversation are streamed
    through one task, which keeps only a few of them in memory at a time.
    """
    formatted = col("formatted")
    parsed = segments.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    texts = {"turns": array_join(lines, ""), "loss": col("loss")}
    stats = stage(
        parsed.select(
            "conv_id",
            "segment",
            "whole",
            *(sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items()),
            *(when(~col("whole"), text).alias(name) for name, text in texts.items()),
            size("turns").alias("n_turns"),
            length("loss").alias("loss_chars"),
            length(formatted).alias("formatted_chars"),
            size("attachments").alias("n_attachments"),
            "media_tokens",
            "n_tokens",
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices(batch)
            for row in part.to_pylist()
        )
        reports = (
            _audit_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(reports, 4_096)
        )

    ship_package(segments.sparkSession)
    multipart = (
        stats.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return multipart.mapInArrow(audit_partition, _REPORT_SCHEMA).union(
        stats.where("whole").select(schema.names)
    )


def _audit_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    totals = dict.fromkeys(_SUM_COLUMNS, 0)
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        for name, hasher in hashers.items():
            hasher.update(segment[name].encode())
    hex_digests = {
        f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
    }
    return {"conv_id": conv_id, **totals, **hex_digests}
