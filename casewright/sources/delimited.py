"""CSV utilities for reading lines, validating records and exporting tables.

A file has a header on line 1 and one record on each subsequent line. A field may be fully enclosed
in double quotes, with inner quotes doubled. Empty fields are null, and whitespace is not trimmed.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    length,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from casewright.sources.workspace import Workspace

HEADER = "header"
SKIPPED = "skipped"
REJECTED = "rejected"
LOADED = "loaded"

# Without charToEscapeQuoteEscaping, Spark's CSV reader drops NUL characters inside quotes.
_READ_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_OVERFLOW_COL = "_overflow"

_UNSPLITTABLE_EXTENSIONS = (
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_LINES_PER_RUN = 1_000

# Regexes for a single field. All quantifiers are possessive, so matching takes linear time.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_EMPTY_FIELD_PATTERN = r'(?:"")?+'
_INTEGER_PATTERN = r"(?:-?+[0-9]++)?+"
_DECIMAL_PATTERN = r"(?:-?+[0-9]++(?:\.[0-9]++)?+)?+"


def text_field(name: str, width: int) -> StructField:
    """Create a string field with a declared maximum length of ``width`` code points."""
    return StructField(name, StringType(), metadata={"width": width})


def parse_schema_ddl(ddl: str) -> StructType:
    """Parse DDL such as 'id bigint, name varchar(30)' into a schema, preserving varchar widths."""
    return StructType(
        [
            (
                text_field(f.name, f.dataType.length)
                if isinstance(f.dataType, VarcharType)
                else f
            )
            for f in StructType.fromDDL(ddl)
        ]
    )


def get_declared_widths(schema: StructType) -> dict[str, int]:
    """Return the widths declared with ``text_field``, keyed by field name."""
    return {
        field.name: field.metadata["width"]
        for field in schema
        if "width" in field.metadata
    }


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the plain or compressed text files at ``path`` in parallel splits.

    Returns ``file_name, split_start, serial, line``. Within a split, ``serial`` increases by one
    per line, which identifies each line's position without counting the preceding lines.

    A compressed file is read by a single task, and Spark packs the largest files into the same
    task. If there are any, lines are repartitioned in small chunks so later work uses all cores.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    if not any(
        name.endswith(_UNSPLITTABLE_EXTENSIONS) for name in text_df.inputFiles()
    ):
        return lines_df
    return lines_df.repartition(col("serial") - col("serial") % _LINES_PER_RUN)


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch or a stream of ``line_no, line`` rows against a declared schema.

    Adds three columns and keeps every row:

    * ``status``: 'header', 'skipped' (only empty fields), 'rejected' or 'loaded';
    * ``reason``: for a rejected record, the first failed check among 'shape' (a stray quote or a
      wrong field count), 'number' (not plain digits, or overflows its type) and 'width';
    * ``record``: the typed fields as a struct, valid only when the status is 'loaded'.

    Spark's CSV reader tolerates stray quotes and accepts 'NaN' or '1e3' as numbers, so each line is
    validated against a regex built from the schema before it is parsed.
    """
    line, record = col("line"), col("record")
    matches_schema = _full_match(line, ",".join(map(_field_pattern, schema)))
    parsed = from_csv(
        when(matches_schema, line),
        StructType([*schema, StructField(_OVERFLOW_COL, StringType())]).toDDL(),
        {**_READ_OPTIONS, "columnNameOfCorruptRecord": _OVERFLOW_COL},
    )
    float_cols = [
        f.name for f in schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    has_overflow = record[_OVERFLOW_COL].isNotNull() | _any(
        F.abs(record[name]) == float("inf") for name in float_cols
    )
    exceeds_width = _any(
        length(record[name]) > width
        for name, width in get_declared_widths(schema).items()
    )
    is_well_formed = _full_match(line, ",".join([_ANY_FIELD_PATTERN] * len(schema)))
    status = (
        when(col("line_no") == 1, HEADER)
        .when(
            _full_match(line, f"{_EMPTY_FIELD_PATTERN}(?:,{_EMPTY_FIELD_PATTERN})*+"),
            SKIPPED,
        )
        .when(record.isNull() | has_overflow | exceeds_width, REJECTED)
        .otherwise(LOADED)
    )
    reason = (
        when(col("status") != REJECTED, lit(None))
        .when(~is_well_formed, "shape")
        .when(record.isNull() | has_overflow, "number")
        .otherwise("width")
    )
    # Using a generator stops the optimiser from inlining from_csv into every filter on its fields.
    return (
        lines_df.withColumn("record", explode(array(parsed)))
        .withColumn("status", status)
        .withColumns({"reason": reason, "record": record.dropFields(_OVERFLOW_COL)})
    )


def export_csv(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    header: Sequence[str] | None = None,
    single_file: bool = False,
) -> str:
    """Write ``df`` as UTF-8 CSV files with headers, replacing any existing export of that name.

    Values are quoted only when needed, and nulls become empty fields. Returns the output directory.
    ``single_file`` sends all rows through one task, so use it only for small results.
    """
    if header is not None:
        df = df.toDF(*header)
    if single_file:
        df = df.repartition(1)
    with workspace.publishing(name) as output_dir:
        df.write.csv(
            output_dir,
            mode="append",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return output_dir


def read_export(
    spark: SparkSession, export_dir: str, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Read a CSV export by column position, failing on any record that does not match ``schema``.

    Set ``line_breaks`` if values may span multiple lines. Each file is then read by a single task.
    """
    options = {
        **_READ_OPTIONS,
        "header": True,
        "mode": "FAILFAST",
        "multiLine": line_breaks,
    }
    return spark.read.schema(schema).options(**options).csv(export_dir)


def _field_pattern(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return _ANY_FIELD_PATTERN
    if not isinstance(field.dataType, NumericType):
        raise TypeError(f"field {field.name} is neither text nor a number")
    pattern = (
        _INTEGER_PATTERN
        if isinstance(field.dataType, IntegralType)
        else _DECIMAL_PATTERN
    )
    return f'(?:"{pattern}"|{pattern})'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
