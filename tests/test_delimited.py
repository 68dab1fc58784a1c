"""Reading, judging and exporting comma-separated text. All records are made up for the tests."""

import bz2
import gzip
import itertools
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from casewright.operators.loading import LoadError, load_table, record_fields
from casewright.operators.profile import describe_columns
from casewright.sources.delimited import (
    export_csv,
    parse_records,
    read_export,
    read_lines,
    text_field,
)
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows, get_physical_plan, setting

SCHEMA = StructType(
    [
        StructField("id", LongType()),
        text_field("name", 30),
        StructField("age", DoubleType()),
        text_field("port", 3),
    ]
)
DIRTY_LINES = [
    "id,name,age,port",
    '1,"Doe, Ann",22,S',
    '2,"Roe, Bo ""Red"", Jr",,C',
    ",,,",
    "3,Poe,abc,Q",
    "4,Low,30",
    "5,Moe,40,S,extra",
    "6,Noe,50,LONG",
    '7,"",0.5,𐐎𐐎𐐎',
]


def make_lines_df(spark, lines, first_line_no=1):
    rows = [
        ("f.csv", line_no, line)
        for line_no, line in enumerate(lines, start=first_line_no)
    ]
    return create_local_df(spark, rows, "file_name string, line_no long, line string")


def loaded_rows(parsed_df, schema):
    return parsed_df.where("status = 'loaded'").select(record_fields(schema))


def reference_split_fields(line):
    """Split a CSV line into fields with a state machine. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closing" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif character == '"' or state == "closing":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def test_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(c)
        for size in range(7)
        for c in itertools.product('a", \0', repeat=size)
    ]
    expected = []
    for line in lines:
        fields = reference_split_fields(line)
        if fields is not None and not any(fields):
            expected.append((line, "skipped", None, None))
        elif fields is None or len(fields) != 2:
            expected.append((line, "rejected", None, None))
        else:
            expected.append((line, "loaded", *(field or None for field in fields)))
    parsed_df = parse_records(
        make_lines_df(spark, lines, 2), StructType.fromDDL("a string, b string")
    )
    assert_rows(parsed_df.select("line", "status", "record.*"), expected)


def test_numbers_must_fit_their_declared_types(spark):
    schema = StructType.fromDDL("n tinyint, d decimal(3,1), f float")
    lines = ["127,99.9,1", "128,1,1", "1,100.0,1", "1,1," + "9" * 40, "1,1,1\u2028"]
    parsed_df = parse_records(make_lines_df(spark, lines, 2), schema)
    assert [row.reason for row in parsed_df.collect()] == [None, *["number"] * 4]
    assert_rows(loaded_rows(parsed_df, schema), [(127, Decimal("99.9"), 1.0)])


def test_load_writes_table_rejects_and_log(spark, workspace):
    loaded_df = load_table(
        make_lines_df(spark, DIRTY_LINES), SCHEMA, workspace, "people"
    )
    valid_rows = [(1, "Doe, Ann", 22.0, "S"), (2, 'Roe, Bo "Red", Jr', None, "C")]
    assert_rows(loaded_df, [*valid_rows, (7, None, 0.5, "𐐎𐐎𐐎")])
    assert_rows(workspace.read("people_load_log"), [("f.csv", 8, 3, 4, 1)])
    reasons = workspace.read("people_rejects").select("line_no", "reason")
    assert_rows(reasons, [(5, "number"), (6, "shape"), (7, "shape"), (8, "width")])
    assert_rows(
        spark.read.text(workspace.location("people_bad_records")), zip(DIRTY_LINES[4:8])
    )
    widest_columns = describe_columns(workspace.read("people")).where("is_widest")
    assert_rows(widest_columns, [("name", 2, "text", 30, True, 17)])


def test_exceeding_reject_limit_preserves_existing_table(spark, workspace):
    load_table(
        make_lines_df(spark, DIRTY_LINES[:2]),
        SCHEMA,
        workspace,
        "people",
        reject_limit=0,
    )
    with pytest.raises(LoadError, match="4 rejects"):
        load_table(
            make_lines_df(spark, DIRTY_LINES),
            SCHEMA,
            workspace,
            "people",
            reject_limit=3,
        )
    assert workspace.read("people").count() == 1
    assert workspace.read("people_rejects").count() == 4


def test_each_line_is_parsed_once(spark, workspace):
    lines_df = workspace.replace("lines", make_lines_df(spark, DIRTY_LINES))
    assert (
        get_physical_plan(loaded_rows(parse_records(lines_df, SCHEMA), SCHEMA)).count(
            "from_csv("
        )
        == 1
    )


def test_rejects_keep_their_line_numbers_across_splits_and_compression(
    spark, tmp_path, workspace
):
    lines = [
        "" if n % 7 == 0 else f"{n},a,1,S" if n % 3 else f"bad {n}"
        for n in range(2, 3_001)
    ]
    content = "\r\n".join([DIRTY_LINES[0], *lines]).encode()
    files = {
        "a.csv": content,
        "b.gz": gzip.compress(content),
        "c.bz2": bz2.compress(content),
    }
    (tmp_path / "in").mkdir()
    for name, file_bytes in {**files, "header.csv": DIRTY_LINES[0].encode()}.items():
        (tmp_path / "in" / name).write_bytes(file_bytes)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "9000"),
        setting(spark, "spark.sql.files.openCostInBytes", "0"),
    ):
        lines_df = read_lines(spark, str(tmp_path / "in"))
        loaded_df = load_table(lines_df, SCHEMA, workspace, "people")
    assert all("/in/" in file for file in lines_df.inputFiles())
    expected_rejects = [
        (int(line[4:]), line) for line in lines if line.startswith("bad")
    ]
    expected_ids = [(int(line.split(",")[0]),) for line in lines if "," in line]
    assert_rows(
        workspace.read("people_rejects").select("line_no", "line"), expected_rejects * 3
    )
    assert_rows(loaded_df.select("id"), expected_ids * 3)
    expected_counts = [
        (len(lines), len(expected_ids), len(expected_rejects), lines.count(""))
    ] * 3 + [(0, 0, 0, 0)]
    assert_rows(workspace.read("people_load_log").drop("file_name"), expected_counts)


def test_header_is_skipped_even_if_it_parses_as_valid_record(
    spark, tmp_path, workspace
):
    (tmp_path / "a.csv").write_text("x,y\nx,y\n1,2\n")
    (tmp_path / "b.csv").write_text("\n3,4\n")
    lines_df = read_lines(spark, f"{tmp_path}/*.csv")
    schema = StructType.fromDDL("x string, y string")
    load_table(lines_df, schema, workspace, "texts")
    assert_rows(workspace.read("texts"), [("x", "y"), ("1", "2"), ("3", "4")])
    assert_rows(
        workspace.read("texts_load_log").drop("file_name"), [(2, 2, 0, 0), (1, 1, 0, 0)]
    )


@pytest.mark.parametrize("alphabet", ['a", \\#\0é', 'a"\n\r,'])
def test_export_round_trip_is_lossless(spark, workspace, alphabet):
    texts = [
        "".join(c)
        for size in (1, 2, 3)
        for c in itertools.product(alphabet, repeat=size)
    ]
    rows = [(text, 1 / (i + 1) ** 9, text) for i, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = create_local_df(spark, rows, "a string, x double, b string")
    export_dir = export_csv(df.repartition(3), workspace, "out")
    actual = read_export(spark, export_dir, df.schema, line_breaks="\n" in alphabet)
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(rows, key=repr)


def test_single_file_export_has_header_and_minimal_quoting(spark, workspace):
    df = create_local_df(
        spark, [(892, 0), (None, 1)], "id long, label int"
    ).repartition(2)
    export_csv(spark.range(9), workspace, "out")
    export_csv(df, workspace, "out", ["PassengerId", "Survived"], single_file=True)
    (file,) = Path(workspace.location("out")).glob("*.csv")
    header, *records = file.read_text().splitlines()
    assert (header, sorted(records)) == ("PassengerId,Survived", [",1", "892,0"])
