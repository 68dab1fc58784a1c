"""Test the column expression helpers."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit

from casewright.functions.arithmetic import (
    chi_square_p_value,
    rounded_ratio,
    scaled_ratio,
)
from casewright.functions.binning import equal_width_bin, label_bands, label_ranges
from casewright.functions.columns import (
    NUMERIC,
    TEXT,
    as_number,
    column,
    columns_of_kind,
    composite_label,
)
from casewright.functions.hashing import hash_bucket
from casewright.functions.literals import collection_literal
from casewright.sources.tables import create_local_df


@pytest.fixture
def x(spark):
    return col("x")


def evaluate(spark, expression, values, dtype="double"):
    df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_bands_have_open_ends_and_exclusive_upper_bounds(spark, x):
    actual = evaluate(
        spark, label_bands(x, 10, 70), [-5.0, 9.99, 10.0, 69.5, 70.0, 1e9, None]
    )
    assert actual == ["0-9", "0-9", "10-19", "60-69", "70plus", "70plus", None]


def test_label_ranges_validates_label_count_and_edge_order(spark, x):
    with pytest.raises(ValueError, match="need 3 labels"):
        label_ranges(x, [1, 2], ["a", "b"])
    with pytest.raises(ValueError, match="must rise"):
        label_ranges(x, [2, 2], ["a", "b", "c"])


def test_equal_width_bins_clamp_outliers_and_preserve_nulls(spark, x):
    values = [-1e300, 0.0, 0.39, 0.4, 4.0, 1e300, None]
    assert evaluate(spark, equal_width_bin(x, 0.0, 4.0, 10), values) == [
        0,
        0,
        0,
        1,
        9,
        9,
        None,
    ]
    assert evaluate(spark, equal_width_bin(x, 2.0, 2.0, 10), [5.0, None]) == [0, None]


@pytest.mark.parametrize("kind", ["int", "long"])
@pytest.mark.parametrize("seed", [0, 7])
def test_hash_buckets_match_md5_regardless_of_integer_width(spark, x, kind, seed):
    ids = [-4, 0, 1, 2, 3, 2**31 - 1]
    expected = [
        int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids
    ]
    assert evaluate(spark, hash_bucket(x, 100, seed), [*ids, None], kind) == [
        *expected,
        None,
    ]


def test_ratios_round_half_up_exactly(spark, x):
    percent = scaled_ratio(x, lit(1000), 100)
    assert evaluate(spark, percent, [1, 4, 5, 145, 1000], "long") == [0, 0, 1, 15, 100]
    assert evaluate(spark, rounded_ratio(x, lit(200), 2), [201], "long") == [1.01]
    assert evaluate(spark, scaled_ratio(x, x, 100), [0], "long") == [None]


def test_chi_square_p_value_matches_published_critical_values(spark, x):
    for dof, critical_value in {1: 3.841459, 4: 9.487729, 100: 124.342113}.items():
        assert evaluate(
            spark, chi_square_p_value(x, lit(dof)), [critical_value]
        ) == pytest.approx([0.05])
    assert evaluate(spark, chi_square_p_value(x, lit(0)), [0.0]) == [1.0]


def test_as_number_converts_non_finite_values_to_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, as_number("x"), values) == [1.5, None, None, None, None]


def test_literals_preserve_special_character_keys_and_double_precision(spark, x):
    entries = {'"\\': 0.1 + 0.2, "": 5e-324, "𐐎\n": -1e308, "a": 1.0, "A": 2.0}
    actual = evaluate(
        spark,
        collection_literal(entries, "map<string,double>")[x],
        [*entries, "b"],
        "string",
    )
    assert actual == [*entries.values(), None]


def test_column_helpers_select_by_type_and_handle_special_characters(spark):
    schema = "Id int, `a.b` decimal(4,1), `c``d` string, flag boolean, day date"
    df = create_local_df(spark, [(1, None, "x", True, None)], schema)
    assert columns_of_kind(df, NUMERIC, exclude=["ID"]) == ["a.b"]
    assert columns_of_kind(df, TEXT) == ["c`d", "flag"]
    assert df.select(column("c`d"), composite_label("Id", "a.b", "c`d")).first() == (
        "x",
        "1,,x",
    )
