"""Ten passengers, few enough to check every figure by hand. All are made up for the test."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casewright.operators.crosstab import crosstab
from casewright.operators.evaluation import (
    accuracy,
    as_outcomes,
    confusion_matrix,
    confusion_report,
)
from casewright.operators.loading import load_table
from casewright.operators.profile import null_report, numeric_profile, text_profile
from casewright.plans.passengers import (
    CLASSES,
    LABELLED_SCHEMA,
    TARGET,
    exploration_view,
)
from casewright.sources.delimited import read_lines
from casewright.sources.workspace import Workspace
from tests.helpers import assert_rows

LABELLED_CSV = """\
PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
1,0,3,"Alder, Mr. Tom",male,22,1,0,A/1 100,7.25,,S
2,1,1,"Birch, Mrs. Ada (Ada Fenn)",female,38,1,0,PC 200,71.5,C85,C
3,1,3,"O'Cedar, Miss. ""Evie"" Eve",female,,0,0,300,7.75,,Q
4,1,1,"Dane, Mrs. Ivy",female,70,0,0,400,80,B28,
5,0,3,"Elm, Mr. Sam",male,,0,0,500,8.05,,S
6,1,2,"Fir, Master. Leo",male,0.5,1,2,600,29,,S
7,0,2,"Fir, Mr. Max",male,40,1,2,600,29,,S
8,0,3,"Gum, Miss. Una",female,10,3,1,700,21,,C
9,0,1,"Holly, Mr. Ned",male,69.5,0,0,800,0,C23 C25 C27,C
10,0,3,"Iron, Mr. Bob",male,20,0,0,900,7.5,,S
"""


@pytest.fixture(scope="module")
def passengers(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    (data_dir / "delivery.csv").write_text(LABELLED_CSV)
    lines = read_lines(spark, str(data_dir / "delivery.csv"))
    return load_table(
        lines, LABELLED_SCHEMA, Workspace(spark, str(data_dir)), "passengers"
    )


def test_numeric_profile(passengers):
    profile = numeric_profile(passengers, ["age", "fare"]).withColumn(
        "std", F.round("std", 6)
    )
    expected = [
        ("age", 8, 33.75, 25.762653, 0.5, 17.5, 30.0, 47.375, 70.0),
        ("fare", 10, 26.105, 27.996463, 0.0, 7.5625, 14.525, 29.0, 80.0),
    ]
    assert_rows(profile, expected)


def test_text_profile(passengers):
    expected = [
        ("name", 10, 10, "Alder, Mr. Tom", 1),
        ("sex", 10, 2, "male", 6),
        ("ticket", 10, 9, "600", 2),
        ("cabin", 3, 3, "B28", 1),
        ("embarked", 9, 3, "S", 5),
    ]
    assert_rows(text_profile(passengers), expected)


def test_null_report(passengers):
    expected = [("age", 10, 2, 20), ("cabin", 10, 7, 70), ("embarked", 10, 1, 10)]
    assert_rows(null_report(passengers), expected)


def test_outcomes_by_age_band(passengers):
    expected = [
        ("0-9", None, 1, 1),
        ("10-19", 1, None, 1),
        ("20-29", 2, None, 2),
        ("30-39", 1, 2, 3),
        ("40-49", 1, None, 1),
        ("60-69", 1, None, 1),
        ("70plus", None, 1, 1),
    ]
    assert_rows(
        crosstab(exploration_view(passengers), "age_bin", TARGET, CLASSES), expected
    )


def test_confusion_report_for_sex_based_predictions(passengers):
    scored_df = passengers.withColumn(
        "predicted_value", (col("sex") == "female").cast("int")
    )
    matrix = confusion_matrix(as_outcomes(scored_df, "rule", TARGET))
    expected = [
        ("rule", "0", 5, 1, 6),
        ("rule", "1", 1, 3, 4),
        ("rule", "TOTAL", 6, 4, 10),
    ]
    assert_rows(confusion_report(matrix, CLASSES), expected)
    assert_rows(accuracy(matrix), [("rule", 10, 8, 0.8)])
