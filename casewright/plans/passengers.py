"""Schemas, settings and helpers for the passenger tables. Only the jobs reference these columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from casewright.functions.binning import label_bands
from casewright.models.training_set import Problem
from casewright.operators.impute import impute
from casewright.operators.split import HashSplit
from casewright.sources.delimited import text_field

ID, TARGET = "passengerid", "survived"
CLASSES = (0, 1)
PREDICTORS = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
SURVIVAL = Problem(ID, TARGET, PREDICTORS, CLASSES)
SPLIT = HashSplit(ID)

# Input record fields in file order, with the maximum width of each text field.
LABELLED_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField(TARGET, IntegerType()),
        StructField("pclass", IntegerType()),
        text_field("name", 128),
        text_field("sex", 8),
        StructField("age", DoubleType()),
        StructField("sibsp", IntegerType()),
        StructField("parch", IntegerType()),
        text_field("ticket", 20),
        StructField("fare", DoubleType()),
        text_field("cabin", 15),
        text_field("embarked", 3),
    ]
)
UNLABELLED_SCHEMA = StructType(
    [field for field in LABELLED_SCHEMA if field.name != TARGET]
)

# The header of the exported predictions file.
EXPORT_HEADER = ("PassengerId", "Survived")

TREE = "DT_MODEL"
FOREST = "RF_MODEL"
LOGISTIC = "GLR_MODEL"
BAYES = "NB_MODEL"
MARGIN = "SVM_MODEL"
FINAL_FOREST = "RF_MODEL_FULL"

# Settings for the five standard models.
STANDARD_SETTINGS = {
    TREE: {
        "ALGO_NAME": "ALGO_DECISION_TREE",
        "PREP_AUTO": "ON",
        "TREE_IMPURITY_METRIC": "TREE_IMPURITY_ENTROPY",
        "TREE_TERM_MAX_DEPTH": "4",
    },
    FOREST: {
        "ALGO_NAME": "ALGO_RANDOM_FOREST",
        "PREP_AUTO": "ON",
        "RFOR_NUM_TREES": "100",
    },
    LOGISTIC: {"ALGO_NAME": "ALGO_GENERALIZED_LINEAR_MODEL", "PREP_AUTO": "ON"},
    BAYES: {"ALGO_NAME": "ALGO_NAIVE_BAYES", "PREP_AUTO": "ON"},
    MARGIN: {"ALGO_NAME": "ALGO_SUPPORT_VECTOR_MACHINES", "PREP_AUTO": "ON"},
}

# Columns imputed for exploration. Models impute all predictors in their own preprocessing.
IMPUTED_COLUMNS = ("age", "embarked")


def exploration_view(passengers: DataFrame) -> DataFrame:
    """Impute age and port, then replace age with ten-year bins in ``age_bin``.

    Name and ticket are dropped because they are nearly unique, and cabin because it is mostly null.
    """
    imputed_df = impute(passengers.drop("name", "ticket", "cabin"), IMPUTED_COLUMNS)
    binned_df = imputed_df.withColumn("age", label_bands(col("age"), width=10, top=70))
    return binned_df.withColumnRenamed("age", "age_bin")


def survival_rate() -> Column:
    """Return the proportion of class 1 in a row of outcome counts, or null if the total is zero."""
    n_died = zeroifnull("survived_0")
    n_survived = zeroifnull("survived_1")
    return try_divide(n_survived, n_died + n_survived)
