"""Jobs that clean the labelled table for exploration and count outcomes by feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casewright.functions.columns import composite_label, is_missing
from casewright.operators.audit import audit_imputation, get_imputed_values
from casewright.operators.crosstab import (
    chi_square_tests,
    crosstab,
    crosstab_by_quantile,
    crosstab_with_subtotals,
    crosstabs,
)
from casewright.operators.impute import impute
from casewright.operators.ordering import ascending
from casewright.plans.passengers import (
    CLASSES,
    IMPUTED_COLUMNS,
    ID,
    TARGET,
    exploration_view,
    survival_rate,
)
from casewright.sources.tables import read_table

EXPLORATION_VIEW = "passengers_exploration"
CODED_FEATURES = ("pclass", "sex", "sibsp", "parch", "embarked")
SIGNIFICANCE_LEVEL = 0.05


def impute_age_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the mostly null cabin column, then impute age with the mean and port with the mode."""
    return impute(_read_passengers(spark, data_dir).drop("cabin"), IMPUTED_COLUMNS)


def impute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values side by side for every ID whose age or port was imputed."""
    return audit_imputation(_read_passengers(spark, data_dir), ID, IMPUTED_COLUMNS)


def list_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing age or port, with its ID and imputed value."""
    return get_imputed_values(_read_passengers(spark, data_dir), ID, IMPUTED_COLUMNS)


def prepare_exploration_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the cleaned view ``passengers_exploration``, in place of an earlier definition."""
    exploration_view(_read_passengers(spark, data_dir)).createOrReplaceTempView(
        EXPLORATION_VIEW
    )
    return spark.table(EXPLORATION_VIEW)


def outcome_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per ten-year age bin, after imputing missing ages with the mean."""
    view = exploration_view(_read_passengers(spark, data_dir))
    return (
        crosstab(view, "age_bin", TARGET, CLASSES)
        .drop("n_rows")
        .orderBy(ascending("age_bin"))
    )


def outcomes_by_feature(passengers: DataFrame) -> DataFrame:
    """Count outcomes by each of six exploration view columns, and by class and sex combined."""
    features = {name: col(name) for name in (*CODED_FEATURES, "age_bin")}
    features["cls_sex"] = composite_label("pclass", "sex")
    return crosstabs(exploration_view(passengers), features, TARGET, CLASSES)


def explore_outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by each of seven features of the cleaned passenger data."""
    return outcomes_by_feature(_read_passengers(spark, data_dir))


def outcome_by_fare_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per fare quartile, since fares are too long-tailed for equal-width bins."""
    counts = crosstab_by_quantile(
        _read_passengers(spark, data_dir), "fare", 4, TARGET, CLASSES
    )
    return counts.withColumn("share_1", survival_rate()).orderBy(ascending("band"))


def outcome_by_missing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes by each column's missingness, as a check before dropping or imputing it."""
    passengers = _read_passengers(spark, data_dir)
    indicators = {
        field.name: when(is_missing(field), "missing").otherwise("present")
        for field in passengers.drop(ID, TARGET).schema
    }
    return crosstabs(passengers, indicators, TARGET, CLASSES).withColumn(
        "share_1", survival_rate()
    )


def outcome_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per ticket, filling missing counts with zero."""
    return crosstab(
        _read_passengers(spark, data_dir), "ticket", TARGET, CLASSES, zero_fill=True
    )


def outcome_rates_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcome counts and rates by class and sex, with subtotals and a grand total."""
    passengers = _read_passengers(spark, data_dir)
    counts = crosstab_with_subtotals(passengers, ["pclass", "sex"], TARGET, CLASSES)
    return counts.withColumn("share_1", survival_rate())


def feature_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and the outcome."""
    tests = chi_square_tests(
        _read_passengers(spark, data_dir), CODED_FEATURES, TARGET, CLASSES
    )
    return tests.withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL).drop(
        "p_value"
    )


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")
