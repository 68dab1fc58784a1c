"""Jobs that train a model on all labelled passengers and inspect the fitted model."""

from pyspark.sql import DataFrame, SparkSession

from casewright.models.inspection import (
    bayes_likelihoods,
    log_odds_coefficients,
    predictor_importance,
    tree_rules,
)
from casewright.plans.passengers import BAYES, FOREST, LOGISTIC, TREE
from casewright.plans.training import train_final_model, create_survival_experiment


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the logistic regression coefficients on the predictors' original scale."""
    experiment = create_survival_experiment(spark, data_dir, output)
    return log_odds_coefficients(
        train_final_model(experiment, LOGISTIC), experiment.cases
    )


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the splits of the depth-4 entropy tree, with the class counts at every node."""
    experiment = create_survival_experiment(spark, data_dir, output)
    return tree_rules(train_final_model(experiment, TREE), experiment.cases)


def naive_bayes_likelihoods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the counts and smoothed likelihoods of the naive Bayes model."""
    return bayes_likelihoods(
        train_final_model(create_survival_experiment(spark, data_dir, output), BAYES)
    )


def forest_predictor_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank predictors by feature importance in the final random forest, for feature selection."""
    experiment = create_survival_experiment(spark, data_dir, output)
    return predictor_importance(train_final_model(experiment, FOREST), experiment.cases)
