"""Jobs that train classifiers, compare them on the holdout set and refit the selected model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, try_divide

from casewright.functions.literals import collection_literal
from casewright.models.catalog import ModelCatalog
from casewright.models.classifier import Classifier, train, train_many
from casewright.models.cross_validation import cross_validate_depths
from casewright.models.experiment import Experiment
from casewright.models.settings import (
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    Settings,
    load_settings,
    iter_valid_settings,
    store_settings,
    validate_settings,
)
from casewright.models.training_set import Problem
from casewright.operators.evaluation import with_accuracy_rank
from casewright.plans.loading import load_input
from casewright.plans.passengers import (
    BAYES,
    FINAL_FOREST,
    FOREST,
    ID,
    LOGISTIC,
    MARGIN,
    PREDICTORS,
    SPLIT,
    STANDARD_SETTINGS,
    SURVIVAL,
    TREE,
)
from casewright.session import run_concurrently
from casewright.sources.tables import (
    create_local_df,
    read_table,
    repartition_small_table,
)
from casewright.sources.workspace import Workspace

BEST_MODEL = "BEST_MODEL_FULL"
TRAVEL_CLASSES = {"1": "first", "2": "second", "3": "third"}


def create_survival_experiment(
    spark: SparkSession, data_dir: str, output: str | None
) -> Experiment:
    """Create a survival prediction experiment from the labelled passengers."""
    passengers = read_table(spark, data_dir, "passengers")
    return Experiment(passengers, SURVIVAL, Workspace(spark, output), SPLIT)


def prepare_standard_settings(workspace: Workspace, *names: str) -> dict[str, Settings]:
    """Store the settings tables of the given standard models and read them back for training."""
    store_settings(workspace, {name: STANDARD_SETTINGS[name] for name in names})
    return load_settings(workspace, *names)


def compare_standard_models(experiment: Experiment) -> None:
    """Clear the evaluation ledger, then train the five standard models and record their results."""
    experiment.ledger.clear()
    experiment.compare(
        prepare_standard_settings(experiment.workspace, *STANDARD_SETTINGS)
    )


def train_final_model(experiment: Experiment, name: str) -> Classifier:
    """Train a standard model on all labelled cases, and store it as ``<name>_FULL``."""
    return experiment.train_final(
        f"{name}_FULL", Settings.from_pairs(STANDARD_SETTINGS[name])
    )


def decision_tree_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a depth-4 entropy tree on the training set, score the holdout and record accuracy."""
    return _train_and_predict_holdout(
        create_survival_experiment(spark, data_dir, output), TREE
    )


def random_forest_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a 100-tree random forest on the training set, score the holdout and record accuracy."""
    return _train_and_predict_holdout(
        create_survival_experiment(spark, data_dir, output), FOREST
    )


def logistic_regression_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression on the training set, score the holdout and record accuracy."""
    return _train_and_predict_holdout(
        create_survival_experiment(spark, data_dir, output), LOGISTIC
    )


def naive_bayes_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit naive Bayes on the training set, score the holdout and record accuracy."""
    return _train_and_predict_holdout(
        create_survival_experiment(spark, data_dir, output), BAYES
    )


def support_vector_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a support vector machine on the training set, score the holdout and record accuracy."""
    return _train_and_predict_holdout(
        create_survival_experiment(spark, data_dir, output), MARGIN
    )


def compare_five_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the five standard models on the same training set and rank them by holdout accuracy."""
    experiment = create_survival_experiment(spark, data_dir, output)
    compare_standard_models(experiment)
    metrics = experiment.ledger.read()
    return with_accuracy_rank(
        metrics.select("model_name", "algo_name", "n_cases", "n_correct", "accuracy")
    )


def refit_forest_on_all_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the forest on all labelled cases and return its in-sample confusion matrix."""
    experiment = create_survival_experiment(spark, data_dir, output)
    store_settings(experiment.workspace, {FOREST: STANDARD_SETTINGS[FOREST]})
    n_trained = experiment.refit(FOREST, FINAL_FOREST).n_trained
    return experiment.report(FINAL_FOREST).withColumn(
        "n_trained", lit(n_trained).cast("long")
    )


def refit_best_by_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    choice: str | None = None,
) -> DataFrame:
    """Compare the five standard models, and retrain the most accurate on all labelled cases.

    ``choice`` overrides which model is retrained. Returns the ledger entries for all six models.
    """
    experiment = create_survival_experiment(spark, data_dir, output)
    compare_standard_models(experiment)
    experiment.refit(choice or experiment.ledger.best_model(), BEST_MODEL)
    return experiment.ledger.read().select(
        "model_name", "in_sample", "refit_of", "n_trained", "n_cases", "accuracy"
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the stored forest after a new labelled batch, and promote it only if it improves.

    If the workspace has no forest, one is first trained on the existing passengers. Returns one row
    each for the champion and the challenger, both evaluated on the holdout of the combined data.
    """
    workspace = Workspace(spark, output)
    passengers = read_table(spark, data_dir, "passengers")

    def ensure_champion_model() -> None:
        if FOREST not in ModelCatalog(workspace):
            settings = prepare_standard_settings(workspace, FOREST)
            ModelCatalog(workspace).store(
                train_many(SPLIT.build(passengers), SURVIVAL, settings)
            )

    def ingest_batch() -> None:
        _, new_batch = run_concurrently(
            spark,
            lambda: workspace.replace("cases", passengers),
            lambda: load_input(data_dir, "labelled", workspace),
        )
        workspace.append("cases", new_batch)

    run_concurrently(spark, ensure_champion_model, ingest_batch)
    experiment = Experiment(workspace.read("cases"), SURVIVAL, workspace, SPLIT)
    rows = [
        (
            c.role,
            c.model.n_trained,
            c.model.preparation.fills.means["age"],
            *c.counts,
            c.kept,
        )
        for c in experiment.challenge(FOREST)
    ]
    schema = (
        "role string, n_trained long, age_fill double, n_cases long, n_correct long"
    )
    comparison = create_local_df(spark, rows, f"{schema}, kept boolean")
    accuracy = try_divide("n_correct", "n_cases").alias("accuracy")
    return comparison.select(*comparison.columns[:-1], accuracy, "kept")


def validate_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each settings table into typed training parameters, or report why it is invalid."""
    return validate_settings(read_table(spark, data_dir, "model_settings"))


def train_from_settings_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate one model per valid settings table, and report the invalid tables."""
    experiment = create_survival_experiment(spark, data_dir, output)
    batches = iter_valid_settings(
        read_table(spark, data_dir, "model_settings"), experiment.workspace
    )
    experiment.ledger.clear()
    for settings_batch in batches:
        experiment.compare(settings_batch)
    return experiment.ledger.read().select(
        col("model_name").alias("settings_name"),
        concat(lit("ALGO_"), "algo_name").alias("algo_name"),
        "n_trained",
        "n_cases",
        "n_correct",
        "accuracy",
    )


def model_catalog_replace_and_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the model catalog, then add one model, replace one, and drop two if they exist."""
    catalog = ModelCatalog(Workspace(spark, output))
    catalog.start_from(read_table(spark, data_dir, "model_catalog"))
    settings = {TREE: Settings(DECISION_TREE), "QUAY_TREE_B": Settings(NAIVE_BAYES)}
    catalog.store(
        train_many(read_table(spark, data_dir, "passengers"), SURVIVAL, settings)
    )
    for name in ("QUAY_BAYES_B", "NO_SUCH_MODEL"):
        catalog.drop(name)
    return catalog.entries()


def cross_validate_by_hash_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depths 2, 4 and 6 on five folds, for lower variance than one holdout."""
    return cross_validate_depths(
        read_table(spark, data_dir, "passengers"), SURVIVAL, (2, 4, 6)
    )


def classify_three_class_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass random forest to predict the travel class name, and score the holdout."""
    predictors = [name for name in PREDICTORS if name != "pclass"]
    problem = Problem(ID, "actual_class", predictors, list(TRAVEL_CLASSES.values()))
    class_name = collection_literal(TRAVEL_CLASSES, "map<string,string>")[
        col("pclass").cast("string")
    ]
    passengers = read_table(spark, data_dir, "passengers")
    cases = problem.labelled(passengers.withColumn(problem.target, class_name))
    forest = train(SPLIT.build(cases), problem, Settings(RANDOM_FOREST, n_trees=100))
    probability_cols = [
        col("shares")[i].alias(f"p_{label}") for i, label in enumerate(problem.classes)
    ]
    return forest.probabilities(
        repartition_small_table(SPLIT.holdout(cases)), "shares"
    ).select(
        ID,
        problem.target,
        forest.likeliest("shares").alias("predicted_class"),
        *probability_cols,
    )


def _train_and_predict_holdout(experiment: Experiment, name: str) -> DataFrame:
    """Train and evaluate a standard model, exposing predictions as temp view ``<name>_holdout``."""
    settings = prepare_standard_settings(experiment.workspace, name)[name]
    predictions = experiment.predict_holdout(name, settings)
    predictions.createOrReplaceTempView(f"{name}_holdout")
    return predictions
