"""Training settings, stored as key-value tables so that new trials need no code changes."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from casewright.session import map_concurrently
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import Workspace, stage

log = logging.getLogger(__name__)

DECISION_TREE = "DECISION_TREE"
RANDOM_FOREST = "RANDOM_FOREST"
LINEAR_MODEL = "GENERALIZED_LINEAR_MODEL"
NAIVE_BAYES = "NAIVE_BAYES"
SUPPORT_VECTORS = "SUPPORT_VECTOR_MACHINES"
ALGORITHMS = (DECISION_TREE, RANDOM_FOREST, LINEAR_MODEL, NAIVE_BAYES, SUPPORT_VECTORS)

# Maps each setting name to its output column and allowed values (strings or an integer range).
KNOWN_SETTINGS = {
    "ALGO_NAME": ("algo_name", [f"ALGO_{algorithm}" for algorithm in ALGORITHMS]),
    "PREP_AUTO": ("prep_auto", ["ON", "OFF"]),
    "TREE_IMPURITY_METRIC": (
        "impurity",
        ["TREE_IMPURITY_ENTROPY", "TREE_IMPURITY_GINI"],
    ),
    "TREE_TERM_MAX_DEPTH": ("max_depth", range(1, 21)),
    "RFOR_NUM_TREES": ("n_trees", range(1, 1001)),
}

TRIALS_PER_BATCH = 64


@dataclass(frozen=True)
class Settings:
    """Typed training parameters. Each algorithm ignores those that do not apply to it.

    With ``auto_prepare`` disabled, linear models use unscaled numeric values, and naive Bayes
    treats each distinct numeric value as a category. Trees need no such preprocessing.

    Trees evaluate up to ``max_bins`` - 1 quantile-based split thresholds per predictor. They train
    on all labelled cases or, if ``max_cases`` is set, on a hash-based sample of about that size.

    Linear solvers stop when the total improvement over twenty iterations is below ``tolerance``
    (default 1e-6 for logistic loss, 1e-3 for hinge loss), and warn if they reach
    ``max_iterations``. They hold all coefficients on the driver and broadcast them on every pass,
    so models that exceed ``max_coefficients`` are rejected.
    """

    algorithm: str
    auto_prepare: bool = True
    impurity: str = "gini"
    max_depth: int = 5
    n_trees: int = 20
    max_bins: int = 32
    max_cases: int | None = None
    tolerance: float | None = None
    max_iterations: int = 1_000
    max_coefficients: int = 2_000_000

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"algorithm {self.algorithm!r} is none of {', '.join(ALGORITHMS)}"
            )

    @classmethod
    def from_pairs(cls, pairs: Mapping[str, str | int | None]) -> "Settings":
        """Build settings from valid key-value pairs, using defaults for any that are missing."""
        impurity = pairs.get("TREE_IMPURITY_METRIC") or cls.impurity
        return cls(
            algorithm=pairs["ALGO_NAME"].removeprefix("ALGO_"),
            auto_prepare=pairs.get("PREP_AUTO") != "OFF",
            impurity=impurity.removeprefix("TREE_IMPURITY_").lower(),
            max_depth=int(pairs.get("TREE_TERM_MAX_DEPTH") or cls.max_depth),
            n_trees=int(pairs.get("RFOR_NUM_TREES") or cls.n_trees),
        )

    @classmethod
    def from_verdict(cls, row: Row) -> "Settings":
        """Build settings from a ``validate_settings`` result row, whose verdict must be 'ok'."""
        if row.verdict != "ok":
            raise ValueError(f"settings {row.settings_name} are refused: {row.verdict}")
        return cls.from_pairs(
            {name: row[output_col] for name, (output_col, _) in KNOWN_SETTINGS.items()}
        )


def validate_settings(settings_df: DataFrame) -> DataFrame:
    """Validate ``settings_name, setting_name, setting_value`` rows.

    Returns one row per ``settings_name``. ``verdict`` is the first failed check, in the order
    'unknown_setting', 'bad_value', 'conflict', 'no_algorithm', or 'ok' if all pass. Each known
    setting has a typed column, populated only for 'ok' rows.
    """
    name = col("setting_name")
    value = col("setting_value")
    is_invalid = lit(False)
    has_conflict = lit(False)
    typed_cols = {}
    for setting, (output_col, allowed) in KNOWN_SETTINGS.items():
        name_matches = name == setting
        parsed_value = _parse_allowed_value(value, allowed)
        is_invalid |= name_matches & parsed_value.isNull()
        has_conflict |= F.min(when(name_matches, value)) != F.max(
            when(name_matches, value)
        )
        typed_cols[output_col] = F.max(when(name_matches, parsed_value))
    verdict = (
        when(
            bool_or(name.isNull() | ~name.isin(list(KNOWN_SETTINGS))), "unknown_setting"
        )
        .when(bool_or(is_invalid), "bad_value")
        .when(has_conflict, "conflict")
        .when(typed_cols["algo_name"].isNull(), "no_algorithm")
        .otherwise("ok")
    )
    validation_df = settings_df.groupBy("settings_name").agg(
        verdict.alias("verdict"),
        *(expr.alias(output_col) for output_col, expr in typed_cols.items()),
    )
    is_valid = col("verdict") == "ok"
    return validation_df.withColumns(
        {output_col: when(is_valid, col(output_col)) for output_col in typed_cols}
    )


def iter_valid_settings(
    settings_df: DataFrame, workspace: Workspace, batch_size: int = TRIALS_PER_BATCH
) -> Iterator[dict[str, Settings]]:
    """Iterate over valid settings in batches keyed by name, without collecting them all at once.

    Invalid settings are recorded in the ``refused_settings`` table.
    """
    validation_df = stage(validate_settings(settings_df))
    is_valid = col("verdict") == "ok"
    rejected_df = validation_df.where(~is_valid).select("settings_name", "verdict")
    if n_rejected := workspace.replace("refused_settings", rejected_df).count():
        location = workspace.location("refused_settings")
        log.warning("%d settings table(s) are refused: see %s", n_rejected, location)
    batches = batched(validation_df.where(is_valid).toLocalIterator(), batch_size)
    return (
        {row.settings_name: Settings.from_verdict(row) for row in batch}
        for batch in batches
    )


def store_settings(
    workspace: Workspace, settings_by_model: Mapping[str, Mapping[str, str]]
) -> None:
    """Overwrite each model's key-value settings table."""

    def write_table(model_name: str) -> None:
        pairs = settings_by_model[model_name].items()
        settings_df = create_local_df(
            workspace.spark, pairs, "setting_name string, setting_value string"
        )
        workspace.replace(_table_name(model_name), settings_df)

    map_concurrently(workspace.spark, write_table, settings_by_model)


def load_settings(workspace: Workspace, *model_names: str) -> dict[str, Settings]:
    """Read and validate the stored settings tables for the given models."""
    settings_dfs = [
        workspace.read(_table_name(name)).withColumn("settings_name", lit(name))
        for name in model_names
    ]
    validation_rows = validate_settings(
        reduce(DataFrame.unionByName, settings_dfs)
    ).collect()
    settings_by_model = {
        row.settings_name: Settings.from_verdict(row) for row in validation_rows
    }
    return {name: settings_by_model[name] for name in model_names}


def _table_name(model_name: str) -> str:
    return f"{model_name}_settings"


def _parse_allowed_value(value: Column, allowed: list[str] | range) -> Column:
    """Return the typed value if it is allowed, or null otherwise."""
    if isinstance(allowed, range):
        int_value = when(value.rlike(r"\A[0-9]+\z"), value.try_cast("int"))
        return when(int_value.between(allowed[0], allowed[-1]), int_value)
    return when(value.isin(allowed), value)
