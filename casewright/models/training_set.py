"""The classification problem definition and the training data shared by all five algorithms."""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when, xxhash64

from casewright.functions.arithmetic import sum_if
from casewright.functions.columns import OTHER, column, get_type_kind
from casewright.models.preparation import Preparation
from casewright.models.tally import Tally
from casewright.operators.copies import repeat_rows
from casewright.session import Result, cached, run_concurrently
from casewright.sources.tables import collect_at_most
from casewright.sources.workspace import stage

LABEL, WEIGHT = "_label", "_weight"

_PROBE_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Problem:
    """The ID column, target, predictors and classes of a classification problem.

    ``classes`` holds the labels to predict, sorted in ascending order. They may be integers, strings
    or booleans. Rows with any other label contribute to the imputation values, but are excluded
    from training and evaluation.
    """

    id_col: str
    target: str
    predictors: Sequence[str]
    classes: Sequence

    def __post_init__(self) -> None:
        object.__setattr__(self, "predictors", tuple(self.predictors))
        object.__setattr__(self, "classes", tuple(sorted(set(self.classes))))
        if len(self.classes) < 2:
            raise ValueError(f"expected 2 or more classes, not {len(self.classes)}")
        names = [name.lower() for name in (self.id_col, self.target, *self.predictors)]
        if not self.predictors or len(set(names)) < len(names):
            raise ValueError(
                "expected an id, a target and predictors that are different columns"
            )

    @classmethod
    def infer(
        cls, df: DataFrame, id_col: str, target: str, max_classes: int = 100
    ) -> "Problem":
        """Infer classes from the distinct labels, and predictors from the other supported columns.

        Raises an error above ``max_classes`` labels, which usually indicates the wrong target column.
        """
        candidate_fields = df.drop(id_col, target).schema
        predictors = [
            field.name
            for field in candidate_fields
            if get_type_kind(field.dataType) != OTHER
        ]
        labels_df = (
            df.select(column(target)).where(column(target).isNotNull()).distinct()
        )
        classes = [row[0] for row in collect_at_most(labels_df, max_classes, "classes")]
        return cls(id_col, target, predictors, classes)

    def view(self, df: DataFrame) -> DataFrame:
        """Select the ID, target and predictor columns."""
        return df.select(
            [column(name) for name in (self.id_col, self.target, *self.predictors)]
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose label is in ``classes``."""
        return df.where(column(self.target).isin(list(self.classes)))

    def class_index(self) -> Column:
        """Return the zero-based index of each row's label in ``classes``."""
        matches = [
            when(column(self.target) == label, i)
            for i, label in enumerate(self.classes)
        ]
        return coalesce(*matches)


class SharedTrainingCache(ExitStack):
    """Caches intermediate results for models trained concurrently on the same data until all finish."""

    def __init__(self) -> None:
        super().__init__()
        self._results, self._lock = {}, Lock()

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for ``key``, calling ``compute`` only on the first request."""
        with self._lock:
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data. ``rows`` holds the raw predictors, class index and weight.

    ``rows`` is repartitioned and cached on first read. Plain aggregations can skip that shuffle by
    reading ``undealt``. Per-predictor computations can read ``tally``, which also has the class index.
    """

    problem: Problem
    label_type: str
    preparation: Preparation
    rows: DataFrame
    n_distinct: int
    class_counts: tuple[int, ...]
    undealt: DataFrame
    tally: Tally
    shared: SharedTrainingCache

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts)

    def label_and_weight(self) -> list[Column]:
        """Return the label and weight columns. Label metadata saves MLlib a pass to count classes."""
        if self.n_rows == 0:
            raise ValueError(
                f"no row has {self.problem.target} in {list(self.problem.classes)}"
            )
        return [
            with_nominal_metadata(col(LABEL), LABEL, len(self.class_counts)),
            col(WEIGHT).cast("double"),
        ]


def expand_weighted_rows(
    weighted: DataFrame, n_cases: int, max_cases: int | None
) -> DataFrame:
    """Repeat rows by weight, downsample to about ``max_cases`` if set, and repartition to avoid skew."""
    cases_df = repeat_rows(weighted, WEIGHT, copy_no="_copy_no")
    if max_cases is not None and max_cases < n_cases:
        cases_df = cases_df.where(pmod(xxhash64("*"), lit(n_cases)) < max_cases)
    return repartition_by_content(cases_df, min(n_cases, max_cases or n_cases))


def with_nominal_metadata(index: Column, name: str, n_values: int) -> Column:
    """Return ``index`` with the MLlib metadata that marks it as categorical."""
    attribute = {"type": "nominal", "num_vals": n_values}
    return index.cast("double").alias(name, metadata={"ml_attr": attribute})


def collapse_to_weighted_rows(
    df: DataFrame, problem: Problem, keep: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate on the predictors, target and ``keep`` columns, using the row count as weight.

    This is the only scan of the source data that training needs. It is lossless, reduces the input
    to every solver pass and removes skew from duplicate rows. The result is staged, so losing an
    executor late in training does not trigger a rescan.
    """
    grouped = df.groupBy(*map(column, [*problem.predictors, problem.target]), *keep)
    return stage(grouped.agg(count("*").alias(WEIGHT)))


def is_large_and_mostly_distinct(
    df: DataFrame, problem: Problem, row_threshold: int
) -> bool:
    """Check that labelled rows exceed ``row_threshold`` and a head sample is over half distinct."""
    labelled_df = problem.labelled(df)
    sample_hashes = labelled_df.select(xxhash64(*map(column, problem.predictors))).take(
        _PROBE_SAMPLE_ROWS
    )
    if 2 * len(set(sample_hashes)) <= _PROBE_SAMPLE_ROWS:
        return False
    return bool(labelled_df.select(lit(1)).offset(row_threshold).take(1))


def stage_uncollapsed_rows(df: DataFrame, problem: Problem) -> DataFrame:
    """Stage one row per case in the ``collapse_to_weighted_rows`` schema, avoiding a shuffle."""
    cases_df = stage(df.select(*map(column, [*problem.predictors, problem.target])))
    return cases_df.withColumn(WEIGHT, lit(1).cast("long"))


@contextmanager
def training_set(
    weighted: DataFrame, problem: Problem, sum_values: bool = False
) -> Iterator[TrainingSet]:
    """Fit preprocessing on all weighted rows and cache the labelled ones for repeated passes.

    ``sum_values`` pre-aggregates each predictor's value counts once for all consumers, which is
    worthwhile on large datasets.
    """
    predictors = [column(name) for name in problem.predictors]
    label = problem.class_index().alias(LABEL)
    labelled_df = problem.labelled(weighted).select(*predictors, label, WEIGHT)
    class_count_exprs = [
        sum_if(col(LABEL) == index, WEIGHT) for index in range(len(problem.classes))
    ]
    tally = Tally.of(weighted, problem.predictors, WEIGHT, keep=[label])
    if sum_values:
        tally = tally.summed()
    preparation, ((n_distinct, *class_counts),) = run_concurrently(
        weighted.sparkSession,
        lambda: Preparation.from_tally(tally),
        labelled_df.agg(count("*"), *class_count_exprs).collect,
    )
    label_type = (
        weighted.select(column(problem.target)).schema[0].dataType.simpleString()
    )
    with cached(
        repartition_by_content(labelled_df, n_distinct)
    ) as train_df, SharedTrainingCache() as shared_cache:
        yield TrainingSet(
            problem,
            label_type,
            preparation,
            train_df,
            n_distinct,
            tuple(class_counts),
            labelled_df,
            tally.where(col(LABEL).isNotNull()),
            shared_cache,
        )


def repartition_by_content(df: DataFrame, max_rows: int) -> DataFrame:
    """Hash-partition and sort by all columns, sized for at most ``max_rows`` distinct rows.

    This makes a seeded random forest reproducible across clusters and input orderings. Solvers run
    many short jobs, so the partition count scales with the square root of the row count to balance
    work per task against scheduling overhead: 8 partitions for 100,000 rows, about 700 for a
    billion. For larger inputs, partition size is capped at about two million rows.
    """
    n_partitions = max(
        1, math.ceil(math.sqrt(max_rows) / 45), math.ceil(max_rows / 2_000_000)
    )
    all_cols = [column(name) for name in df.columns]
    return df.repartition(n_partitions, *all_cols).sortWithinPartitions(all_cols)
