"""Confusion matrices updated incrementally from a stream of predictions.

A higher-probability prediction for a case replaces the previous one, however late it arrives, so
the best predictions must be retained indefinitely. They are stored with the label counts in a state
table that has one row per labelled id and is bucketed by id. Each micro-batch reads and rewrites
only the buckets containing its ids, so its cost does not grow with the age of the stream.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    inline,
    least,
    map_from_entries,
    map_zip_with,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casewright.functions.columns import column
from casewright.functions.hashing import hash_bucket
from casewright.operators.evaluation import (
    ACTUAL,
    PREDICTED,
    best_predictions,
    confusion_matrix,
    count_labels,
)
from casewright.operators.scores import prediction_sort_key
from casewright.session import cached
from casewright.sources.workspace import Workspace
from casewright.streaming.sinks import for_each_batch

STANDINGS = "case_standings"
MATRICES = "running_matrices"
CASES_PER_BUCKET = 200_000
# The workspace lists all buckets in one small metadata file. Past this cap, buckets grow in size.
_MAX_BUCKETS = 50_000


class IncrementalConfusionMatrix:
    """Incrementally updates two workspace tables. ``cases`` is read only for the first batch.

    ``case_standings`` holds each id's labels and, per model, its current and previous best
    prediction. ``running_matrices`` holds the counts. Both record their last batch id, which makes
    replaying a batch after a restart idempotent.
    """

    def __init__(
        self,
        cases: DataFrame,
        id_col: str,
        target: str,
        workspace: Workspace,
        cases_per_bucket: int = CASES_PER_BUCKET,
    ):
        self._cases = cases
        self._id_col = id_col
        self._target = target
        self._workspace = workspace
        self._cases_per_bucket = cases_per_bucket

    def start(
        self, predictions_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            predictions_df, self.apply_batch, self._workspace, MATRICES, interval
        )

    def matrices(self) -> DataFrame:
        return self._workspace.read(MATRICES)

    def best_predictions(self) -> DataFrame:
        """Return the best prediction so far for each model and labelled case."""
        case_id = column(self._id_col)
        exploded_df = self._workspace.read(STANDINGS).select(
            case_id, _explode_predictions("best")
        )
        return exploded_df.select(
            "model_name",
            case_id,
            col("choice.label").alias("predicted_value"),
            (-col("choice.doubt")).alias("probability"),
        )

    def apply_batch(self, predictions_df: DataFrame, batch_id: int) -> None:
        workspace = self._workspace
        if workspace.notes(STANDINGS).get("batch_id", -1) < batch_id:
            self._revise(predictions_df, batch_id)
        matrix_notes = workspace.notes(MATRICES)
        if matrix_notes.get("batch_id", -1) < batch_id:
            updated_df = workspace.read_parts(
                STANDINGS, workspace.notes(STANDINGS)["revised"]
            )
            counts_df = _compute_matrix_deltas(updated_df)
            if matrix_notes:
                counts_df = confusion_matrix(counts_df.unionByName(self.matrices()))
            workspace.replace(
                MATRICES, counts_df.where("n_cases > 0"), notes={"batch_id": batch_id}
            )

    def _revise(self, predictions_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of predictions into the affected buckets of the state table."""
        workspace = self._workspace
        case_id = column(self._id_col)
        notes = workspace.notes(STANDINGS)
        n_buckets = notes.get("n_buckets") or self._count_buckets()
        bucket = hash_bucket(case_id, n_buckets)
        entries = collect_list(
            struct("model_name", prediction_sort_key("predicted_value"))
        )
        by_case = best_predictions(predictions_df, self._id_col).groupBy(case_id)
        with cached(
            by_case.agg(map_from_entries(entries).alias("arrived"))
        ) as incoming_df:
            affected_buckets = [
                b for (b,) in incoming_df.select(bucket).distinct().collect()
            ]
            if notes:
                state_df = workspace.read_parts(STANDINGS, affected_buckets)
            else:
                state_df = self._labels().withColumn("best", create_map())
            incoming, best = col("arrived"), col("best")
            best = best.cast(incoming_df.schema["arrived"].dataType.simpleString())
            merged = map_zip_with(best, incoming, lambda _, old, new: least(old, new))
            updated_df = state_df.join(incoming_df, self._id_col, "left").select(
                case_id,
                "labels",
                coalesce(merged, best).alias("best"),
                when(incoming.isNotNull(), best).alias("replaced"),
            )
            notes = {
                "batch_id": batch_id,
                "n_buckets": n_buckets,
                "revised": affected_buckets,
            }
            workspace.replace_parts(STANDINGS, updated_df, bucket, notes)

    def _count_buckets(self) -> int:
        return min(
            max(math.ceil(self._cases.count() / self._cases_per_bucket), 1),
            _MAX_BUCKETS,
        )

    def _labels(self) -> DataFrame:
        counts_df = count_labels(self._cases, self._id_col, self._target)
        labels = collect_list(struct(ACTUAL, "n_cases")).alias("labels")
        return counts_df.groupBy(column(self._id_col)).agg(labels)


def _compute_matrix_deltas(state_df: DataFrame) -> DataFrame:
    """Compute count deltas that move cases from the old prediction's cell to the new one's."""
    changed_df = state_df.where("replaced IS NOT NULL").select(
        "best", "replaced", inline("labels")
    )
    added_df, retracted_df = (
        changed_df.select(
            ACTUAL,
            (sign * col("n_cases")).alias("n_cases"),
            _explode_predictions(map_col),
        )
        for map_col, sign in (("best", 1), ("replaced", -1))
    )
    return confusion_matrix(
        added_df.union(retracted_df).withColumn(PREDICTED, col("choice.label"))
    )


def _explode_predictions(map_col: str) -> Column:
    return explode(map_col).alias("model_name", "choice")
