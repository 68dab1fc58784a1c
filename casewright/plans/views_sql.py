"""DuckDB reference query for the persistent views job."""

from casewright.plans.exploration_sql import EXPLORATION_VIEW
from casewright.plans.loading_sql import LOADED_LABELLED
from casewright.plans.passengers_sql import BUCKET, union_all
from casewright.plans.scoring_sql import PREDICTIONS_ABOVE_THRESHOLD

_VIEWS = {
    "exploration": EXPLORATION_VIEW,
    "build": f"FROM passengers WHERE {BUCKET} <= 60",
    "holdout": f"FROM passengers WHERE {BUCKET} > 60",
    "kept_predictions": PREDICTIONS_ABOVE_THRESHOLD,
}
_ALL_ROWS = union_all(
    f"SELECT '{name}' AS view_name, * FROM ({q})" for name, q in _VIEWS.items()
)

VIEW_COUNTS_AFTER_APPEND = f"""
    WITH grown AS MATERIALIZED (FROM passengers UNION ALL ({LOADED_LABELLED}))
    SELECT view_name, survived, age_bin, embarked, count(*) AS n_rows,
           count(DISTINCT passengerid) AS n_ids
    FROM (WITH passengers AS (FROM grown) {_ALL_ROWS}) GROUP BY ALL"""
