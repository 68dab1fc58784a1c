"""DuckDB reference queries for the profiling jobs."""

from casewright.plans.exploration_sql import EXPLORATION_VIEW
from casewright.plans.passengers_sql import (
    LABELLED_COLUMNS,
    NUMERIC_PREDICTORS,
    UNLABELLED_COLUMNS,
    WIDTHS,
    filled,
    mode,
    numeric_statistics,
    profile,
    text_statistics,
    union_all,
)


def missing_values(table: str) -> str:
    """Build a query that counts null and NaN values for each column that has any."""
    return f"""
        SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS null_ct,
               (200 * null_ct + n_rows) // (2 * n_rows) AS pct_null
        FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL
                              OR typeof(COLUMNS(*)) IN ('FLOAT', 'DOUBLE')
                                 AND COLUMNS(*)::VARCHAR LIKE '%nan'
                       FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE missing)
        GROUP BY column_name HAVING null_ct > 0"""


def _prefixed_statistics(prefix: str, table: str, column: str) -> str:
    numeric_expr, mode_expr = (
        ("NULL", mode(column, table)) if column in WIDTHS else (column, "NULL::VARCHAR")
    )
    return f"""
        SELECT '{column}' AS column_name, avg(({column} IS NULL)::INTEGER) AS {prefix}_null_share,
               count(DISTINCT {column}) AS {prefix}_n_unique, avg({numeric_expr}::DOUBLE) AS {prefix}_mean,
               median({numeric_expr}::DOUBLE) AS {prefix}_median, {mode_expr} AS {prefix}_top
        FROM {table}"""


LABELLED_PROFILE = profile("passengers", LABELLED_COLUMNS)

LABELLED_NULLS = f"SELECT * EXCLUDE (n_rows) FROM ({missing_values('passengers')})"

_VIEW_COLUMNS = (
    "passengerid survived pclass sex age_bin sibsp parch fare embarked".split()
)
PREPARED_VIEW_PROFILE = f"""
    WITH prepared AS MATERIALIZED ({EXPLORATION_VIEW})
    SELECT * EXCLUDE (n_rows)
    FROM ({profile("prepared", _VIEW_COLUMNS)})
    LEFT JOIN ({missing_values("prepared")}) USING (column_name)"""

LINEITEM_NUMERIC_PROFILE = union_all(
    numeric_statistics(f"l_{name}", "lineitem")
    for name in "orderkey partkey suppkey linenumber quantity extendedprice discount tax".split()
)

DOCUMENTS_TEXT_PROFILE = union_all(
    text_statistics(name, "documents") for name in ("text", "lang", "source")
)

MONITORED_TABLE_NULLS = union_all(
    f"SELECT '{table}' AS table_name, * FROM ({missing_values(table)})"
    for table in "passengers new_passengers past_predictions past_scores events embeddings".split()
)

PROFILE_COMPARISON = union_all(
    f"""SELECT column_name, labelled_null_share, new_null_share, labelled_n_unique, new_n_unique,
               labelled_mean, new_mean, labelled_median, new_median, labelled_top, new_top
        FROM ({_prefixed_statistics("labelled", "passengers", name)})
        JOIN ({_prefixed_statistics("new", "new_passengers", name)}) USING (column_name)"""
    for name in UNLABELLED_COLUMNS
)

PROFILES_BEFORE_AND_AFTER_IMPUTATION = union_all(
    f"""SELECT column_name, '{stage}' AS stage, n_values, mean, std, p25, p50, p75
        FROM ({numeric_statistics(name, f"(SELECT {expr} AS {name} FROM passengers)")})"""
    for name in NUMERIC_PREDICTORS
    for stage, expr in (("before", name), ("after", filled(name)))
)

DUPLICATE_IDS = """
    WITH cases AS (
        SELECT *, true AS labelled FROM passengers
        UNION ALL BY NAME SELECT *, false AS labelled FROM new_passengers)
    SELECT passengerid, count(*) FILTER (labelled) AS n_labelled,
           count(*) FILTER (NOT labelled) AS n_unlabelled, count(DISTINCT cases) AS n_versions,
           count(DISTINCT survived) > 1 AS label_conflict
    FROM cases GROUP BY 1 HAVING count(*) > 1 OR passengerid IS NULL"""

UNSEEN_CATEGORIES = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows
        FROM new_passengers ANTI JOIN passengers USING ({name})
        WHERE {name} IS NOT NULL GROUP BY 2"""
    for name in ("sex", "embarked", "cabin", "ticket")
)

# Columns of the tables profiled by default, grouped as (numeric, text, other).
_COLUMN_KINDS = {
    "orders": (
        "o_orderkey o_custkey o_totalprice",
        "o_orderstatus o_orderpriority",
        "o_orderdate",
    ),
    "events": ("event_id user_id value", "event_type props", "ts"),
    "embeddings": ("vec_id label", "", "embedding"),
    "new_passengers": ("passengerid pclass age sibsp parch fare", " ".join(WIDTHS), ""),
}


def _full_profile(table: str, kind: str, column: str) -> str:
    is_missing = f"{column} IS NULL" + (
        f" OR isnan({column}::DOUBLE)" if kind == "numeric" else ""
    )
    counts_sql = f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
               count(*) FILTER (NOT ({is_missing})) AS n_values, count(*) - n_values AS null_ct,
               (200 * null_ct + count(*)) // greatest(2 * count(*), 1) AS pct_null
        FROM {table}"""
    if kind == "other":
        return counts_sql
    stats_sql = (numeric_statistics if kind == "numeric" else text_statistics)(
        column, table
    )
    return f"FROM ({counts_sql}), (SELECT * EXCLUDE (column_name, n_values) FROM ({stats_sql}))"


NAMED_TABLE_PROFILES = union_all(
    _full_profile(table, kind, name)
    for table, groups in _COLUMN_KINDS.items()
    for kind, names in zip(("numeric", "text", "other"), groups)
    for name in names.split()
)
