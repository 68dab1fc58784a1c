"""DuckDB reference query for table row counts after one successful run of the report workflow."""

from casewright.plans.evaluation_sql import LEDGER_ENTRIES
from casewright.plans.passengers_sql import union_all
from casewright.plans.profiling_sql import LABELLED_NULLS, LABELLED_PROFILE

_TABLES = {
    "cases": "passengers",
    "num_stats": f"({LABELLED_PROFILE}) WHERE kind = 'numeric'",
    "char_stats": f"({LABELLED_PROFILE}) WHERE kind = 'text'",
    "null_ct": f"({LABELLED_NULLS})",
    "ledger": f"({LEDGER_ENTRIES})",
}

REPORT_TABLE_SIZES = union_all(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {relation}"
    for name, relation in _TABLES.items()
)
