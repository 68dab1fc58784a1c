"""DuckDB reference queries for the loading jobs."""

from casewright.plans.passengers_sql import (
    LABELLED_COLUMNS,
    TYPES,
    UNLABELLED_COLUMNS,
    WIDTHS,
    profile,
    union_all,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INPUTS = {"labelled": LABELLED_COLUMNS, "unlabelled": UNLABELLED_COLUMNS}


def parsed_lines(input_name: str) -> str:
    """Build a subquery adding unquoted fields (``f``) and a status (``verdict``) to input lines."""
    columns = _INPUTS[input_name]
    numeric_checks, width_checks = [], []
    for i, name in enumerate(columns, start=1):
        if name in WIDTHS:
            width_checks.append(f"length(f[{i}]) > {WIDTHS[name]}")
            continue
        pattern = r"-?[0-9]+(\.[0-9]+)?" if TYPES[name] == "DOUBLE" else "-?[0-9]+"
        in_range = (
            f"coalesce(isfinite(try_cast(f[{i}] AS {TYPES[name]})::DOUBLE), false)"
        )
        numeric_checks.append(
            f"(f[{i}] <> '' AND NOT (f[{i}] SIMILAR TO '{pattern}' AND {in_range}))"
        )
    return f"""(
        WITH cut AS (
            SELECT *, line SIMILAR TO '({_FIELD})(,({_FIELD}))*' AS quoted_well,
                   [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
                    FOR x IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] AS f
            FROM {input_name}_lines)
        SELECT *, CASE WHEN line_no = 1 THEN 'header'
                       WHEN quoted_well AND array_to_string(f, '') = '' THEN 'skipped'
                       WHEN NOT quoted_well OR len(f) <> {len(columns)} THEN 'shape'
                       WHEN {" OR ".join(numeric_checks)} THEN 'number'
                       WHEN {" OR ".join(width_checks)} THEN 'width'
                       ELSE 'loaded' END AS verdict
        FROM cut)"""


def _loaded_records(input_name: str) -> str:
    select_list = ", ".join(
        f"try_cast(nullif(f[{i}], '') AS {TYPES[name]}) AS {name}"
        for i, name in enumerate(_INPUTS[input_name], start=1)
    )
    return (
        f"SELECT {select_list} FROM {parsed_lines(input_name)} WHERE verdict = 'loaded'"
    )


LOAD_COUNTS = """
    count(*) FILTER (verdict <> 'header') AS n_read,
    count(*) FILTER (verdict = 'loaded') AS n_loaded,
    count(*) FILTER (verdict IN ('shape', 'number', 'width')) AS n_rejected,
    count(*) FILTER (verdict = 'skipped') AS n_skipped"""

LOADED_LABELLED = _loaded_records("labelled")

LOADED_UNLABELLED = _loaded_records("unlabelled")

UNLABELLED_PROFILE = f"""
    WITH loaded AS MATERIALIZED ({LOADED_UNLABELLED}) {profile("loaded", UNLABELLED_COLUMNS)}"""

REJECTED_RECORDS = union_all(
    f"""SELECT '{name}' AS input_name, file_name, line_no, line, verdict AS reason
        FROM {parsed_lines(name)} WHERE verdict IN ('shape', 'number', 'width')"""
    for name in _INPUTS
)

LOAD_REPORT = union_all(
    f"SELECT '{name}' AS input_name, file_name, {LOAD_COUNTS} FROM {parsed_lines(name)} GROUP BY 2"
    for name in _INPUTS
)

_APPENDED_COLUMN_STATISTICS = union_all(
    f"""SELECT '{name}' AS column_name, count({name}) AS n_values,
               count(*) - count({name}) AS null_ct, count(DISTINCT {name}) AS n_unique,
               avg(x) AS mean, min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {name}, {"NULL" if name in WIDTHS else name}::DOUBLE AS x FROM grown)"""
    for name in LABELLED_COLUMNS
)
TABLE_STATISTICS_AFTER_APPEND = f"""
    WITH grown AS MATERIALIZED (SELECT * FROM passengers UNION ALL {LOADED_LABELLED})
    SELECT * FROM ({_APPENDED_COLUMN_STATISTICS})"""

ALL_PASSENGERS = "SELECT * FROM passengers"

COLUMN_DESCRIPTIONS = union_all(
    f"""SELECT upper('{table}') AS table_name, upper('{name}') AS column_name, {i} AS column_no,
               '{"text" if name in WIDTHS else "numeric"}' AS kind,
               {WIDTHS.get(name, "NULL")}::INTEGER AS declared_width,
               {WIDTHS.get(name) == max(WIDTHS.values())} AS is_widest,
               max(length({name if name in WIDTHS else "NULL::VARCHAR"}))::INTEGER AS longest
        FROM {table}"""
    for table, columns in (
        ("passengers", LABELLED_COLUMNS),
        ("new_passengers", UNLABELLED_COLUMNS),
    )
    for i, name in enumerate(columns, start=1)
)

FIRST_FIVE_PASSENGERS = "SELECT * FROM passengers ORDER BY ALL NULLS LAST LIMIT 5"

SORTED_CASES = """
    SELECT row_number() OVER (
               ORDER BY ticket NULLS LAST, fare DESC NULLS FIRST, passengerid NULLS LAST
           ) AS row_no, ticket, fare, passengerid
    FROM passengers"""
