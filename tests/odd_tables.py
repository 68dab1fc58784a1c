"""Small input tables of the edge-case rows most likely to break a job.

All names, tickets and malformed records are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")

_PASSENGER_SCHEMA = {
    "passengerid": LONG,
    "survived": INT,
    "pclass": INT,
    "name": TEXT,
    "sex": TEXT,
    "age": REAL,
    "sibsp": INT,
    "parch": INT,
    "ticket": TEXT,
    "fare": REAL,
    "cabin": TEXT,
    "embarked": TEXT,
}
_LINES_SCHEMA = {"file_name": TEXT, "line_no": LONG, "line": TEXT, "written_at": TIME}
SCHEMAS = {
    "passengers": _PASSENGER_SCHEMA,
    "new_passengers": {
        name: dtype for name, dtype in _PASSENGER_SCHEMA.items() if name != "survived"
    },
    "labelled_lines": _LINES_SCHEMA,
    "unlabelled_lines": _LINES_SCHEMA,
    "past_predictions": {
        "passengerid": LONG,
        "model_name": TEXT,
        "predicted_value": INT,
        "probability": REAL,
    },
    "past_scores": {
        "passengerid": LONG,
        "prediction": INT,
        "probability": REAL,
        "cost": REAL,
    },
    "model_settings": {
        "settings_name": TEXT,
        "setting_name": TEXT,
        "setting_value": TEXT,
    },
    "model_catalog": {"model_name": TEXT, "algorithm": TEXT},
    "lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], LONG),
        "l_linenumber": INT,
        **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], REAL),
        "l_returnflag": TEXT,
        "l_shipdate": TIME,
    },
    "documents": {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT},
    "events": {"event_id": LONG, "ts": TIME, "value": REAL, "props": TEXT}
    | {"user_id": LONG, "event_type": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
    "orders": {
        "O_OrderKey": LONG,
        "o_custkey": LONG,
        "O_ORDERSTATUS": TEXT,
        "O_TotalPrice": REAL,
    }
    | {"o_orderdate": TIME, "o_orderpriority": TEXT},
}

NAN, INF = float("nan"), float("inf")
_START = datetime(2024, 3, 4, 23, 59, 59)
_HOT_ID = 7
_IDS = [None, -3, 2**53, 2**53 + 1, *range(1, 60)]
_VALUES = {
    "survived": [0, 0, 0, 1, 1, None, -1, 9],
    "pclass": [1, 2, 3, 3, None, 0],
    "name": ['O\'Cedar, Miss. Eve "Evie"', "Fir, Mr. Max ", "é", "é", "𐐎" * 128, None],
    "sex": ["male", "female", " male", "Male", "～", "𐐎", None],
    "age": [None, None, -1.0, 0.42, 9.999, 10.0, 33.0, 69.5, 70.0, 118.0],
    "sibsp": [0, 0, 1, 8, None],
    "parch": [2],
    "ticket": ["M'LORN 1", "M'LORN 1", "007", "7", "pc 1", "PC 1", "a\\", "#1", None],
    "fare": [0.0, 7.25, 7.25, 512.3292, -8.2, 1e9, None],
    "cabin": [None, None, "C23 C25", "null", "NaN"],
    "embarked": ["S", "C", "D'A", "ÖST", "W ", None],
}
_MALFORMED_FIELDS = [
    "n/a",
    "NaN",
    '"12,50"',
    "1e3",
    "+1",
    " 1",
    "1.",
    ".5",
    "-",
    "١",
    "2147483648",
]
_MALFORMED_FIELDS += [
    "9" * 19,
    "9" * 400,
    "x" * 129,
    '"open',
    'in"side',
    '"a"b',
    '""',
    "a,b",
    "-007",
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = SCHEMAS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, duplicates, boundary values and a hot key in a third of the rows."""
    rng = random.Random(11)
    probabilities = [0.5, 0.5, 0.6, 0.7, 0.9, 0.3, 1.0, 0.0, None]
    models = ["a", "A", "b", "b ", "QUAY_TREE_B", "uncatalogued"]
    predictions = [
        (
            _random_case_id(rng),
            rng.choice(models),
            rng.choice([0, 1, 0, 1, -1, None]),
            rng.choice(probabilities),
        )
        for _ in range(500)
    ]
    scores = [
        (
            _random_case_id(rng),
            rng.choice([0, 1, None]),
            rng.choice(probabilities),
            None,
        )
        for _ in range(45)
    ]
    for case_id in _IDS[::2]:
        negative_prob = rng.choice([0.5, 0.25, 0.8, 1.5])
        positive_prob = rng.choice([1 - negative_prob, 0.1])
        scores += [
            (case_id, 0, negative_prob, 1 - negative_prob),
            (case_id, 1, positive_prob, 1 - positive_prob),
        ]
    catalog_models = [
        "a",
        "b",
        "QUAY_TREE_B",
        "QUAY_BAYES_B",
        "unmatched",
        "all_null",
        "dt_model",
    ]
    float_values = [None, NAN, INF, -INF, -0.0, 0.0, 1e-300, -2.5, 1e12, 0.1]
    long_text = "word " * 5_000
    texts = [long_text + "b", long_text + "a"] * 2 + [long_text, "", None]
    return {
        "passengers": _make_passengers(rng, "passengers", 150)
        + _make_passengers(rng, "passengers", 1) * 3,
        "new_passengers": _make_passengers(rng, "new_passengers", 60)
        + [(500, 5, "New", "other", 200.0, 9, 0, "unseen", -99.0, "Z1", "new")] * 2,
        "labelled_lines": _make_lines(rng, "passengers"),
        "unlabelled_lines": _make_lines(rng, "new_passengers"),
        "past_predictions": [
            *predictions,
            (999, "unmatched", 1, 0.9),
            (1, "all_null", None, None),
        ],
        "past_scores": scores,
        "model_settings": _make_settings(),
        "model_catalog": [(name, "DECISION_TREE") for name in catalog_models],
        "lineitem": [
            (
                i,
                None,
                4 if i == 0 else None,
                i % 4,
                rng.choice(float_values),
                rng.random(),
                0.1,
                NAN,
            )
            + ("A", _START)
            for i in range(50)
        ],
        "documents": [(i, text, None, "ab"[i % 2]) for i, text in enumerate(texts)],
        "events": [(1, None, NAN, "", None, None), (2, _START, None, "nan", 1, None)]
        + [(3, _START, INF, "{}", 2, None)] * 398,
        "embeddings": [(1, None, None), (2, [], None), (3, [None, NAN], 4)],
        "orders": [
            (i, None, "FO"[i % 2], price, None, "")
            for i, price in enumerate(float_values)
        ],
    }


def make_null_predictor_tables() -> dict[str, list[tuple]]:
    """Build tables whose labelled passengers have a single class and all-null predictors."""
    null_predictors = (None,) * 10
    return make_edge_case_tables() | {
        "passengers": [
            (1, 1, *null_predictors),
            (3, 1, *null_predictors),
            (None, 9, *null_predictors),
        ]
    }


def _random_case_id(rng: random.Random) -> int | None:
    return _HOT_ID if rng.random() < 1 / 3 else rng.choice(_IDS)


def _make_passengers(rng: random.Random, table_name: str, n_rows: int) -> list[tuple]:
    columns = list(SCHEMAS[table_name])[1:]
    return [
        (_random_case_id(rng), *(rng.choice(_VALUES[name]) for name in columns))
        for _ in range(n_rows)
    ]


def _make_lines(rng: random.Random, table_name: str) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = ",".join(SCHEMAS[table_name])
    records = [
        "",
        ",",
        '"",,""',
        " ",
        '""""',
        header,
        "," * (len(SCHEMAS[table_name]) - 1),
        "1;2;3",
    ]
    for row in _make_passengers(rng, table_name, 400):
        fields = [format_field(value) for value in row]
        if rng.random() < 0.6:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
        records.append(",".join(fields))
    files = {
        "a.csv": records[::2],
        "odd name, b.csv": records[1::2],
        "header_only.csv": [],
    }
    return [
        (name, line_no, line, _START + timedelta(seconds=file_index))
        for file_index, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def _make_settings() -> list[tuple]:
    tree_setting = ("ALGO_NAME", "ALGO_DECISION_TREE")
    depth_key = "TREE_TERM_MAX_DEPTH"
    settings_by_name = {
        "repeated": [
            tree_setting,
            tree_setting,
            (depth_key, "20"),
            ("RFOR_NUM_TREES", "1000"),
            ("PREP_AUTO", "OFF"),
        ],
        "leading zeros": [tree_setting, (depth_key, "0" * 50 + "3")],
        "same number twice": [tree_setting, (depth_key, "3"), (depth_key, "03")],
        "null name": [tree_setting, (None, None), (depth_key, "four")],
        "lower case": [("algo_name", "ALGO_NAIVE_BAYES")],
        "no algorithm": [("PREP_AUTO", "ON")],
        "bad and conflicting": [tree_setting, (depth_key, "2"), (depth_key, "21")],
    }
    for value in [None, "0", "+3", " 3", "3\n", "3.0", "٣", "9" * 4000]:
        settings_by_name[f"depth {value!r:.20}"] = [tree_setting, (depth_key, value)]
    return [(name, *pair) for name, pairs in settings_by_name.items() for pair in pairs]
