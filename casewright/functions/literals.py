"""Embed small collections of fitted values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: Mapping | Sequence, data_type: str) -> Column:
    """Build a map or array literal of the given type.

    The value is passed as one JSON string, which the optimiser constant-folds into a literal. This
    keeps the plan small, whereas ``F.create_map`` would add two expressions per entry.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
