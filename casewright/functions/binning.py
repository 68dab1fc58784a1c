"""Column expressions for binning numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when


def label_ranges(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the range containing ``value``.

    Each edge is the exclusive upper bound of a range. The first and last ranges are unbounded, and
    nulls are preserved.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    if any(lower >= upper for lower, upper in zip(edges, edges[1:])):
        raise ValueError(f"edges must rise: {list(edges)}")
    label_expr = when(value.isNull(), lit(None))
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value < edge, label)
    return label_expr.otherwise(labels[-1])


def label_bands(value: Column, width: int, top: int) -> Column:
    """Label ``value`` by equal-width band ('0-9', '10-19'), the last one unbounded ('70plus')."""
    if width < 1 or top % width:
        raise ValueError(
            f"top ({top}) must be a multiple of a positive width ({width})"
        )
    edges = range(width, top + 1, width)
    labels = [f"{edge - width}-{edge - 1}" for edge in edges] + [f"{top}plus"]
    return label_ranges(value, edges, labels)


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the zero-based index among ``n_bins`` equal-width bins from ``low`` to ``high``.

    Out-of-range values are clamped to the nearest bin, and nulls are preserved.
    """
    if low == high:
        return when(value.isNotNull(), 0)
    position = n_bins * (value - low) / (high - low)
    clamped = least(greatest(position, lit(0.0)), lit(n_bins - 1.0))
    return when(value.isNotNull(), clamped.cast("int"))
