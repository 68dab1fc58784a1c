"""Lookups of fitted values by category, for columns of any cardinality."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from casewright.functions.columns import OTHER, column, get_type_kind
from casewright.functions.literals import collection_literal
from casewright.sources.files import FileSystemClient
from casewright.sources.tables import create_local_df

INLINE_ENTRIES = 1_000
STREAM_SALT_BUCKETS = 32


class Lookup:
    """Per-column key-value mappings, built from ``column_name, key, value, n_rows`` rows.

    Keys are non-null strings, unique within their mapping, and ``n_rows`` is each key's observed
    frequency. A mapping verified to have at most ``inline_entries`` entries is inlined in the plan
    as a map literal, which avoids a shuffle. Larger mappings are joined, except for their hot keys,
    which are also inlined.

    For batch input, hot keys are found by counting. A stream cannot be counted up front, so the keys
    with the highest ``n_rows`` are inlined, and every other key, known or not, is salted across
    ``STREAM_SALT_BUCKETS`` buckets.
    """

    def __init__(self, entries: DataFrame, inline_entries: int = INLINE_ENTRIES):
        self.entries = entries.select("column_name", "key", "value", "n_rows")
        self._inline_entries = inline_entries
        self._value_type = entries.schema["value"].dataType.simpleString()
        self._long_lists: set[str] = set()
        self._inline = self.entries.limit(inline_entries + 1).collect()
        if len(self._inline) > inline_entries:
            sizes = entries.groupBy("column_name").count().collect()
            self._long_lists = {name for name, size in sizes if size > inline_entries}
            is_inlined = ~col("column_name").isin(self._long_lists)
            self._inline = self.entries.where(is_inlined).collect()
        self._short_lists: dict[str, dict] = defaultdict(dict)
        for name, key, value, _ in self._inline:
            self._short_lists[name][key] = value

    def save(self, path: str) -> None:
        """Write the mappings to a new directory. No Spark job runs if all of them are inlined."""
        payload = {"schema": self.entries.schema.toDDL(), "entries": self._inline}
        if self._long_lists:
            self.entries.write.parquet(f"{path}/entries")
            payload["entries"] = None
        FileSystemClient(self.entries.sparkSession, path).write_json(
            f"{path}/lookup.json", payload
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookup":
        payload = FileSystemClient(spark, path).read_json(f"{path}/lookup.json")
        if payload["entries"] is None:
            return cls(spark.read.schema(payload["schema"]).parquet(f"{path}/entries"))
        return cls(create_local_df(spark, payload["entries"], payload["schema"]))

    def attach(
        self, df: DataFrame, lookups: Mapping[str, tuple[str, Column]]
    ) -> DataFrame:
        """Add a column for each ``output_col: (mapping name, key)``, null for unmatched keys.

        Numeric keys match the entry that holds their string representation.
        """
        keys_df = df.select([key for _, key in lookups.values()])
        result_df, inlined_cols = df, {}
        for (output_col, (name, key)), (_, key_type) in zip(
            lookups.items(), keys_df.dtypes
        ):
            if name in self._long_lists:
                entries = self.entries.where(col("column_name") == name)
                result_df = self._join(
                    result_df, key.cast("string"), entries, output_col
                )
            else:
                inlined_cols[output_col] = self._constant(
                    self._short_lists[name], key_type
                )[key]
        return result_df.withColumns(inlined_cols)

    def _constant(self, entries: dict, key_type: str) -> Column:
        keys = collection_literal(list(entries), "array<string>").cast(
            f"array<{key_type}>"
        )
        values = collection_literal(
            list(entries.values()), f"array<{self._value_type}>"
        )
        return map_from_arrays(keys, values)

    def _hot_entries(self, df: DataFrame, key: Column, entries: DataFrame) -> dict:
        """Map the most frequent keys to their values. In batch input, other keys are provably rare."""
        counts_df = entries
        if not df.isStreaming:
            counts_df = (
                df.groupBy(key.alias("key")).agg(count("*").alias("n_rows")).dropna()
            )
        hot_keys_df = counts_df.orderBy(desc("n_rows"), "key").limit(
            self._inline_entries
        )
        hot_entries = dict.fromkeys(row.key for row in hot_keys_df.collect())
        hot_entries.update(
            entries.where(col("key").isin(list(hot_entries)))
            .select("key", "value")
            .collect()
        )
        return hot_entries

    def _join(
        self, df: DataFrame, key: Column, entries: DataFrame, output_col: str
    ) -> DataFrame:
        """Join on rare keys only. Hot and null keys get a non-matching row hash to avoid skew."""
        hot_entries = self._hot_entries(df, key, entries)
        n_salts = STREAM_SALT_BUCKETS if df.isStreaming else 1
        hash_cols = [
            column(field.name)
            for field in df.schema
            if get_type_kind(field.dataType) != OTHER
        ]
        row_hash = xxhash64(spark_partition_id(), *hash_cols)
        salted_key = when(
            ~key.isin(list(hot_entries)),
            concat_ws("=", pmod(row_hash, lit(n_salts)), key),
        )
        salted_entries_df = entries.withColumn(
            "salt", explode(lit(list(range(n_salts))))
        ).select(
            concat_ws("=", "salt", "key").alias("_route"), col("value").alias("_joined")
        )
        return (
            df.withColumn("_route", coalesce(salted_key, row_hash.cast("string")))
            .join(salted_entries_df, "_route", "left")
            .withColumn(
                output_col,
                coalesce("_joined", self._constant(hot_entries, "string")[key]),
            )
            .drop("_route", "_joined")
        )
