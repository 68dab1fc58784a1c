"""Filter documents using the keep/drop verdicts from deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, min_by, struct, to_json

from casewright.llm.texts import text_key, clean_text
from casewright.operators.joins import attach, temp_column_name
from casewright.sources.workspace import stage


def filter_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained by ``verdicts`` (doc_id, text_key, kept; one per row).

    Only dropped or duplicated keys are joined, so no text is shuffled as long as there are few.
    Among rows with the same id and text, at most one is kept: the one whose JSON sorts first.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    kept_col = temp_column_name()
    affected_keys = stage(
        verdicts.groupBy("doc_id", col("text_key").alias(key_col))
        .agg(count("*").alias(count_col), bool_or("kept").alias(kept_col))
        .where(~col(kept_col) | (col(count_col) > 1))
    )
    keyed_docs = docs.withColumn(key_col, text_key(clean_text()))
    joined = attach(keyed_docs, affected_keys, ["doc_id", key_col], count_col, "left")
    retained = joined.where(col(kept_col).isNull())
    if not affected_keys.where(col(kept_col)).isEmpty():
        row = struct("*")
        first_row = min_by(row, to_json(row)).alias("row")
        deduplicated = (
            joined.where(col(kept_col)).groupBy("doc_id", key_col).agg(first_row)
        )
        retained = retained.union(deduplicated.select("row.*"))
    return retained.drop(key_col, count_col, kept_col)
