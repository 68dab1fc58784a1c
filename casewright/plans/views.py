"""Persistent views, stored as SQL definitions so that later sessions always read current data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from casewright.models.deployment import KEPT_VIEW
from casewright.operators.scores import THRESHOLD
from casewright.operators.split import BUILD, HOLDOUT
from casewright.plans.loading import load_input
from casewright.plans.passengers import ID, PREDICTORS, SPLIT, TARGET
from casewright.session import map_concurrently
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace

_EXPLORATION = """
    WITH filled AS (
        SELECT passengerid, survived, pclass, sex, sibsp, parch, fare,
               coalesce(age, (SELECT avg(age) FROM {passengers})) AS age,
               coalesce(embarked, (SELECT embarked FROM {passengers} WHERE embarked IS NOT NULL
                                   GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1))
                   AS embarked
        FROM {passengers})
    SELECT passengerid, survived, pclass, sex,
           CASE WHEN age >= 70 THEN '70plus' WHEN age < 70 THEN decade || '-' || (decade + 9) END
               AS age_bin,
           sibsp, parch, fare, embarked
    FROM (SELECT *, 10 * floor(least(greatest(age, 0), 70) / 10) AS decade FROM filled)"""
_CASES = f"SELECT {', '.join([ID, TARGET, *PREDICTORS])} FROM {{passengers}}"

PERSISTENT_VIEWS = {
    "exploration": _EXPLORATION,
    BUILD: f"{_CASES} WHERE {SPLIT.bucket_sql()} < {SPLIT.build_buckets}",
    HOLDOUT: f"{_CASES} WHERE {SPLIT.bucket_sql()} >= {SPLIT.build_buckets}",
    KEPT_VIEW: f"""
        SELECT {ID}, prediction AS {TARGET} FROM {{past_scores}} WHERE probability > {THRESHOLD}""",
}


def query_views_in_new_session(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create four persistent views, append a batch, and count each view's rows in a new session.

    Counts are grouped by label, age bin and port, with nulls where a view lacks the column. The
    ``sql`` command can query the same views afterwards.
    """
    workspace = Workspace(spark, output)

    def copy_table(name: str) -> None:
        workspace.replace(name, read_table(spark, data_dir, name))

    map_concurrently(spark, copy_table, ["passengers", "past_scores"])
    for name, query in PERSISTENT_VIEWS.items():
        workspace.define_view(name, query)
    workspace.append("passengers", load_input(data_dir, "labelled", workspace))

    reopened_workspace = Workspace(spark.newSession(), workspace.root)
    schema = StructType.fromDDL(
        f"{ID} long, {TARGET} int, age_bin string, embarked string"
    )
    views = [
        reopened_workspace.read(n).to(schema).withColumn("view_name", lit(n))
        for n in PERSISTENT_VIEWS
    ]
    return (
        reduce(DataFrame.union, views)
        .groupBy("view_name", TARGET, "age_bin", "embarked")
        .agg(count("*").alias("n_rows"), count_distinct(ID).alias("n_ids"))
    )
