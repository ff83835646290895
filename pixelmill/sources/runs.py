"""Read the logs and settings of past training runs from the job outputs under a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, max_by, regexp_extract, when

from pixelmill import workspace
from pixelmill.operators.ordering import get_latest_records
from pixelmill.sources import files

HISTORY_TABLE, RUN_TABLE = "history", "run"

_COMPLETE_VERSION_PATTERN = (
    rf"(?s)\A((.*)/({HISTORY_TABLE}|{RUN_TABLE})/v([0-9]+)-[0-9a-f]+)/_SUCCESS\z"
)


def read_saved_runs(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    """Read the latest ``history`` or ``run`` table of every training output under a folder into one DataFrame.

    Outputs are found recursively and included once their ``run`` table, which a job writes last, is complete.
    Raises ``FileNotFoundError`` if there are none. A run repeated in another location is treated as a restart.
    One path per output is collected to the driver.
    """
    version_path, output_path, table_name, version = (
        regexp_extract("path", _COMPLETE_VERSION_PATTERN, group)
        for group in range(1, 5)
    )
    with workspace.staging(spark):
        versions_df = files.list_files(spark, folder).files.filter(
            col("path").rlike(_COMPLETE_VERSION_PATTERN)
        )
        latest_path = max_by(
            version_path, when(table_name == table, version.cast("bigint"))
        ).alias("newest")
        outputs_df = versions_df.groupBy(output_path).agg(
            latest_path, bool_or(table_name == RUN_TABLE).alias("is_complete")
        )
        paths = [
            row.newest
            for row in outputs_df.filter("is_complete")
            .select("newest")
            .dropna()
            .collect()
        ]
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds neither input tables nor the output of a training job"
        )
    df = spark.read.schema(schema).parquet(*map(workspace.as_pattern, paths))
    return (
        get_latest_records(df, ["run_id"], ["started_at"]) if table == RUN_TABLE else df
    )
