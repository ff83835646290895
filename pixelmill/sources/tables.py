"""Versioned output tables that are replaced without deleting any data.

A table is a folder of numbered Parquet folders, and its current content is the highest version with a
``_SUCCESS`` marker. An interrupted write leaves the previous version current, and readers never see a mix
of versions. Retention of old versions is left to the owner of the folder.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelmill.workspace import as_pattern, get_hadoop_path


class TableWriteError(OSError):
    """An output table could not be written. Earlier versions of it are untouched."""


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for tables, so that a bad path fails before any work is done."""
    try:
        file_system, path = get_hadoop_path(spark, folder)
        created = file_system.mkdirs(path)
    except (Py4JJavaError, PySparkException) as error:
        raise TableWriteError(
            f"could not create the folder {folder}: {error}"
        ) from error
    if not created:
        raise TableWriteError(f"could not create the folder {folder}")
    return folder


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    version: int | None = None,
) -> DataFrame:
    """Write the table's next version, or the given one, and return the rows read back from it."""
    folder = write_version(df, path, partition_by, version)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(as_pattern(folder))
        .select(*df.columns)
    )


def write_version(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    version: int | None = None,
) -> str:
    """Like :func:`write_table`, but return the new version's folder."""
    try:
        if version is None:
            version = max(list_complete_versions(df.sparkSession, path), default=-1) + 1
        folder = f"{path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(folder)
    except (Py4JJavaError, PySparkException) as error:
        raise TableWriteError(
            f"could not write the table at {path}: {error}"
        ) from error
    return folder


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version of a table."""
    versions = list_complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(as_pattern(versions[max(versions)]))


def list_complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the folder of every complete version, keyed by version number."""
    file_system, marker_glob = get_hadoop_path(
        spark, f"{as_pattern(path)}/v[0-9]*-*/_SUCCESS"
    )
    folders = (
        status.getPath().getParent()
        for status in file_system.globStatus(marker_glob) or ()
    )
    return {
        int(folder.getName()[1:].split("-")[0]): folder.toString() for folder in folders
    }


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows on the driver, using Arrow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)
