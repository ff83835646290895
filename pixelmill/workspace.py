"""Intermediate data, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk alone, so jobs survive the loss of any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="pixelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder and delete it when the ``with`` block exits."""
    folder = new_folder(spark, "scratch")
    file_system, path = get_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that are read multiple times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize to Parquet.

    This enables column pruning on later reads and gives the optimizer the actual size, so it
    broadcasts the DataFrame in a join if, and only if, it is small.
    """
    return _stage_in(_staging_folder.get(), df)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data written by :func:`stage` inside a ``with`` block when the block exits.

    Yields a function that stages a DataFrame in the enclosing scope, so that it outlives the block.
    """
    outer_folder = _staging_folder.get()
    with scratch_folder(spark) as folder:
        token = _staging_folder.set(folder)
        try:
            yield lambda df: _stage_in(outer_folder, df)
        finally:
            _staging_folder.reset(token)


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for a table that the caller writes, with the same lifetime as a staged table."""
    return _new_staging_path_in(_staging_folder.get(), spark)


def _new_staging_path_in(parent: str | None, spark: SparkSession) -> str:
    return (
        f"{parent}/stage-{uuid.uuid4().hex}" if parent else new_folder(spark, "stage")
    )


def _stage_in(parent: str | None, df: DataFrame) -> DataFrame:
    folder = _new_staging_path_in(parent, df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in a ``with`` block as soon as the query finishes.

    In a loop, shuffle files would otherwise accumulate until garbage collection runs on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def as_pattern(location: str) -> str:
    """Escape glob characters so that Spark readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def get_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
