"""Helpers for Python tasks: per-worker caching and writes to storage shared by all executors."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelmill.sources.files import resolve_file_system

Data = TypeVar("Data")
Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, data: Data, factory: Callable[[Data], Tool]
) -> Callable[[], Tool]:
    """Broadcast plain data and return a getter that lazily builds a resource from it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["data"])
        return cache["tool"]

    return get_resource


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_size(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, each at most ``max_size`` excluding its first row."""
    end_offsets = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    total = int(end_offsets.max(initial=0)) + 1
    split_points = (
        np.flatnonzero(np.diff(end_offsets * -(-total // max_size) // total)) + 1
    )
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def write_atomically(
    folder: str, stem: str, suffix: str, content: Iterable[bytes]
) -> str:
    """Write a file atomically and return its name.

    The name includes a content hash, so a retried task either overwrites the file with identical bytes
    or writes a new file. An index therefore never references bytes that have changed.
    """
    file_system, base_path = resolve_file_system(folder)
    temp_path = f"{base_path}/.{stem}-{uuid.uuid4().hex}.draft"
    digest = hashlib.sha256()
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in content:
            stream.write(chunk)
            digest.update(chunk)
    name = f"{stem}-{digest.hexdigest()[:16]}{suffix}"
    file_system.move(temp_path, f"{base_path}/{name}")
    return name
