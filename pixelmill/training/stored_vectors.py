"""Model-sized vectors written to shared storage by one job and read by the tasks of the next."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pixelmill.networks.network import Model, Network
from pixelmill.sources.files import resolve_uri, resolve_file_system
from pixelmill.sources.tables import create_small_dataframe
from pixelmill.training.vector_sum import CHUNK_SIZE
from pixelmill.workspace import as_pattern


@dataclass(frozen=True)
class StoredVectors:
    """A Parquet table with one binary column per vector and one row per chunk, keyed by ``start`` offset.

    Vectors may differ in length; missing chunks are null.
    """

    folder: str
    uri: str

    @classmethod
    def write(cls, chunks: DataFrame, folder: str) -> "StoredVectors":
        chunks.write.option("parquet.enable.dictionary", False).parquet(
            folder, compression="none"
        )
        return cls(folder, resolve_uri(chunks.sparkSession, folder))

    def read(self, name: str, dtype: np.dtype, start: int | None = None) -> np.ndarray:
        """Read a copy of a vector, or of its chunk at ``start``. Needs no SparkSession, so it can run on executors."""
        file_system, path = resolve_file_system(self.uri)
        filters = None if start is None else [("start", "=", start)]
        chunks = pq.read_table(
            path,
            columns=["start", name],
            filters=filters,
            filesystem=file_system,
            use_threads=False,
        )
        return _concat_chunks(chunks, name, dtype)

    def collect(self, spark: SparkSession, name: str, dtype: np.dtype) -> np.ndarray:
        """Collect a vector to the driver."""
        chunks = spark.read.schema(f"start bigint, {name} binary").parquet(
            as_pattern(self.folder)
        )
        return _concat_chunks(chunks.toArrow(), name, dtype)


@dataclass(frozen=True)
class StoredModel:
    """A model whose ``weights`` are in :class:`StoredVectors`, so tasks can load it without the driver."""

    network: Network
    vectors: StoredVectors
    dtype: np.dtype

    @property
    def value(self) -> np.ndarray:
        """Read the weights. Mirrors ``Broadcast.value`` so that tasks can use either."""
        return self.vectors.read("weights", self.dtype)

    def collect(self, spark: SparkSession) -> Model:
        """Collect the model to the driver."""
        return Model(self.network, self.vectors.collect(spark, "weights", self.dtype))


def vectors_to_chunks(
    spark: SparkSession, vectors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Split equal-length vectors into chunk rows in the :class:`StoredVectors` format."""
    starts = range(0, max(map(len, vectors.values())), CHUNK_SIZE)
    rows = [
        (
            start,
            *(
                vector[start : start + CHUNK_SIZE].tobytes()
                for vector in vectors.values()
            ),
        )
        for start in starts
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["start bigint", *(f"{name} binary" for name in vectors)]),
    )


def _concat_chunks(chunks: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    sorted_chunks = chunks.drop_null().sort_by("start")[name]
    return np.frombuffer(
        bytearray().join(chunk.as_buffer() for chunk in sorted_chunks), dtype
    )
