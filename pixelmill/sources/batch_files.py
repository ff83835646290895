"""Validate pickled image batches and decode them into one row per image.

A batch file is a Python 2 pickle of a dict whose ``data`` is a matrix of unsigned bytes with one
row per image, and whose ``labels`` lists their classes. Globals referenced by a payload are never imported
or called. Any global other than the three needed for a NumPy array marks the file as unreadable.
"""

import pickle
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelmill import workspace
from pixelmill.networks.arrow import slice_batches, to_lists, to_matrix
from pixelmill.networks.presets import IMAGE_INPUT, N_CLASSES
from pixelmill.sources.files import (
    FileBytes,
    Listing,
    list_files_on_executors,
    open_path,
    read_files,
    is_accessible_from_tasks,
)
from pixelmill.sources.inert_pickle import CALL, DICT, LIST, TEXT, TUPLE, Name, Pickle

SOUND, EMPTY = "ok", "empty"

# Verdicts for a raw file that was removed after listing, and for a file or folder that cannot be accessed.
VANISHED = "vanished"
INACCESSIBLE = "inaccessible"

# Allowlist of the pickle globals a batch file may reference.
_ARRAY_CONSTRUCTORS = (
    Name("numpy.core.multiarray", "_reconstruct"),
    Name("numpy", "ndarray"),
)
_DTYPE_CONSTRUCTOR = Name("numpy", "dtype")

# Maximum number of decoded images per output Arrow batch.
_IMAGES_PER_BATCH = 1024

_AUDIT_COLUMNS = ("n_bytes", "verdict", "n_images", "n_bad_labels")
_IMAGE_COLUMNS = ("shard_pos", "pixels", "label")
_PARSED_SCHEMA = (
    "n_bytes bigint, verdict string, n_images bigint, n_bad_labels bigint, "
    "shard_pos bigint, pixels binary, label int"
)


class InvalidBatchFileError(ValueError):
    """Raised when a payload is not a valid image batch. The message is used as the file's ``verdict``."""


@dataclass(frozen=True)
class ParsedFiles:
    """File ``audit`` results and ``packed`` images, produced by reading each payload once."""

    audit: DataFrame
    packed: DataFrame


@dataclass(frozen=True)
class ByteMatrix:
    """A lazy matrix view over ``source`` bytes at offset ``start``. Slicing returns those rows as an array."""

    source: Sequence[int]
    start: int
    n_rows: int
    n_columns: int
    by_column: bool

    def __getitem__(self, rows: slice) -> np.ndarray:
        first, stop, _ = rows.indices(self.n_rows)
        ranges = [(first * self.n_columns, stop * self.n_columns)]
        if self.by_column:
            ranges = [
                (column * self.n_rows + first, column * self.n_rows + stop)
                for column in range(self.n_columns)
            ]
        content = b"".join(
            self.source[self.start + begin : self.start + end] for begin, end in ranges
        )
        order = "F" if self.by_column else "C"
        return np.frombuffer(content, np.uint8).reshape(
            stop - first, self.n_columns, order=order
        )


def read_batch_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read batch files, recursing into folders. A file's ID is stable until it is moved or modified.

    ``file_name`` is the base name, so same-named files in different folders are deliveries of the same batch,
    distinguished by ``path``. A very large file has a null ``payload`` and is parsed directly from storage, which
    requires ``path``. Raises ``FileNotFoundError`` if a given path does not exist.
    """
    return to_batch_files(
        read_files(spark, paths).withColumn("file_name", _base_name())
    )


def find_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_batch_files`, but skip loading ``payload`` if tasks can access the storage directly.

    An audit then reads only the pickle opcodes around the pixel data, and no bytes pass through the JVM.
    """
    if is_accessible_from_tasks(spark, folder):
        return listing_to_batch_files(list_files_on_executors(spark, folder))
    return read_batch_files(spark, folder)


def listing_to_batch_files(listing: Listing) -> DataFrame:
    """Like :func:`read_batch_files`, for listed files that will all be parsed directly from storage.

    Zero-length files are not opened, because they may be named pipes that would block forever.
    """
    columns = {"file_name": _base_name(), "content": when(col("length") == 0, lit(b""))}
    return to_batch_files(Listing.of(listing.files).skipped().withColumns(columns))


def to_batch_files(files: DataFrame) -> DataFrame:
    """Convert :func:`~pixelmill.sources.files.read_files` rows with a ``file_name`` to the batch file schema."""
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "file_name",
        col("modificationTime").alias("modified_at"),
        col("content").alias("payload"),
        "path",
    )


def audit_batch_files(
    files: DataFrame, width: int = IMAGE_INPUT.size, n_classes: int = N_CLASSES
) -> DataFrame:
    """Validate each file, replacing ``payload`` with ``n_bytes``, ``verdict`` and, if valid, its image counts."""
    return _select_audit_rows(_parse_files(files, width, n_classes, with_images=False))


def read_packed_images(files: DataFrame, width: int = IMAGE_INPUT.size) -> DataFrame:
    """Decode each valid ``payload`` into one row per image: ``shard_pos``, binary ``pixels`` and ``label``.

    The file's other columns, except ``path``, are copied to each image row. Invalid files produce no rows.
    """
    return _select_image_rows(_parse_files(files, width, N_CLASSES, with_images=True))


def read_image_batches(files: DataFrame, width: int = IMAGE_INPUT.size) -> DataFrame:
    """Like :func:`read_packed_images`, but return ``pixels`` as an array."""
    return unpack_pixels(read_packed_images(files, width), width)


def parse_and_stage(
    files: DataFrame, width: int = IMAGE_INPUT.size, n_classes: int = N_CLASSES
) -> ParsedFiles:
    """Stage audit results and images together, for jobs that need both or scan the images more than once."""
    parsed_df = workspace.stage(_parse_files(files, width, n_classes, with_images=True))
    return ParsedFiles(_select_audit_rows(parsed_df), _select_image_rows(parsed_df))


def unpack_pixels(packed: DataFrame, width: int = IMAGE_INPUT.size) -> DataFrame:
    """Convert ``pixels`` from binary to an int array. This quadruples its size, so call it after any shuffle."""

    @arrow_udf("array<int>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(batches, _IMAGES_PER_BATCH):
            yield to_lists(to_matrix(chunk, width).astype(np.int32))

    return packed.withColumn("pixels", unpack("pixels"))


def get_rejected_files(audit_df: DataFrame) -> DataFrame:
    """Return a quarantine record for each invalid file in an audit, with its metadata and rejection ``reason``."""
    invalid_df = audit_df.where(col("verdict") != SOUND)
    return invalid_df.drop("n_images", "n_bad_labels").withColumnRenamed(
        "verdict", "reason"
    )


def parse_batch(
    payload: Sequence[int] | None, width: int
) -> tuple[ByteMatrix, np.ndarray]:
    """Parse a payload into its pixel matrix and labels, or raise :class:`InvalidBatchFileError` with its verdict.

    Pixels are read lazily, and at most one label per matrix row is held in memory.
    """
    if not payload:
        raise InvalidBatchFileError(EMPTY)
    try:
        return _extract_pixels_and_labels(
            Pickle(payload, (*_ARRAY_CONSTRUCTORS, _DTYPE_CONSTRUCTOR)), width
        )
    except pickle.UnpicklingError as error:
        raise InvalidBatchFileError("unreadable") from error


def _base_name() -> Column:
    return regexp_extract("path", r"[^/]+/?\z", 0)


def _extract_pixels_and_labels(
    pickled: Pickle, width: int
) -> tuple[ByteMatrix, np.ndarray]:
    fields = (
        pickled.entries(pickled.root, ("data", "labels"))
        if pickled.kind(pickled.root) == DICT
        else {}
    )
    if {key: pickled.kind(value) for key, value in fields.items()} != {
        "data": CALL,
        "labels": LIST,
    }:
        raise InvalidBatchFileError("bad_fields")

    pixels = _parse_byte_matrix(pickled, fields["data"])
    labels = array("i")
    n_labels = 0
    for n_labels, label in enumerate(
        map(pickled.plain, pickled.parts(fields["labels"])), 1
    ):
        if type(label) is not int or not -(2**31) <= label < 2**31:
            raise InvalidBatchFileError("bad_fields")
        if n_labels <= pixels.n_rows and pixels.n_columns == width:
            labels.append(label)
    if pixels.n_columns != width:
        raise InvalidBatchFileError("bad_width")
    if pixels.n_rows != n_labels:
        raise InvalidBatchFileError("bad_count")
    return pixels, np.array(labels, np.int32)


def _parse_files(
    files: DataFrame, width: int, n_classes: int, with_images: bool
) -> DataFrame:
    """Return one audit row per file, followed by one row per image if ``with_images`` is set."""
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_payload(payload: Sequence[int] | str) -> Iterator[dict]:
        if isinstance(payload, str):
            yield dict(zip(_AUDIT_COLUMNS, (0, payload)))
            return
        try:
            pixels, labels = parse_batch(payload, width)
        except InvalidBatchFileError as error:
            yield dict(zip(_AUDIT_COLUMNS, (len(payload), str(error))))
            return
        n_bad_labels = np.count_nonzero((labels < 0) | (labels >= n_classes))
        yield dict(
            zip(_AUDIT_COLUMNS, (len(payload), SOUND, len(labels), n_bad_labels))
        )
        for start in range(0, len(labels) if with_images else 0, _IMAGES_PER_BATCH):
            for shard_pos, image in enumerate(
                pixels[start : start + _IMAGES_PER_BATCH], start
            ):
                yield dict(
                    zip(
                        _IMAGE_COLUMNS,
                        (shard_pos, image.tobytes(), labels.item(shard_pos)),
                    )
                )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_rows = (
                (i, row)
                for i, payload in enumerate(_iter_payloads(batch))
                for row in parse_payload(payload)
            )
            while chunk := list(islice(indexed_rows, _IMAGES_PER_BATCH)):
                file_indices, rows = map(list, zip(*chunk))
                metadata = batch.drop_columns("payload").take(file_indices)
                parsed = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    metadata.columns + parsed.columns,
                    metadata.column_names + parsed.column_names,
                )

    return files.mapInArrow(
        parse_partition,
        StructType(files.drop("payload").schema.fields + parsed_schema.fields),
    )


def _iter_payloads(files: pa.RecordBatch) -> Iterator[Sequence[int] | str]:
    """Yield the bytes of each file, or its verdict if it cannot be opened."""
    paths = (
        files["path"].to_pylist()
        if "path" in files.column_names
        else [None] * len(files)
    )
    for payload, path in zip(files["payload"], paths):
        if path and path.endswith("/"):
            yield INACCESSIBLE
            continue
        if payload.is_valid or path is None:
            yield memoryview(payload.as_buffer() or b"").cast("B")
            continue
        try:
            file = open_path(path)
        except FileNotFoundError:
            yield VANISHED
        except PermissionError:
            yield INACCESSIBLE
        else:
            with file:
                yield FileBytes(file)


def _select_audit_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("verdict")).drop(*_IMAGE_COLUMNS)


def _select_image_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("shard_pos")).drop("path", *_AUDIT_COLUMNS)


def _parse_byte_matrix(pickled: Pickle, data: int) -> ByteMatrix:
    """Parse a pickled 2-D uint8 array. Its state tuple ends with shape, dtype, Fortran-order flag and raw bytes."""

    def iter_tuple(node: int | None) -> Iterator[int]:
        return (
            pickled.parts(node)
            if node is not None and pickled.kind(node) == TUPLE
            else iter(())
        )

    def is_uint8(dtype: int) -> bool:
        if pickled.kind(dtype) != CALL:
            return False
        constructor, args = islice(pickled.parts(dtype), 2)
        return (
            pickled.name(constructor) == _DTYPE_CONSTRUCTOR
            and next(map(pickled.plain, iter_tuple(args)), None) == "u1"
        )

    call_parts = pickled.parts(data)
    constructor, _ = islice(call_parts, 2)
    last_state = next(iter(deque(call_parts, 1)), None)
    state = deque(iter_tuple(last_state), 4)
    if pickled.name(constructor) in _ARRAY_CONSTRUCTORS and len(state) == 4:
        shape, dtype, is_fortran, raw_data = state
        match list(map(pickled.plain, islice(iter_tuple(shape), 3))):
            case [int(n_rows), int(n_cols)] if is_uint8(dtype):
                if min(n_rows, n_cols) >= 0 and pickled.kind(raw_data) == TEXT:
                    source, span = pickled.content(raw_data)
                    if span.stop - span.start == n_rows * n_cols:
                        return ByteMatrix(
                            source,
                            span.start,
                            int(n_rows),
                            int(n_cols),
                            bool(pickled.plain(is_fortran)),
                        )
                raise InvalidBatchFileError("unreadable")
    raise InvalidBatchFileError("bad_fields")
