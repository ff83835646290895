"""List and read raw input files recursively, including those that Spark's readers skip.

Spark skips empty files, and files and folders whose name starts with a dot or an underscore, so a failed upload
would go unnoticed. Executors therefore list the folders themselves, breadth first, and directly read any listed
file that is missing from Spark's scan. The listing is a DataFrame; the driver never processes its files one by one.

Unreadable folders and symlinks to an ancestor folder are not traversed. Each is listed as an empty file whose
name ends in a slash, so that it appears in audits.
"""

import io
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    regexp_replace,
    sequence,
    struct,
    timestamp_millis,
    url_decode,
    when,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.sources.tables import create_small_dataframe
from pixelmill.workspace import as_pattern, get_hadoop_path

_ENTRY_SCHEMA = "uri string, path string, name string, is_folder boolean, length bigint, modified_ms bigint"
_ENTRIES_PER_BATCH = 10_000

# Larger files are not loaded into a row. Consumers read their bytes from the file, one window at a time.
MAX_CONTENT_BYTES = 64 << 20
_WINDOW_BYTES, _WINDOWS = 1 << 18, 16

# Target number of bytes and files per task when executors read files directly.
_TASK_BYTES, _TASK_FILES = 32 << 20, 1000

# Extensions of compressed files, which can only be read sequentially from the start.
_COMPRESSED_PATTERN = r"\.(gz|bz2|lz4|zst)\z"

# The subset that Spark cannot split either, so reading them directly loses no parallelism.
UNSPLITTABLE_PATTERN = r"\.(gz|zst)\z"

# Hadoop lists a file with a colon in its name, but fails to open it.
_UNSCANNABLE_PATTERN = ":"

# Arrow raises the same exception for corrupt content and storage failures. These messages indicate corruption.
_DECOMPRESSION_ERROR_PATTERN = re.compile(
    "(inflate|decompress) failed|Truncated compressed stream"
)


class CorruptFileError(ValueError):
    """A file cannot be decompressed. Unlike a storage failure, this is not retryable."""


class _Entry(NamedTuple):
    uri: str
    path: str
    name: str
    is_folder: bool
    length: int
    modified_ms: int


@dataclass(frozen=True)
class Listing:
    """Input paths as glob ``patterns`` for a Spark reader, and a ``files`` DataFrame with one row per file.

    Each file has a ``path`` in Spark's format, a ``uri``, a ``name`` relative to the listed folder, a ``length``
    and a ``modificationTime``. ``is_scanned`` is true if :meth:`scan` reads the file. Files whose name matches
    the ``unscanned`` regex are always excluded from the scan.
    """

    patterns: list[str]
    files: DataFrame
    unscanned: str = _UNSCANNABLE_PATTERN

    @classmethod
    def of(cls, files: DataFrame) -> "Listing":
        """Build a listing from rows of another. Executors read just those files, and no folder is scanned."""
        return cls([], files.withColumn("is_scanned", lit(False)))

    def scan(self, reader: DataFrameReader) -> DataFrame:
        scan_df = reader.option("recursiveFileLookup", True).load(self.patterns)
        return scan_df.filter(~col("_metadata.file_name").rlike(self.unscanned))

    def skipped(self, size_threshold: float = math.inf) -> DataFrame:
        """Return files that :meth:`scan` skips or that exceed ``size_threshold``, repartitioned by count and size."""
        return _repartition_files(
            self.files.filter(~col("is_scanned") | (col("length") > size_threshold))
        )

    def skipped_pieces(self) -> DataFrame:
        """Like :meth:`skipped`, but divide each file into splits for :func:`open_lines`. Empty files have none."""
        length = col("length")
        split_size = when(col("name").rlike(_COMPRESSED_PATTERN), length).otherwise(
            _TASK_BYTES
        )
        skipped_df = self.files.filter(~col("is_scanned") & (length > 0))
        splits_df = skipped_df.withColumn(
            "start", explode(sequence(lit(0), length - 1, split_size))
        )
        split_length = least(split_size, length - col("start")).alias("length")
        return _repartition_files(
            splits_df.select(
                "uri", "start", split_length, (length <= split_size).alias("is_whole")
            )
        )


class FileBytes:
    """A byte-sequence view of an open file, with an LRU cache of recently read windows."""

    def __init__(self, file: pa.NativeFile):
        size = file.size()
        self._file, self._size = file, size
        self._window_at = lru_cache(_WINDOWS)(
            lambda start: file.read_at(min(_WINDOW_BYTES, size - start), start)
        )
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int | slice) -> int | bytes:
        if isinstance(index, slice):
            start, stop, _ = index.indices(self._size)
            if self._start <= start and stop <= self._start + len(self._window):
                return self._window[start - self._start : stop - self._start]
            return self._file.read_at(stop - start, start)
        if not 0 <= index - self._start < len(self._window) and index < self._size:
            self._start = index - index % _WINDOW_BYTES
            self._window = self._window_at(self._start)
        return self._window[index - self._start]


def list_files(
    spark: SparkSession, paths: str | Sequence[str], for_tasks: str | None = None
) -> Listing:
    """List files recursively, without duplicates. Raises ``FileNotFoundError`` if a path does not exist.

    Files whose names match ``for_tasks`` are excluded from the scan if executors can open them directly. If any
    folder was not traversed, all files are excluded, because Spark's own listing would fail or loop on that folder.
    """
    locations = list(dict.fromkeys([paths] if isinstance(paths, str) else paths))
    with workspace.staging(spark) as stage_result:
        files_df = walk(spark, locations)
        if not files_df.filter(col("path").endswith("/")).isEmpty():
            return Listing.of(stage_result(files_df))
        listing = Listing(list(map(as_pattern, locations)), files_df)
        if for_tasks and all(
            is_accessible_from_tasks(spark, location) for location in locations
        ):
            listing = replace(listing, unscanned=f"{_UNSCANNABLE_PATTERN}|{for_tasks}")
        scanned_df = listing.scan(spark.read.format("binaryFile")).select(
            "path", lit(True).alias("is_scanned")
        )
        flagged_df = files_df.join(scanned_df.distinct(), "path", "left").fillna(
            {"is_scanned": False}
        )
        return replace(listing, files=stage_result(flagged_df))


def list_files_on_executors(spark: SparkSession, location: str) -> Listing:
    """Like :func:`list_files`, but without a scan, so that Spark does not hold the file names in driver memory."""
    with workspace.staging(spark) as stage_result:
        return Listing.of(stage_result(walk(spark, [location])))


def is_accessible_from_tasks(spark: SparkSession, location: str) -> bool:
    """Return whether Python tasks can access a location."""
    return _is_accessible(resolve_uri(spark, location))


def walk(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """List files on executors, staging each tree level. Returns :class:`Listing` rows without ``is_scanned``."""
    levels = [
        create_small_dataframe(
            spark,
            [
                entry
                for location in locations
                for entry in _iter_root_entries(spark, location)
            ],
            _ENTRY_SCHEMA,
        )
    ]
    while n_folders := (folders_df := levels[-1].filter("is_folder")).count():
        n_tasks = min(n_folders, spark.sparkContext.defaultParallelism)
        levels.append(
            workspace.stage(
                folders_df.repartition(n_tasks).mapInArrow(_list_folders, _ENTRY_SCHEMA)
            )
        )

    files_df = reduce(DataFrame.union, levels).filter(~col("is_folder"))
    deduplicated_df = (
        files_df.groupBy("path")
        .agg(max_by(struct("*"), F.length("name")).alias("file"))
        .select("file.*")
    )
    return deduplicated_df.select(
        "path",
        "uri",
        "name",
        "length",
        timestamp_millis("modified_ms").alias("modificationTime"),
    )


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the ``path``, ``modificationTime`` and ``content`` of every file, regardless of name, size or depth.

    ``content`` is null for files larger than :data:`MAX_CONTENT_BYTES`; use :func:`open_path` to read those.
    """

    @arrow_udf("binary")
    def fetch_content(uris: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_read_content, uris.to_pylist(), lengths.to_pylist())), pa.binary()
        )

    listing = list_files(spark, paths)
    columns = ["path", "modificationTime", "content"]
    within_limit = col("length") <= MAX_CONTENT_BYTES
    scanned_df = listing.scan(spark.read.format("binaryFile")).filter(within_limit)
    fetched_df = listing.skipped(MAX_CONTENT_BYTES).withColumn(
        "content", fetch_content("uri", when(within_limit, col("length")))
    )
    return scanned_df.select(columns).union(fetched_df.select(columns))


def uri_to_path(uri: Column | str) -> Column:
    """Convert a listing's ``uri``, or a scan's ``_metadata.file_path``, to the file's ``path``."""
    return regexp_replace(
        url_decode(F.replace(uri, lit("+"), lit("%2B"))), r"\A([^/]*:)///", "$1/"
    )


def resolve_path(spark: SparkSession, location: str) -> str | None:
    """Return the ``path`` that :func:`read_files` reports for a file, or None if there is no such file."""
    file_system, path = get_hadoop_path(spark, location)
    return (
        file_system.getFileStatus(path).getPath().toString()
        if file_system.isFile(path)
        else None
    )


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a file or folder, for use on any executor."""
    file_system, path = get_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified URI."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def open_path(path: str) -> pa.NativeFile:
    """Open a file by its ``path`` in a listing."""
    return open_file(quote(path, safe="/:@"))


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_stream(path)


def open_lines(uri: str, start: int, length: int, is_whole: bool) -> io.TextIOWrapper:
    """Open a UTF-8 text stream over the complete lines that start within a file split."""
    if is_whole:
        content = open_stream(uri)
    else:
        with io.BufferedReader(open_file(uri)) as file:
            if start:
                file.seek(start - 1)
                file.readline(length + 1)
            chunk = file.read(start + length - file.tell())
            content = io.BytesIO(
                chunk + file.readline()
                if chunk and not chunk.endswith(b"\n")
                else chunk
            )
    return io.TextIOWrapper(
        content, "utf-8" if start else "utf-8-sig", "replace", newline="\n"
    )


def read_lines(
    uri: str, start: int, length: int, is_whole: bool
) -> Iterator[list[str]]:
    """Yield the lines from :func:`open_lines` in batches of a few megabytes, without trailing line feeds.

    Raises :class:`CorruptFileError`, possibly only after the last line, if the file cannot be decompressed.
    """
    try:
        with open_lines(uri, start, length, is_whole) as stream:
            while lines := stream.readlines(1 << 22):
                yield [line.removesuffix("\n") for line in lines]
    except OSError as error:
        if _DECOMPRESSION_ERROR_PATTERN.search(str(error)):
            raise CorruptFileError(str(error)) from error
        raise


def _repartition_files(files: DataFrame) -> DataFrame:
    n_files, n_bytes = files.agg(count("*"), zeroifnull(F.sum("length"))).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, 1 + n_files // _TASK_FILES, 1 + n_bytes // _TASK_BYTES)
    return files.repartition(min(n_files, n_tasks)) if n_files else files.limit(0)


def _iter_root_entries(spark: SparkSession, location: str) -> Iterator[_Entry]:
    """Yield the location's own entry, or all of its files if it is a folder only the Hadoop client can access."""
    file_system, path = get_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(f"no file or folder at {location}")

    def to_entry(status, base_path: str) -> _Entry:
        entry_path = status.getPath()
        name = entry_path.toString().removeprefix(base_path).lstrip("/")
        metadata = status.isDirectory(), status.getLen(), status.getModificationTime()
        return _Entry(
            entry_path.toUri().toASCIIString(), entry_path.toString(), name, *metadata
        )

    status = file_system.getFileStatus(path)
    root = to_entry(
        status,
        (
            status.getPath() if status.isDirectory() else status.getPath().getParent()
        ).toString(),
    )
    if not root.is_folder or _is_accessible(root.uri):
        yield root
        return
    file_statuses = file_system.listFiles(path, True)
    while file_statuses.hasNext():
        yield to_entry(file_statuses.next(), root.path)


def _is_accessible(uri: str) -> bool:
    """Return whether Python has the storage client and credentials to access a file or folder."""
    try:
        file_system, path = resolve_file_system(uri)
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        children = (
            child._asdict()
            for folder in batch.to_pylist()
            for child in _iter_children(_Entry(**folder))
        )
        while entries := list(islice(children, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _iter_children(folder: _Entry) -> Iterator[_Entry]:
    """Yield a folder's entries, excluding the ``.crc`` sidecar files that Hadoop writes on mounted file systems."""
    children = _list_folder_entries(*resolve_file_system(folder.uri))
    if children is None:
        yield folder._replace(
            path=f"{folder.path}/", name=f"{folder.name}/", is_folder=False, length=0
        )
        return
    for name, info in children.items():
        if not (
            name.startswith(".") and name.endswith(".crc") and name[1:-4] in children
        ):
            yield _Entry(
                f"{folder.uri.rstrip('/')}/{quote(name)}",
                f"{folder.path.rstrip('/')}/{name}",
                f"{folder.name}/{name}".lstrip("/"),
                info.type == fs.FileType.Directory,
                info.size or 0,
                (info.mtime_ns or 0) // 1_000_000,
            )


def _list_folder_entries(
    file_system: fs.FileSystem, path: str
) -> dict[str, fs.FileInfo] | None:
    """Return entries by name, or None for a symlink cycle or unreadable folder. A deleted folder counts as empty."""
    if isinstance(file_system, fs.LocalFileSystem) and Path(path).resolve() in map(
        Path.resolve, Path(path).parents
    ):
        return None
    try:
        return {
            info.base_name: info
            for info in file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        }
    except PermissionError:
        return None


def _read_content(uri: str, length: int | None) -> bytes | None:
    if not length:
        return None if length is None else b""
    with open_file(uri) as file:
        return file.read()
