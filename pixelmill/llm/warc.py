"""Write WARC archives and read them by index lookup, without scanning.

An output folder contains the files under ``archives/`` and an ``index`` table with the location, URL and
digest of every record. To read, select rows from the index: their byte ranges are sorted, and nearby
ranges are coalesced into a single request. Files not referenced by the index are ignored.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, nullif, sha2, struct, when

from pixelmill import workspace
from pixelmill.llm import tasks, warc_records
from pixelmill.llm.corpus import null_to_empty
from pixelmill.llm.warc_records import RESPONSE, REVISIT, Record
from pixelmill.operators.joins import lookup_join, sparse_lookup_join
from pixelmill.operators.ordering import get_shuffle_partitions
from pixelmill.sources.files import resolve_uri, open_file
from pixelmill.sources.tables import make_folder, read_table, write_table

# Skipping fewer bytes than this costs more than reading them.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 16 << 20

_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, digest string, payload_bytes bigint, "
    "file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each row's ``html`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record
    and the rest get revisit records. Rows tied for that id are all responses, and a null id counts as the
    lowest only if there is no other. Null html is written as an empty payload. The index stores each URL
    unchanged; the record stores it percent-encoded, or ``about:blank`` if missing. Other columns are ignored,
    and empty input produces an empty index.

    Duplicates are detected by digest only. Payloads of any size are written in full by the task that scans them.
    """
    spark = pages.sparkSession
    archives_uri = resolve_uri(spark, make_folder(spark, f"{folder}/archives"))
    schema = tasks.arrow_schema(_INDEX_SCHEMA)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_number, first_row in enumerate(rows):
            entries: list[dict] = []
            members = _members(chain([first_row], rows), entries, date, file_bytes)
            stem = f"pages-{TaskContext.get().partitionId():06d}-{file_number:04d}"
            file = tasks.write_atomically(archives_uri, stem, ".warc.gz", members)
            yield pa.RecordBatch.from_pylist(
                [entry | {"file": file} for entry in entries], schema
            )

    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    with workspace.staging(spark):
        duplicate_digests = workspace.stage(duplicate_digests)
        records = sparse_lookup_join(payloads, duplicate_digests, ["digest"])
        records = records.withColumn("refers_to", nullif("first_id", "page_id")).drop(
            "first_id"
        )
        written = workspace.stage(records.mapInArrow(write_partition, _INDEX_SCHEMA))

        responses = lookup_join(
            written.filter(col("record_type") == RESPONSE),
            duplicate_digests,
            ["digest"],
        )
        originals = responses.groupBy("digest").agg(
            F.min(struct(*RecordLocation._fields)).alias("original")
        )
        index = lookup_join(written, workspace.stage(originals), ["digest"], "left")
        original = when(col("record_type") == REVISIT, col("original")).alias(
            "original"
        )
        return write_table(index.select(*written.columns, original), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. For a revisit, ``original`` locates the response holding its payload."""
    return read_table(spark, f"{folder}/index")


def read_warc(
    index_rows: DataFrame, folder: str, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for ``index_rows``: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``.

    A revisit is returned with its response's payload, even if that response is not selected. A record that is
    corrupt or does not match its index entry fails the job.
    """
    spark = index_rows.sparkSession
    archives_uri = resolve_uri(spark, f"{folder}/archives")
    schema = tasks.arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tasks.slice_by_size(batch["payload_bytes"], MAX_READ_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(
                        _resolve_records(archives_uri, batch[rows].to_pylist(), max_gap)
                    ),
                    schema,
                )

    offset_bucket = floor(col("offset") / MAX_READ_BYTES)
    return (
        index_rows.select(
            "url", "digest", "payload_bytes", *RecordLocation._fields, "original"
        )
        .repartition(get_shuffle_partitions(spark), "file", offset_bucket)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def coalesce_ranges(
    locations: Iterable[RecordLocation], max_gap: int, max_bytes: int = MAX_READ_BYTES
) -> list[list[RecordLocation]]:
    """Sort record locations and group those that can share a single range request."""
    groups: list[list[RecordLocation]] = []
    for location in sorted(locations):
        first, last = (groups[-1][0], groups[-1][-1]) if groups else (None, None)
        within_gap = (
            last
            and last.file == location.file
            and location.offset - last.end <= max_gap
        )
        if within_gap and location.end - first.offset <= max_bytes:
            groups[-1].append(location)
        else:
            groups.append([location])
    return groups


def _members(
    rows: Iterator[dict], entries: list[dict], date: str, file_bytes: int
) -> Iterator[bytes]:
    """Yield rows as gzip members until ``file_bytes`` is reached, appending their index entries to ``entries``."""
    offset = 0
    for row in rows:
        payload = row.pop("payload")
        record_type = RESPONSE if row["refers_to"] is None else REVISIT
        record = Record(
            row["page_id"], record_type, row["refers_to"], row["digest"], payload
        )
        member = warc_records.encode(record, row["url"], date)
        entries.append(
            dict(
                row,
                record_type=record_type,
                payload_bytes=len(payload),
                offset=offset,
                length=len(member),
            )
        )
        yield member
        offset += len(member)
        if offset >= file_bytes:
            return


def _resolve_records(
    archives_uri: str, entries: list[dict], max_gap: int
) -> Iterator[dict]:
    locations = [
        RecordLocation(entry["file"], entry["offset"], entry["length"])
        for entry in entries
    ]
    sources = [
        RecordLocation(**entry["original"]) if entry["original"] else loc
        for entry, loc in zip(entries, locations)
    ]
    records = dict(_fetch_records(archives_uri, {*locations, *sources}, max_gap))
    for entry, location, source in zip(entries, locations, sources):
        if not records[location].digest == records[source].digest == entry["digest"]:
            raise ValueError(
                f"the record at {location} is not the one that the index names"
            )
        yield records[location]._asdict() | {
            "url": entry["url"],
            "payload": records[source].payload,
        }


def _fetch_records(
    archives_uri: str, locations: set[RecordLocation], max_gap: int
) -> Iterator[tuple[RecordLocation, Record]]:
    for file_name, groups in groupby(
        coalesce_ranges(locations, max_gap), lambda group: group[0].file
    ):
        with open_file(f"{archives_uri}/{file_name}") as file:
            for group in groups:
                start = group[0].offset
                content = file.read_at(group[-1].end - start, start)
                for location in group:
                    yield location, warc_records.decode(
                        content[location.offset - start : location.end - start]
                    )
