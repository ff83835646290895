"""Detect benchmark items in documents using word-level fuzzy matching.

Tasks write the items as compact blocks to the shared directory (see :mod:`pixelmill.llm.item_matcher`).
Documents are then read and split into words once, regardless of benchmark size, and each batch is matched
against the blocks in sequence. Documents are never shuffled, and items are never collected to the driver.

Documents and items whose text is null or has no words never match. Neither is truncated for comparison.
Each row is matched on its own text regardless of its ID; items that share an ID count as one. An empty
benchmark produces no matches, and an empty documents table produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrow_udf,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.llm import tasks
from pixelmill.llm.corpus import sanitize_utf8
from pixelmill.llm.item_matcher import Matcher, word_hashes
from pixelmill.sources.files import resolve_uri, open_file
from pixelmill.sources.tables import make_folder

BLOCK_BYTES = 16 << 20

# Each worker caches up to this many blocks and reloads the rest for every batch of documents.
_MAX_CACHED_BLOCKS = 4

_LEAKS_SCHEMA = "array<struct<distance: int, item_id: bigint, item_words: int>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching of benchmark items.

    ``error_rate`` is the fraction of an item's words that may be inserted, deleted or substituted, rounded down
    to whole words. All items are searched for regardless of length. To avoid false positives from short items,
    set ``min_words`` to exclude items with fewer words from the results.
    """

    error_rate: float = 0.25
    min_words: int = 1

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be at least 0 and under 1, and min_words positive"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, word edit ``distance``, ``item_id`` and ``item_words`` for each input row and matched item."""
    return docs.select(
        "doc_id", inline(_match_benchmark_items(benchmark, tolerance, block_bytes))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the closest match, if any, for each input row.

    The match is reported as ``item_id``, ``distance`` and ``item_words``, with ties broken by lowest item ID.
    Other input columns are ignored.
    """
    matches_df = docs.select(
        "doc_id", _match_benchmark_items(benchmark, tolerance).alias("leaks")
    )
    n_items = array_size("leaks").cast("bigint")
    closest_match = array_min("leaks")
    match_columns = (
        closest_match[name].alias(name)
        for name in ("item_id", "distance", "item_words")
    )
    return matches_df.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *match_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return docs.filter(array_size(_match_benchmark_items(benchmark, tolerance)) == 0)


def _match_benchmark_items(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Return an array column of the benchmark items found in each row's ``text``."""
    block_uris = _write_blocks(benchmark, tolerance.error_rate, block_bytes)
    get_cached_matchers = tasks.cache_per_worker(
        benchmark.sparkSession,
        block_uris[:_MAX_CACHED_BLOCKS],
        lambda uris: list(map(_load_matcher, uris)),
    )
    matches_type = tasks.arrow_schema(f"leaks {_LEAKS_SCHEMA}").field(0).type

    @arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        hashed_docs = [word_hashes(text.as_py()) for text in texts]
        matches_per_doc = [{} for _ in hashed_docs]
        for matcher in chain(
            get_cached_matchers(), map(_load_matcher, block_uris[_MAX_CACHED_BLOCKS:])
        ):
            for hashes, matches in zip(hashed_docs, matches_per_doc):
                for item_id, distance, item_words in matcher.matches(hashes):
                    if item_words >= tolerance.min_words:
                        candidate = distance, item_id, item_words
                        matches[item_id] = min(
                            candidate, matches.get(item_id, candidate)
                        )
        return pa.array(
            [list(matches.values()) for matches in matches_per_doc], matches_type
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return search.asNondeterministic()(sanitize_utf8("text"))


def _write_blocks(
    benchmark: DataFrame, error_rate: float, block_bytes: int
) -> list[str]:
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8("text").alias("text")
    ).distinct()
    n_blocks = (
        1
        + items_df.agg(zeroifnull(F.sum(16 + octet_length("text")))).first()[0]
        // block_bytes
    )
    staging_dir = resolve_uri(
        spark, make_folder(spark, workspace.new_staging_path(spark))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if items := [
            tuple(item.values()) for batch in batches for item in batch.to_pylist()
        ]:
            filename = tasks.write_atomically(
                staging_dir, "items", ".npz", [Matcher.of(items, error_rate).to_bytes()]
            )
            yield pa.record_batch({"uri": [f"{staging_dir}/{filename}"]})

    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks)).cast("int")
    return [
        row.uri
        for row in items_df.repartitionById(n_blocks, block_id)
        .mapInArrow(write_partition, "uri string")
        .collect()
    ]


def _load_matcher(uri: str) -> Matcher:
    with open_file(uri) as file:
        return Matcher.from_bytes(file.read())
