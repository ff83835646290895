"""Detect near-duplicate documents using SimHash fingerprints of their word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)

from pixelmill import workspace
from pixelmill.llm.components import connected_components
from pixelmill.llm.corpus import null_to_empty, row_key
from pixelmill.llm.hamming_trie import MAX_LEAVES, link_fingerprints
from pixelmill.operators.joins import lookup_join, sparse_lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: each bit is set if it is set in the XXH64 of more than half of the shingles.

    Only A-Z are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's lowest id),
    ``component_size``, ``is_representative`` and ``row_key``. Texts without words are grouped like any
    others. Null ids sort last. Rows that share an id are fingerprinted independently, and texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    with workspace.staging(docs.sparkSession) as stage_result:
        fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
        fingerprints = workspace.stage(
            docs.select("doc_id", row_key().alias("row_key"), fingerprint_col)
        )
        edges = link_fingerprints(
            fingerprints.select("fingerprint").distinct(), max_distance, max_leaves
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
        with_roots = lookup_join(fingerprints, roots, ["fingerprint"], "left")
        members = workspace.stage(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )

        component_stats = members.groupBy("root").agg(
            F.min("doc_id").alias("first_id"),
            min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key")).alias(
                "first_key"
            ),
            count("*").alias("size"),
        )
        duplicate_groups = workspace.stage(component_stats.filter(col("size") > 1))
        return stage_result(
            lookup_join(members, duplicate_groups, ["root"], "left").select(
                "doc_id",
                "fingerprint",
                coalesce("first_id", "doc_id").alias("component_id"),
                coalesce("size", lit(1)).alias("component_size"),
                coalesce(col("first_key") == col("row_key"), lit(True)).alias(
                    "is_representative"
                ),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken by the sort order of their JSON representations.
    Only the texts of those tied rows are shuffled.
    """
    duplicates = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("component_size") > 1
    )
    key_counts = duplicates.groupBy("row_key", "is_representative").count()
    duplicate_keys = workspace.stage(
        key_counts.filter(~col("is_representative") | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    unique_docs = (
        sparse_lookup_join(keyed_docs, duplicate_keys, ["row_key"])
        .filter(isnull("is_representative"))
        .select("row.*")
    )

    tied_keys = duplicate_keys.filter("is_representative")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = sparse_lookup_join(keyed_docs, tied_keys, ["row_key"]).filter(
        "is_representative"
    )
    return unique_docs.union(
        tied_docs.groupBy("row_key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
