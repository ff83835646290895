"""Read and write token ids as grammar-compressed shard files, in document order.

An output folder contains the files under ``shards/`` and a ``manifest`` table with one row per file. Only
files listed in the manifest are valid; failed tasks may leave orphan files. Each file contains a compressed
id sequence (see :mod:`pixelmill.llm.grammar`), one index entry per document, and the entry count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.functions.draws import DEFAULT_SEED, random_key
from pixelmill.llm import grammar, tasks, vocabulary
from pixelmill.llm.corpus import sanitize_utf8
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import get_shuffle_partitions, with_running_totals
from pixelmill.sources.files import resolve_uri, open_file
from pixelmill.sources.tables import make_folder, read_table, write_table

_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_WRITTEN_SHARD_SCHEMA = (
    "part int, number int, file string, min_doc_id bigint, max_doc_id bigint, "
    "n_docs bigint, n_tokens bigint, n_bytes bigint"
)

Encoded = tuple[np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the ids by ascending ``doc_id`` and return the manifest.

    A shard is closed once it reaches ``shard_tokens``; documents are never split. A null or empty text is
    encoded as just ``eos_id``. Null ids sort first. Rows that share an id are all written, ordered by text
    hash. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    shards_uri = resolve_uri(spark, make_folder(spark, f"{folder}/shards"))
    get_encoder = tasks.cache_per_worker(
        spark, vocabulary.read_tokenizer(tokenizer_path), Encoder
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            get_encoder().encode(batch[row_slice], eos_id)
            for batch in batches
            for row_slice in tasks.slice_by_size(
                pc.binary_length(batch["text"]), vocabulary.SLICE_BYTES
            )
        )
        for shard_index, (entries, token_ids) in enumerate(
            _split_into_shards(encoded, shard_tokens)
        ):
            yield _write_shard(
                shards_uri, partition_id, shard_index, entries, token_ids
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    # Rows with the same id and text are interchangeable, so salt them with the source partition id to limit skew.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    ordered = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
    with workspace.staging(spark):
        shard_metadata = workspace.stage(
            ordered.mapInArrow(write_partition, _WRITTEN_SHARD_SCHEMA)
        )
        with_offsets = with_running_totals(
            shard_metadata, [], ["number"], col("part"), start=(F.sum, col("n_tokens"))
        )
        manifest = with_offsets.select(
            zeroifnull("start").alias("start"), *shard_metadata.columns[2:]
        )
        return write_table(manifest, f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` is an array, or a binary of little-endian 32-bit integers if ``packed`` is set. Given an inclusive
    ``doc_id_range``, only overlapping shards are opened and only matching documents are decoded.
    """
    shards_uri = resolve_uri(spark, f"{folder}/shards")
    manifest = read_table(spark, f"{folder}/manifest")
    if doc_id_range:
        manifest = manifest.filter(
            (col("max_doc_id") >= doc_id_range[0])
            & (col("min_doc_id") <= doc_id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{shards_uri}/{shard['file']}") as file:
                yield _read_shard(file, shard["start"], doc_id_range, packed)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return (
        manifest.select("file", "start")
        .repartition(get_shuffle_partitions(spark), "file")
        .mapInArrow(read_partition, schema)
    )


def read_in_training_order(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Read a stored mixture in training order: by epoch, with a seeded shuffle within each epoch.

    A document stored several times has one copy per ``epoch``, starting at 0. Copies are contiguous in the
    shards, so each copy's epoch is derived from its offset relative to the first copy.
    """
    docs = read_token_shards(spark, folder).withColumn(
        "identity", xxhash64("doc_id", "ids")
    )
    copy_stats = docs.groupBy("identity").agg(
        F.min("start").alias("first_start"), count("*").alias("copies")
    )
    first_offsets = workspace.stage(copy_stats.filter(col("copies") > 1).drop("copies"))
    epoch = zeroifnull(expr("(start - first_start) div n_tokens")).cast("int")
    with_epochs = lookup_join(docs, first_offsets, ["identity"], "left").withColumn(
        "epoch", epoch
    )
    return with_epochs.orderBy(
        "epoch", random_key(seed, "mixture", "epoch", "identity")
    ).drop("identity", "first_start")


def write_and_read_back(
    docs: DataFrame, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write shards, then read them back to return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_shards(docs, folder, tokenizer_path)
    stored_docs = read_token_shards(docs.sparkSession, folder, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


class Encoder:
    """Tokenize documents, caching each word's token ids on the worker."""

    def __init__(self, tokenizer_json: str):
        tokenizer = vocabulary.build_tokenizer(tokenizer_json)
        tokenize = tokenizer.model.tokenize
        pre_tokenizer = vocabulary.PlainWordPreTokenizer(tokenizer)

        # A bound method would create a cache-encoder reference cycle, keeping both in a reused worker after the job.
        def encode_word(word: str) -> list[int]:
            if pieces := pre_tokenizer.pre_tokens(word):
                return [token.id for piece in pieces for token in tokenize(piece)]
            return tokenizer.encode(word, add_special_tokens=False).ids

        self._memo = vocabulary.WordCache(tokenizer, encode_word, pa.list_(pa.uint32()))

    def encode(self, docs: pa.RecordBatch, eos_id: int) -> Encoded:
        """Return one index entry per document and the concatenated token ids."""
        word_tokens, doc_offsets = self._memo(docs["text"])
        doc_offsets = word_tokens.offsets.to_numpy()[doc_offsets]
        entries = np.empty(len(docs), _ENTRY_DTYPE)
        entries["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
        entries["no_id"] = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["n_tokens"] = np.diff(doc_offsets) + 1
        return entries, np.insert(
            word_tokens.values.to_numpy(), doc_offsets[1:], eos_id
        )


def _split_into_shards(
    encoded: Iterator[Encoded], shard_tokens: int
) -> Iterator[Encoded]:
    entries = np.empty(0, _ENTRY_DTYPE)
    token_ids = np.empty(0, np.uint32)
    for batch_entries, batch_token_ids in encoded:
        entries = np.concatenate([entries, batch_entries])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= shard_tokens:
            end_offsets = np.cumsum(entries["n_tokens"])
            last = np.searchsorted(end_offsets, shard_tokens)
            yield entries[: last + 1], token_ids[: end_offsets[last]]
            entries = entries[last + 1 :]
            token_ids = token_ids[end_offsets[last] :]
    if len(entries):
        yield entries, token_ids


def _write_shard(
    folder: str,
    partition_id: int,
    shard_index: int,
    entries: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    # Release the memory used to split the texts first, since compression needs just as much.
    pa.default_memory_pool().release_unused()
    content = [
        grammar.compress(token_ids),
        entries.tobytes(),
        len(entries).to_bytes(8, "little"),
    ]
    doc_ids = _doc_ids(entries)
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "number": pa.array([shard_index], pa.int32()),
            "file": [
                tasks.write_atomically(
                    folder,
                    f"tokens-{partition_id:06d}-{shard_index:05d}",
                    ".repair",
                    content,
                )
            ],
            "min_doc_id": pa.array([pc.min(doc_ids).as_py()], pa.int64()),
            "max_doc_id": pa.array([pc.max(doc_ids).as_py()], pa.int64()),
            "n_docs": [len(entries)],
            "n_tokens": [len(token_ids)],
            "n_bytes": [sum(map(len, content))],
        }
    )


def _read_shard(
    file: pa.NativeFile, start: int, doc_id_range: tuple[int, int] | None, packed: bool
) -> pa.RecordBatch:
    shard = grammar.Shard(file)
    footer_offset = file.size() - 8
    index_size = (
        int.from_bytes(file.read_at(8, footer_offset), "little") * _ENTRY_DTYPE.itemsize
    )
    entries = np.frombuffer(
        file.read_at(index_size, footer_offset - index_size), _ENTRY_DTYPE
    )
    doc_offsets = np.concatenate([[0], np.cumsum(entries["n_tokens"], dtype=np.int64)])
    if doc_id_range:
        first = np.count_nonzero(
            entries["no_id"] | (entries["doc_id"] < doc_id_range[0])
        )
        stop = np.count_nonzero(
            entries["no_id"] | (entries["doc_id"] <= doc_id_range[1])
        )
        entries = entries[first:stop]
        doc_offsets = doc_offsets[first : max(first, stop) + 1]

    token_ids = shard.read(int(doc_offsets[0]), int(doc_offsets[-1]))
    offsets = (doc_offsets - doc_offsets[0]).astype(np.int32)
    if packed:
        buffers = [
            None,
            pa.py_buffer(offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        column = pa.Array.from_buffers(pa.binary(), len(entries), buffers)
    else:
        column = pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": _doc_ids(entries),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": column,
        }
    )


def _doc_ids(entries: np.ndarray) -> pa.Array:
    return pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
