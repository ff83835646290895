"""Sample documents that resemble a target corpus using importance resampling (Xie et al. 2023).

Word n-grams are hashed into buckets, and each bucket's log ratio measures how much more likely it is in the
target than in the corpus. The log ratios are broadcast as a small lookup array. Adding Gumbel noise makes
top-k selection equivalent to sampling without replacement. The cutoff score is found by distributed selection,
so only the sampled rows are sorted. Texts are scanned twice and never shuffled.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    isnotnull,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.llm.corpus import null_to_empty
from pixelmill.llm.selection import as_key, key_literal, select_key
from pixelmill.operators.joins import sparse_lookup_join
from pixelmill.operators.ordering import Ordering
from pixelmill.operators.splits import head_size

# Log ratios, weights and scores are fixed-point integers (natural log times 1000), so their sums are exact.
SCALE = 1000

# Limits the size of the broadcast log ratios, which take eight bytes per bucket.
MAX_BUCKETS = 1 << 22

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of ``shortest`` to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"runs need 1 <= shortest <= longest, and there may be 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the text's word count and the bucket of each n-gram, including duplicates."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        ngrams = (
            (
                words
                if n == 1
                else map(
                    b" ".join,
                    zip(*(islice(words, offset, None) for offset in range(n))),
                )
            )
            for n in range(self.shortest, self.longest + 1)
        )
        return (
            len(words),
            np.fromiter(map(zlib.crc32, chain.from_iterable(ngrams)), np.uint32)
            % self.buckets,
        )


@dataclass(frozen=True)
class SampleSettings:
    """Sampling options. ``size`` is a count or a ``Fraction`` of the documents with at least ``min_words`` words."""

    size: int | Fraction = Fraction(1, 10)
    min_words: int = 20
    seed: int = 2024


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    settings: SampleSettings = SampleSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``text_hash`` for each input row.

    ``weight`` is the mean log ratio of the features, rounded down, or zero if there are none. ``score`` adds
    noise that depends only on the seed and the id. ``rank`` numbers the sampled rows from 1, by descending score
    and then ascending id, and is null for all other rows.

    Null texts are treated as empty, and texts are never truncated. A null id is hashed as an empty string and
    sorts last in ties. Duplicate rows are counted and ranked separately. An empty target favors rare buckets,
    and an empty corpus returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    log_ratios = spark.sparkContext.broadcast(
        bucket_log_ratios(
            count_buckets(docs, features), count_buckets(target, features)
        )
    )

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _METRIC_COLUMNS)}>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics = np.zeros((len(_METRIC_COLUMNS), len(texts)), np.int64)
        for i, text in enumerate(texts):
            n_words, buckets = features.of(text.as_py())
            metrics[:, i] = (
                n_words,
                len(buckets),
                log_ratios.value.take(buckets).sum() // max(len(buckets), 1),
            )
        return pa.StructArray.from_arrays(list(metrics), _METRIC_COLUMNS)

    doc_metrics = docs.select(
        *_identity_columns(), compute_metrics(_text_bytes()).alias("found")
    ).select("doc_id", "text_hash", "found.*")
    scored = workspace.stage(
        doc_metrics.withColumns(
            {
                "score": col("weight") + _gumbel_noise(settings.seed),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    sort_keys = [
        -col("score"),
        isnull("doc_id"),
        zeroifnull("doc_id"),
        col("text_hash"),
        col("serial"),
    ]
    sort_keys = [key.cast("bigint") for key in sort_keys]
    is_selected = _is_selected(scored, sort_keys, settings)
    selected = (
        Ordering(workspace.stage(scored.filter(is_selected)), sort_keys)
        .numbered()
        .withColumn("rank", col("pos") + 1)
    )
    all_docs = selected.unionByName(
        scored.filter(~is_selected), allowMissingColumns=True
    )
    return all_docs.select(
        "doc_id", "n_features", "weight", "score", "rank", "text_hash"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    settings: SampleSettings = SampleSettings(),
) -> DataFrame:
    """Return the rows sampled by :func:`rank_documents`, with all input columns and their ``rank``.

    Rows with the same id and text are kept or dropped together and share their best rank. An existing ``rank``
    column is overwritten.
    """
    key_columns = ["doc_id", "text_hash"]
    sampled = rank_documents(docs, target, features, settings).filter(isnotnull("rank"))
    ranks = workspace.stage(
        sampled.groupBy(concat_ws(":", *key_columns).alias("key")).agg(
            F.min("rank").alias("rank")
        )
    )
    keyed_docs = docs.select(
        concat_ws(":", *_identity_columns()).alias("key"), struct("*").alias("row")
    )
    matched = sparse_lookup_join(keyed_docs, ranks, ["key"]).filter(isnotnull("rank"))
    return matched.select(
        col("row").withField("rank", col("rank")).alias("row")
    ).select("row.*")


def count_buckets(texts: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count the features of the ``text`` column per bucket. Each task emits one partial count per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch[0]:
                np.add.at(counts, features.of(text.as_py())[1], 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = texts.select(_text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled log ratio of target probability to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _is_selected(
    scored: DataFrame, sort_keys: list[Column], settings: SampleSettings
) -> Column:
    is_eligible = col("n_words") >= settings.min_words
    keys = (
        scored.filter(is_eligible)
        .select(as_key(sort_keys).alias("key"))
        .select("key.*")
    )
    sample_size = head_size(keys.count(), settings.size)
    if sample_size == 0:
        return lit(False)
    return is_eligible & (
        as_key(sort_keys) <= key_literal(select_key(keys, sample_size - 1).key)
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise, times ``SCALE``, from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(
        concat(lit(f"{seed}:"), null_to_empty(col("doc_id").cast("string"))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    ]


def _text_bytes() -> Column:
    return null_to_empty("text").cast("binary")
