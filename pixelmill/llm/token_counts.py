"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pixelmill.llm import vocabulary
from pixelmill.llm.corpus import sanitize_utf8
from pixelmill.llm.tasks import cache_per_worker, slice_by_size

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each ``text``, using the ``tokenizers`` file at ``tokenizer_path``.

    Special tokens are not added, but any that appear literally in a text count as one token each. Null and
    empty texts have zero tokens, texts are never truncated, and duplicate rows are preserved. An existing
    ``n_tokens`` column is overwritten, and empty input returns no rows.
    """
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, tokenizer_path))


def token_count(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Return the token count used by :func:`count_tokens` as a column expression."""
    tokenizer_json = vocabulary.read_tokenizer(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    get_counter = cache_per_worker(spark, tokenizer_json, TokenCounter)

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(texts), vocabulary.SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [get_counter().count(texts[row_slice]) for row_slice in row_slices]
            )
        )

    return n_tokens(sanitize_utf8("text"))


def count_after_merging(
    symbols: list[str | None], ranks: dict[tuple[str, str], int]
) -> int:
    """Apply BPE merges, lowest rank and then leftmost first, and return the number of remaining symbols.

    Symbols are stored in a linked list and candidate pairs in a heap. Stale heap entries are skipped when
    popped, so a word of n symbols takes O(n log n).
    """
    n, n_merges, get_rank = len(symbols), 0, ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # A single sentinel terminates both ends of the list, as index n and as index -1.
    symbols = [*symbols, None]
    prev_links = list(range(-1, n))
    next_links = list(range(1, n + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n - n_merges


class TokenCounter:
    """Count tokens from a tokenizer's merge ranks, caching each word's token count on the worker."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._known = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._tokenizer = vocabulary.build_tokenizer(tokenizer_json)
        self._plain = vocabulary.PlainWordPreTokenizer(self._tokenizer)
        self._memo = vocabulary.WordCache(self._tokenizer, self._count_word, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        counts, doc_offsets = self._memo(texts)
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts.to_numpy(), dtype=np.int64)]
        )
        return np.diff(cumulative_counts[doc_offsets])

    def _count_word(self, word: str) -> int:
        if pieces := self._plain.pre_tokens(word):
            return sum(map(self._count_piece, pieces))
        segments = self._added.split(word)
        pieces = (
            piece
            for segment in segments
            if segment
            for piece in vocabulary.pre_tokens(self._tokenizer, segment)
        )
        return len(segments) - 1 + sum(map(self._count_piece, pieces))

    def _count_piece(self, piece: str) -> int:
        symbols = [*piece[:-1], piece[-1:] + self._word_end]
        if not self._known.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._known]
        return count_after_merging(symbols, self._ranks)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model.get("type") != "BPE":
        raise ValueError("only byte-pair tokenizers can be counted")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"tokenizers with these options cannot be counted: {', '.join(unsupported)}"
        )
