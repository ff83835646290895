"""Fuzzy-match a block of benchmark items against texts, represented as sequences of word hashes.

An item that allows k word edits is split into k + 1 segments. By the pigeonhole principle, every match contains
at least one segment exactly. Only the windows around these hits are verified, with Myers' bit-parallel edit distance.

A segment shared by many items, such as a common question prefix, would trigger verification of all of them. To
avoid this, each item's k + 3 rarest words are also indexed. At least three of them survive any k edits, so a frequent
segment only produces candidates for items with that many of their rare words in the text.
"""

import io
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED = r"぀-ヿ㐀-鿿"
_WORD = re.compile(f"[^\\W{_UNSPACED}]+|[{_UNSPACED}]")

# Longer segments are keyed by a suffix of this many words, which still finds every occurrence.
_KEY_WORDS = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_PIECE = 16

_CROWD = 8
_MIN_INTACT_PIECES = 3


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each word, ignoring case, punctuation and whitespace."""
    words = (
        " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))
        .encode()
        .split()
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True, eq=False)
class Matcher:
    """An index of items stored as flat arrays, using about four times the memory of the raw text.

    Item ``i`` spans ``words[starts[i]:starts[i + 1]]``. Segments (``piece_*``) and rare words (``witness_*``) are
    sorted by key. ``occupied`` is a prefilter indexed by a key's high bits, used to skip lookups that cannot match.
    """

    ids: np.ndarray
    has_id: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    budgets: np.ndarray
    key_lengths: np.ndarray
    occupied: np.ndarray
    piece_keys: np.ndarray
    piece_items: np.ndarray
    piece_stops: np.ndarray
    witness_keys: np.ndarray
    witness_items: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> "Matcher":
        """Index all items with at least one word. Each allows ``error_rate`` edits per word, rounded down in total."""
        hashed_items = [
            (item_id, hashes)
            for item_id, text in items
            if len(hashes := word_hashes(text))
        ]
        words = np.concatenate(
            [np.empty(0, np.uint64), *(hashes for _, hashes in hashed_items)]
        )
        sizes = np.array([len(hashes) for _, hashes in hashed_items], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        max_edits = (error_rate * sizes).astype(np.int64)

        item_idx, segment_idx = _expand_groups(max_edits + 1)
        offsets, stops = (
            sizes[item_idx] * (segment_idx + end) // (max_edits[item_idx] + 1)
            for end in (0, 1)
        )
        lengths = np.minimum(stops - offsets, _KEY_WORDS)
        keys = np.empty(len(item_idx), np.uint64)
        for length, ngram_hashes in _hash_ngrams(words, np.unique(lengths).tolist()):
            keys[lengths == length] = ngram_hashes[
                (starts[item_idx] + stops - length)[lengths == length]
            ]
        occupied = np.zeros(
            1 << max(20, (_SLOTS_PER_PIECE * len(keys)).bit_length()), bool
        )
        occupied[_slot_indices(keys, occupied)] = True
        key_order = np.argsort(keys, kind="stable")

        word_items, positions = _expand_groups(sizes)
        _, vocab_idx, counts = np.unique(words, return_inverse=True, return_counts=True)
        rarest = np.lexsort((counts[vocab_idx], word_items))[
            positions < max_edits[word_items] + _MIN_INTACT_PIECES
        ]
        rarest = rarest[np.argsort(words[rarest])]
        return cls(
            np.array([item_id or 0 for item_id, _ in hashed_items], np.int64),
            np.array([item_id is not None for item_id, _ in hashed_items], bool),
            *(words, starts, max_edits, np.unique(lengths), occupied),
            *(
                keys[key_order],
                item_idx[key_order].astype(np.int32),
                stops[key_order].astype(np.int32),
            ),
            *(words[rarest], word_items[rarest].astype(np.int32)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Matcher":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        np.savez(content := io.BytesIO(), **vars(self))
        return content.getvalue()

    def matches(self, text: np.ndarray) -> Iterator[tuple[int | None, int, int]]:
        """Yield the id, minimum edit distance and word count of every item found in the text."""
        for item, windows in self._candidates(text).items():
            pattern, max_edits = (
                self.words[self.starts[item] : self.starts[item + 1]].tolist(),
                self.budgets[item],
            )
            distance = min(
                least_distance(pattern, text[start:stop].tolist())
                for start, stop in _merge_windows(windows)
            )
            if distance <= max_edits:
                yield int(self.ids[item]) if self.has_id[item] else None, distance, len(
                    pattern
                )

    def _candidates(self, text: np.ndarray) -> dict[int, list[list[int]]]:
        """Map each item with a segment hit to the text windows that could contain a full match."""
        hits = defaultdict(list)
        windows = defaultdict(list)
        eligible_items = None
        for length, keys in _hash_ngrams(text, self.key_lengths.tolist()):
            positions = np.flatnonzero(
                self.occupied.take(_slot_indices(keys, self.occupied))
            )
            for position, key in zip(positions.tolist(), keys[positions].tolist()):
                hits[key].append(position + length)
        keys = np.array(list(hits), np.uint64)
        for ends, first, last in zip(
            hits.values(), *_find_equal_ranges(self.piece_keys, keys)
        ):
            segments = range(first, last)
            if len(segments) > _CROWD:
                eligible_items = (
                    self._witnessed(text) if eligible_items is None else eligible_items
                )
                segments = first + _members(
                    *_find_equal_ranges(self.piece_items[first:last], eligible_items)
                )
            for segment in segments:
                item, stop = int(self.piece_items[segment]), int(
                    self.piece_stops[segment]
                )
                size, margin = int(self.starts[item + 1] - self.starts[item]), int(
                    self.budgets[item]
                )
                windows[item] += _merge_windows(
                    [
                        (max(0, end - stop - margin), end + size - stop + margin)
                        for end in ends
                    ]
                )
        return windows

    def _witnessed(self, text: np.ndarray) -> np.ndarray:
        rare_word_hits = self.witness_items[
            _members(*_find_equal_ranges(self.witness_keys, np.unique(text)))
        ]
        items, counts = np.unique(rare_word_hits, return_counts=True)
        min_unedited_words = (
            self.starts[items + 1] - self.starts[items] - self.budgets[items]
        )
        return items[counts >= np.minimum(min_unedited_words, _MIN_INTACT_PIECES)]


def least_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text (Myers 1999).

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
    return min_distance


def _hash_ngrams(
    words: np.ndarray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the rolling hashes of all word n-grams of that length."""
    keys = words
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            keys = keys[:-1] * _MULTIPLIER + words[length - 1 :]
        if length in lengths:
            yield length, keys


def _slot_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within the group, for consecutive groups of the given sizes."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return sorted_values.searchsorted(targets), sorted_values.searchsorted(
        targets, "right"
    )


def _members(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    groups, offsets = _expand_groups(stops - starts)
    return starts[groups] + offsets


def _merge_windows(windows: Sequence[Sequence[int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
