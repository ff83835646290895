"""Re-Pair compression for a shard of token ids, with random-access decoding.

A shard's symbols are its distinct ids (the terminals) followed by its rules, each of which expands to a
pair of earlier symbols. The file format is little-endian, with these sections in order:

    header      the magic bytes, then the counts of tokens, terminals, rules and sequence symbols (64 bits)
    terminals   the token id of each terminal (32 bits)
    rules       the left and right symbol of each rule
    lengths     the number of tokens that each rule expands to (32 bits)
    index       the token offset of every 256th symbol of the sequence (64 bits)
    sequence    the compressed symbol sequence after all replacements

Symbols are stored in the fewest whole bytes that can represent all of them.
"""

import struct

import numpy as np
import pyarrow as pa

MAGIC = b"REPAIR\x00\x01"
_HEADER_FORMAT = "<8s4Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_INTERVAL = 256

# Storing a rule costs about four symbols, and each use saves one.
_MIN_PAIR_COUNT = 5

# Pair lookups use multiplicative hashing, in batches small enough to fit in the CPU cache.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_KEYS_PER_BATCH = 1 << 15


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids by repeatedly replacing frequent pairs with rules until no new rule would save space."""
    terminals = np.flatnonzero(np.bincount(ids))
    id_to_symbol = np.zeros(terminals.max(initial=0) + 1, np.uint32)
    id_to_symbol[terminals] = np.arange(len(terminals))
    sequence = id_to_symbol.take(ids)
    is_open = np.ones(len(ids), bool)
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(len(terminals), np.uint32)
    while is_open[:-1].any():
        sequence, is_open, pairs = _replace_pairs(sequence, is_open, len(lengths))
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])

    block_lengths = np.add.reduceat(
        lengths.take(sequence), np.arange(0, len(sequence), _INDEX_INTERVAL)
    )
    width = _symbol_bytes(len(lengths))
    return b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                MAGIC,
                len(ids),
                len(terminals),
                len(rules),
                len(sequence),
            ),
            _pack(terminals, 4),
            _pack(rules, width),
            _pack(lengths[len(terminals) :], 4),
            _pack(np.cumsum(block_lengths) - block_lengths, 8),
            _pack(sequence, width),
        ]
    )


def _replace_pairs(
    sequence: np.ndarray, is_open: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Replace frequent pairs in a single pass, preferring the more frequent pair when two overlap.

    The count of a pair of existing symbols never increases, so only pairs starting where ``is_open`` is true are
    counted: those that were frequent in the previous pass or are adjacent to its replacements. This keeps later
    passes cheap. Returns the new sequence, its ``is_open`` mask and the new rules.
    """
    positions = np.flatnonzero(is_open[:-1])
    keys = sequence.take(positions).astype(
        np.uint32 if n_symbols < 1 << 16 else np.uint64, copy=False
    )
    keys *= n_symbols
    keys += sequence[1:].take(positions)

    # Pairs overlap in a run of one symbol, so only every second pair is usable. The rest get a sentinel key.
    in_run = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    in_run = in_run[positions[in_run] == positions[in_run - 1] + 1]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-1) > 1, in_run, 0)
    )
    overlapping = in_run[(in_run - run_starts) % 2 == 0]
    sentinel = np.iinfo(keys.dtype).max
    keys[overlapping] = sentinel

    pairs, counts = np.unique(keys, return_counts=True)
    frequent = np.flatnonzero((counts >= _MIN_PAIR_COUNT) & (pairs != sentinel))
    # Break ties by hash so that a long repeated passage shrinks throughout rather than from one end.
    pairs = pairs[frequent[np.lexsort((_hash_keys(pairs[frequent]), counts[frequent]))]]
    ranks = _ranks(keys, pairs)
    candidates = np.flatnonzero(ranks >= 0)
    next_is_open = np.zeros(len(sequence), bool)
    next_is_open[positions[overlapping[ranks[overlapping - 1] >= 0]]] = True
    positions = positions.take(candidates)
    ranks = ranks.take(candidates)
    next_is_open[positions] = True

    overlaps_next = positions[1:] - positions[:-1] == 1
    rank_increases = ranks[1:] > ranks[:-1]
    is_selected = np.ones(len(positions), bool)
    is_selected[:-1] = ~(overlaps_next & rank_increases)
    is_selected[1:] &= ~overlaps_next | rank_increases
    selected = np.flatnonzero(is_selected)
    positions = positions.take(selected)
    ranks = ranks.take(selected)
    meets_min_count = np.bincount(ranks, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    symbols = (n_symbols - 1 + np.cumsum(meets_min_count)).astype(np.uint32)
    should_replace = meets_min_count.take(ranks)
    positions = positions[should_replace]
    sequence[positions] = symbols.take(ranks[should_replace])
    next_is_open[positions - 1] = True
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    indexer = (
        np.flatnonzero(keep_mask) if len(positions) > len(keep_mask) >> 4 else keep_mask
    )
    new_rules = np.stack(np.divmod(pairs[meets_min_count], n_symbols), axis=1).astype(
        np.uint32
    )
    return sequence[indexer], next_is_open[indexer], new_rules


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return keys * keys.dtype.type(_GOLDEN_RATIO >> (64 - 8 * keys.itemsize))


def _ranks(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each key's index in ``pairs``, or -1 if absent. The few hash collisions fall back to binary search."""
    slot_bits = min(len(pairs).bit_length() + 4, 8 * keys.itemsize)
    shift = 8 * keys.itemsize - slot_bits
    pair_indices = np.arange(len(pairs), dtype=np.int32)
    table = np.full(1 << slot_bits, -1, np.int32)
    slots = _hash_keys(pairs) >> shift
    np.maximum.at(table, slots, pair_indices)
    overflow = np.flatnonzero(table[slots] != pair_indices)
    overflow = overflow[np.argsort(pairs[overflow])]
    has_collision = np.zeros(len(pairs) + 1, bool)
    has_collision[table[slots[overflow]]] = True

    stored_keys = np.append(pairs, keys[:1])
    overflow_keys = pairs[overflow]
    ranks = np.empty(len(keys), np.int32)
    for offset in range(0, len(keys), _KEYS_PER_BATCH):
        batch = keys[offset : offset + _KEYS_PER_BATCH]
        candidates = table.take(_hash_keys(batch) >> shift)
        is_match = stored_keys.take(candidates) == batch
        unresolved = np.flatnonzero(has_collision.take(candidates) & ~is_match)
        candidates[unresolved] = overflow[
            np.searchsorted(overflow_keys[:-1], batch[unresolved])
        ]
        is_match[unresolved] = stored_keys[candidates[unresolved]] == batch[unresolved]
        ranks[offset : offset + _KEYS_PER_BATCH] = (candidates + 1) * is_match - 1
    return ranks


class Shard:
    """Random-access reader for a compressed shard. Reads only the rules and the requested part of the sequence."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0)
        if len(header) < _HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        _, self.n_tokens, n_terminals, self.n_rules, self._n_sequence = struct.unpack(
            _HEADER_FORMAT, header
        )
        self._file, self._width = file, _symbol_bytes(n_terminals + self.n_rules)

        n_blocks = -(-self._n_sequence // _INDEX_INTERVAL)
        self._sequence_at, sections = _HEADER_BYTES, []
        for count, width in (
            (n_terminals, 4),
            (2 * self.n_rules, self._width),
            (self.n_rules, 4),
            (n_blocks, 8),
        ):
            sections.append(self._numbers(self._sequence_at, count, width))
            self._sequence_at += count * width
        terminals, rules, lengths, self._marks = sections
        self._terminals = terminals.astype("<u4")
        self._rules = rules.reshape(-1, 2)
        self._lengths = np.concatenate([np.ones(n_terminals, np.int64), lengths])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start`` to ``stop - 1``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the shard's {self.n_tokens}"
            )
        if start == stop:
            return self._terminals[:0]
        block = int(np.searchsorted(self._marks, start, side="right")) - 1
        seq_start = block * _INDEX_INTERVAL
        seq_stop = min(
            int(np.searchsorted(self._marks, stop)) * _INDEX_INTERVAL, self._n_sequence
        )
        symbols = self._numbers(
            self._sequence_at + seq_start * self._width,
            seq_stop - seq_start,
            self._width,
        )

        # Expand each distinct symbol once, then copy the result to every occurrence.
        distinct = np.flatnonzero(np.bincount(symbols))
        expansion_ends = np.zeros(len(self._lengths), np.int64)
        expansion_ends[distinct] = np.cumsum(self._lengths[distinct])
        lengths = self._lengths.take(symbols)
        indices = np.repeat(expansion_ends.take(symbols) - np.cumsum(lengths), lengths)
        indices += np.arange(len(indices))
        return self._expand(distinct).take(
            indices[start - self._marks[block] : stop - self._marks[block]]
        )

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self._lengths[symbols]
        ids = np.empty(lengths.sum(), "<u4")
        offsets = np.cumsum(lengths) - lengths
        while len(symbols):
            is_terminal = symbols < len(self._terminals)
            ids[offsets[is_terminal]] = self._terminals[symbols[is_terminal]]
            (left, right), offsets = (
                self._rules[symbols[~is_terminal] - len(self._terminals)].T,
                offsets[~is_terminal],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self._lengths[left]])
        return ids

    def _numbers(self, offset: int, count: int, width: int) -> np.ndarray:
        content = self._file.read_at(count * width, offset)
        if len(content) < count * width:
            raise ValueError("the token shard is cut short")
        if width != 3:
            return np.frombuffer(content, f"<u{width}").astype(np.int64)
        return np.frombuffer(content, np.uint8).reshape(-1, 3) @ (
            1 << np.arange(0, 24, 8)
        )


def _symbol_bytes(n_symbols: int) -> int:
    return max(1, ((n_symbols - 1).bit_length() + 7) // 8)


def _pack(values: np.ndarray, width: int) -> bytes:
    if width != 3:
        return values.astype(f"<u{width}").tobytes()
    return values.astype("<u4").reshape(-1, 1).view(np.uint8)[:, :3].tobytes()
