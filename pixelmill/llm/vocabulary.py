"""Apply a tokenizer to each distinct word of a corpus instead of to every occurrence."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Capped because the file is broadcast. The largest public vocabularies are about half this size.
MAX_TOKENIZER_BYTES = 64 << 20

# Size limits for the text a task splits into words at once, and for each worker's word cache.
SLICE_BYTES = 16 << 20
_MEMO_BYTES = 64 << 20

_WORDS_PER_BATCH = 1024
_SPACES = " \t\n\x0b\x0c\r"

# Most words are Latin letters plus optional trailing punctuation. U+0130 is excluded: it lowercases to two characters.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the word-level tokenizer in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to broadcast")
    return file.read_text(encoding="utf-8")


def build_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize a text. Merges never cross pre-token boundaries."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    if not tokenizer.pre_tokenizer:
        return [text]
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace is only a delimiter, so that a text can be tokenized word by word."""
    expected = pre_tokens(tokenizer, "a") + pre_tokens(tokenizer, "b")
    added_token_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return all(
        space not in added_token_text
        and pre_tokens(tokenizer, f"{space}a{space * n}b{space}") == expected
        for space in _SPACES
        for n in (1, 2)
    )


class PlainWordPreTokenizer:
    """Pre-tokenize plain words with a per-character translation table derived from the tokenizer.

    This is several times faster than calling the tokenizer for each word. The table is only used after
    checking that the tokenizer keeps any run of letters, and any run of punctuation, as a single pre-token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._spelling = {
            ord(c): "".join(pre_tokens(tokenizer, c)) for c in _LETTERS + _MARKS
        }
        probes = [
            "".join(a + b for a in alphabet for b in alphabet)
            for alphabet in (_LETTERS, _MARKS)
        ]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        table_matches = pre_tokens(tokenizer, "".join(probes)) == [
            probe.translate(self._spelling) for probe in probes
        ]
        self._applies = table_matches and all(
            content.strip(_LETTERS + _MARKS) for content in added_tokens
        )

    def pre_tokens(self, word: str) -> list[str] | None:
        """Return the word's pre-tokens, or None if the caller must fall back to the tokenizer."""
        if self._applies and (match := _PLAIN_WORD.fullmatch(word)):
            return [
                group.translate(self._spelling) for group in match.groups() if group
            ]
        return None


class WordCache:
    """Compute a value for every word in a batch of texts, memoizing the results in a size-bounded cache.

    If the tokenizer is whitespace-sensitive, each text is treated as a single word.
    """

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[str], object], kind: pa.DataType
    ):
        self._splits = ignores_white_space(tokenizer)
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of all words in order, and each text's offsets into them."""
        # Arrow's memory pool would otherwise retain the old buffers each time the cache is resized.
        pa.default_memory_pool().release_unused()
        texts = texts.cast(pa.string())
        if self._splits:
            encoded, offsets = _dictionary_encode_words(
                pc.ascii_split_whitespace(texts)
            )
        else:
            encoded = texts.dictionary_encode()
            offsets = np.arange(len(texts) + 1)
        return self._values_of(encoded.dictionary).take(encoded.indices), offsets

    def _values_of(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, value_set=distinct_words)
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            is_hit = matches.is_valid()
            self._words, self._values, matches = (
                a.filter(is_hit) for a in (self._words, self._values, matches)
            )

        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        batches = (
            new_words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        new_values = [
            pa.array(
                list(map(self._compute, batch.to_numpy(zero_copy_only=False))),
                self._values.type,
            )
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, *new_values])
        return self._values.take(cache_indices)


def _dictionary_encode_words(
    split: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    return split.flatten().dictionary_encode(), split.offsets.to_numpy()
