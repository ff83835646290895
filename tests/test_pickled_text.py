"""Tests for chunked decoding of escaped and UTF-8 pickle strings. All payloads are synthetic."""

import pickle
import struct
import tracemalloc

import numpy as np
import pytest

from pixelmill.sources import batch_files
from tests import made_up
from tests.test_inert_pickle import verdict


def encode_binunicode(utf8_bytes: bytes) -> bytes:
    return b"X" + struct.pack("<I", len(utf8_bytes)) + utf8_bytes


# Encoders for the string opcodes that escape or transcode some bytes instead of storing them verbatim.
STRING_ENCODERS = {
    "escaped bytes": lambda raw: b"S" + repr(raw)[1:].encode() + b"\n",
    "escaped characters": lambda raw: pickle.dumps(
        raw.decode("latin1"), 0
    ).removesuffix(b"p0\n."),
    "utf-8": lambda raw: encode_binunicode(raw.decode("latin1").encode()),
}

FRAGMENTS = [
    b"\\",
    b"\\\\",
    rb"\x41",
    rb"\101",
    rb"\n",
    rb"\u00e9",
    rb"\U000000ff",
    b"u0041",
    b"7",
    b"abc",
]
FRAGMENTS += [b"\xa9", *(char.encode() for char in "éé€😀")]


def make_reencoded_batch(
    pixels: np.ndarray, encoding: str, fortran: bool = False
) -> bytes:
    raw = pixels.tobytes("F" if fortran else "C")
    return made_up.make_batch_file(pixels, [1] * len(pixels), fortran).replace(
        made_up.text(raw), STRING_ENCODERS[encoding](raw)
    )


@pytest.mark.parametrize("spelling", STRING_ENCODERS)
def test_peak_memory_does_not_scale_with_string_length(spelling):
    pixels = np.random.default_rng(0).integers(0, 256, (4000, 3072), np.uint8)
    payload = make_reencoded_batch(pixels, spelling)
    tracemalloc.start()
    try:
        matrix, _ = batch_files.parse_batch(payload, 3072)
        assert (matrix[3990:] == pixels[3990:]).all()
        assert tracemalloc.get_traced_memory()[1] < pixels.size / 5
    finally:
        tracemalloc.stop()


def test_pixels_with_non_latin1_character_are_unreadable():
    valid_payload = made_up.make_batch_file(np.frombuffer(b"abc", np.uint8)[None], [1])
    verdicts = [
        verdict(
            valid_payload.replace(
                made_up.text(b"abc"), encode_binunicode(text.encode())
            ),
            3,
        )
        for text in ("abé", "ab€c")
    ]
    assert verdicts == ["ok", "unreadable"]
