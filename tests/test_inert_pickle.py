"""Test the pickle reader against the standard unpickler and under opcode floods. All payloads are synthetic."""

import io
import pickle
import subprocess
import sys
import tracemalloc

import numpy as np
import pytest

from pixelmill.sources import batch_files
from tests import made_up

# Each payload causes unbounded growth of the stack, the mark stack, the memo or a single container.
OPCODE_FLOODS = {
    "marks": lambda n: b"(" * n,
    "lists": lambda n: b"]" * n,
    "dicts": lambda n: b"}" * n,
    "marked lists": lambda n: b"(]" * (n // 2),
    "copies": lambda n: b"]" + b"2" * n,
    "memo": lambda n: b"]" + b"\x94" * n,
    "nesting": lambda n: b")" + b"\x85" * n,
    "one list": lambda n: b"](" + b"K\x01" * (n // 2) + b"e",
    "one tuple": lambda n: b"(" + b"N" * n + b"t",
}

OPCODES = [
    *(bytes([code]) for code in b"((]]}})Nlldttaaeessuu0122\x85\x86\x87\x94"),
    *(
        b"K\x01",
        b"I7\n",
        b"U\x01a",
        b"S'b'\n",
        b"q\x00",
        b"q\x05",
        b"h\x00",
        b"h\x05",
        b"p1\n",
        b"g1\n",
    ),
]


def verdict(payload: bytes, width: int = 3072) -> str:
    try:
        batch_files.parse_batch(payload, width)
    except batch_files.InvalidBatchFileError as error:
        return str(error)
    return "ok"


@pytest.mark.parametrize(
    "payload",
    [
        b".",
        b"N",
        b"N(.",
        b"Nt.",
        b"NNa.",
        b"]Ne.",
        b"}(Nu.",
        b"}]Ns.",
        b"h\x00.",
        b"(q\x00N.",
        b"N(2.",
        b"0N.",
    ]
    + [
        b"Ix\n.",
        b"S'a\n.",
        b"X\x01\x00\x00\x00\xff.",
        b"T\xff\xff\xff\xff.",
        b"\x80\x09N.",
        b"N)R.",
        b"\x82\x01.",
    ],
)
def test_payloads_rejected_by_standard_unpickler_are_unreadable(payload):
    with pytest.raises(Exception):
        pickle.loads(payload, encoding="latin1")
    assert verdict(payload) == "unreadable"


def test_parser_does_not_copy_pixels_or_retain_excess_labels():
    valid_payload = made_up.make_batch_file(
        np.zeros((1000, 3072), np.uint8), [1] * 1000
    )
    excess_labels_payload = made_up.make_batch_file(
        np.zeros((1, 3072), np.uint8), [1] * 30_000
    )
    tracemalloc.start()
    try:
        assert (verdict(valid_payload), verdict(excess_labels_payload)) == (
            "ok",
            "bad_count",
        )
        assert tracemalloc.get_traced_memory()[1] < 100_000
    finally:
        tracemalloc.stop()


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the size of the process from /proc"
)
def test_opcode_floods_are_rejected_using_less_memory_than_one_pointer_per_opcode():
    script = """if True:
        import resource
        from tests.test_inert_pickle import verdict
        payloads = [b"\\x80\\x02" + opcode * 3_000_000 + b"." for opcode in (b"(", b"]", b"}")]
        used = int(open("/proc/self/statm").read().split()[0]) * resource.getpagesize()
        resource.setrlimit(resource.RLIMIT_AS, (used + (16 << 20),) * 2)
        print(*map(verdict, payloads))"""
    repo_root = __file__.rpartition("tests")[0]
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=repo_root,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.split() == [
        "unreadable",
        "bad_fields",
        "bad_fields",
    ], result.stderr
