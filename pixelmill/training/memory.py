"""Reuse a task's heap memory across slices of examples."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np

# Freeing a block of up to 32 MB raises glibc's mmap threshold, so later blocks of that size come from the heap.
_BLOCK_BYTES = 31 << 20
_BLOCKS = 8


@contextmanager
def reused_memory() -> Iterator[None]:
    """Let arrays allocated inside a ``with`` block reuse previously freed memory.

    A network allocates and frees the same large arrays for every slice. glibc trims the top of the heap each
    time, so the next slice has to page-fault that memory back in. Holding an allocation near the top of the
    heap prevents trimming. It is never written to, so it uses no physical memory, and the memory below it is
    released when the ``with`` block exits. This has no effect under other allocators.
    """
    np.empty(_BLOCK_BYTES, np.uint8)
    blocks = sorted(
        (np.empty(_BLOCK_BYTES, np.uint8) for _ in range(_BLOCKS)),
        key=lambda block: block.ctypes.data,
    )
    del blocks[:-1]
    try:
        yield
    finally:
        blocks.clear()
