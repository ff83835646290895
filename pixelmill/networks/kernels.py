"""Sliding-window operations on arrays with layout (row, column, example, channel).

With the example and channel axes innermost, each feature map cell is a small contiguous matrix, so
convolutions become batched matrix multiplications and pooling reads long contiguous blocks. Windows use
"same" padding: an axis of length ``n`` gives ``ceil(n / stride)`` outputs, with any extra padding at the end.
"""

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import cycle

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Up to this many channels, multiplying by a band matrix is the fastest way to sum neighbouring channels.
_MAX_BAND_CHANNELS = 128

# Channels per block in the band matrix multiplication. Blocking skips most of the zeros.
_BAND_BLOCK = 16

# Number of consecutive float32 values covered by the power lookup table.
_TABULATED_POWERS = 1 << 21


def correlate(x: np.ndarray, kernel: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Cross-correlate with a ``[kh, kw, in, out]`` kernel, using zero padding.

    Also returns the backward function, which takes the output gradient and returns the kernel gradient
    and a callable that computes the input gradient.
    """
    height, width, n, channels = x.shape
    kh, kw = kernel.shape[:2]
    padded = np.pad(x.swapaxes(2, 3), [((k - 1) // 2, k // 2) for k in (kh, kw, 1, 1)])
    strips = np.stack([padded[i : i + height] for i in range(kh)], axis=2).reshape(
        height, -1, n
    )
    patches = sliding_window_view(strips, kw * kh * channels, axis=1)[
        :, :: kh * channels
    ]

    def backward(dy):
        dk = sum(
            (row.swapaxes(1, 2) @ dy_row).sum(0) for row, dy_row in zip(patches, dy)
        )
        return (
            dk.reshape(kw, kh, channels, -1).swapaxes(0, 1),
            lambda: correlate(dy[::-1, ::-1], kernel.swapaxes(2, 3))[0][::-1, ::-1],
        )

    return patches @ kernel.swapaxes(0, 1).reshape(kw * kh * channels, -1), backward


def correlate_spectral(
    x: np.ndarray, kernel: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Compute :func:`correlate` in the frequency domain, with far fewer multiplications at high channel counts.

    Columns are transformed one row frequency at a time, which keeps the spectra in the CPU cache.
    """
    x_basis_h, k_basis_h, y_basis_h = _fourier_basis(
        x.shape[0], kernel.shape[0], x.dtype
    )
    x_basis_w, k_basis_w, y_basis_w = _fourier_basis(
        x.shape[1], kernel.shape[1], x.dtype
    )
    x_rows = _apply_basis(x_basis_h, x)
    k_rows = _apply_basis(k_basis_h, kernel)
    y_rows = np.empty((*x_rows.shape[:3], kernel.shape[3]), x.dtype)
    for x_row, y_row, k_row in zip(x_rows, y_rows, cycle(k_rows)):
        _apply_spectral_filter(
            _apply_basis(x_basis_w, x_row),
            _apply_basis(k_basis_w, k_row),
            y_basis_w,
            y_row,
        )

    def backward(dy):
        dy_rows = _apply_basis(y_basis_h, dy)
        dx_rows = np.empty(x_rows.shape, x.dtype)
        dk_rows = np.zeros_like(k_rows)
        kernel_grad_pairs = cycle(zip(k_rows.swapaxes(2, 3).copy(), dk_rows))
        for x_row, dy_row, dx_row, (k_row, dk_row) in zip(
            x_rows, dy_rows, dx_rows, kernel_grad_pairs
        ):
            spectrum, response = _apply_basis(y_basis_w, dy_row), _apply_basis(
                k_basis_w, k_row
            )
            _apply_spectral_filter(spectrum, response, x_basis_w, dx_row)
            x_freq, dy_freq = (
                v.reshape(len(response), -1, v.shape[2])
                for v in (_apply_basis(x_basis_w, x_row), spectrum)
            )
            dk_row += _apply_basis_transpose(k_basis_w, x_freq.swapaxes(1, 2) @ dy_freq)
        return _apply_basis_transpose(
            k_basis_h, dk_rows
        ), lambda: _apply_basis_transpose(x_basis_h, dx_rows)

    return _apply_basis_transpose(y_basis_h, y_rows), backward


def _apply_spectral_filter(
    spectrum: np.ndarray,
    response: np.ndarray,
    basis: np.ndarray | None,
    out: np.ndarray,
) -> None:
    """Multiply a row's spectrum by the kernel's and write the inverse transform to the contiguous array ``out``.

    A kernel of width 1 applies the same weights to every cell in the row, so a single matmul is enough.
    """
    if basis is None:
        np.matmul(
            spectrum.reshape(-1, spectrum.shape[2]),
            response[0],
            out=out.reshape(-1, out.shape[2]),
        )
    else:
        _apply_basis(basis.T, spectrum @ response, out)


@lru_cache(maxsize=32)
def _fourier_basis(cells: int, taps: int, dtype: np.dtype) -> list[np.ndarray | None]:
    """Return real matrices A, B, C such that ``C.T @ ((A @ x) * (B @ w))`` equals the correlation.

    They implement a zero-padded Fourier transform in which each complex multiplication uses three real
    ones. An axis with a single tap needs no transform.
    """
    if taps == 1:
        return [None] * 3
    period = cells + taps // 2
    frequency = np.arange(period // 2 + 1)
    has_conjugate = 2 * frequency % period != 0
    phase_step = 2j * np.pi * frequency[:, None] / period
    a = np.exp(-phase_step * np.arange(cells))
    b = np.exp(phase_step * (np.arange(taps) - (taps - 1) // 2))
    c = a.conj() * (1 + has_conjugate[:, None]) / period
    factors = [(m.real, m.imag, m.real + m.imag) for m in (a, b)]
    factors.append((c.real + c.imag, c.imag - c.real, -c.imag))
    return [
        np.vstack([p, q[has_conjugate], r[has_conjugate]]).astype(dtype)
        for p, q, r in factors
    ]


def _apply_basis(
    basis: np.ndarray | None, x: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply by ``basis`` along the first axis, in chunks small enough to fit in the CPU cache."""
    if basis is None:
        return x
    if out is None:
        out = np.empty((len(basis), *x.shape[1:]), x.dtype)
    x_chunks, out_chunks = (
        v.reshape(len(v), -1, math.gcd(x[0].size, 2048)).swapaxes(0, 1)
        for v in (x, out)
    )
    np.matmul(np.ascontiguousarray(basis), x_chunks, out=out_chunks)
    return out


def _apply_basis_transpose(basis: np.ndarray | None, x: np.ndarray) -> np.ndarray:
    return x if basis is None else _apply_basis(basis.T, x)


def channel_sums(x: np.ndarray, radius: int, factor: float) -> np.ndarray:
    """For each channel, sum the in-bounds channels within ``radius`` and scale by ``factor``."""
    if x.shape[3] > _MAX_BAND_CHANNELS:
        padded = np.pad(x, [(0, 0)] * 3 + [(radius, radius)])
        return factor * sliding_window_view(padded, x.shape[3], axis=3).sum(3)
    channel = np.arange(x.shape[3])
    flat = x.reshape(-1, x.shape[3])
    band = (factor * (abs(channel[:, None] - channel) <= radius)).astype(x.dtype)
    sums = np.empty(flat.shape, x.dtype)
    for start in range(0, len(channel), _BAND_BLOCK):
        block = slice(start, start + _BAND_BLOCK)
        window = slice(max(start - radius, 0), start + _BAND_BLOCK + radius)
        np.matmul(flat[:, window], band[window, block], out=sums[:, block])
    return sums.reshape(x.shape)


def power(x: np.ndarray, exponent: float, lowest: float) -> np.ndarray:
    """Compute ``x ** exponent``; fastest when most values are at or just above ``lowest``.

    That range has few enough float32 values to use a precomputed lookup table. For float64, the usual
    response normalisation exponent (-0.75) is computed with two square roots.
    """
    if x.dtype == np.float64 and exponent == -0.75:
        root = np.sqrt(x)
        root *= np.sqrt(root)
        return np.divide(1, root, out=root)
    if x.dtype != np.float32 or not x.size or lowest <= 0:
        return x**exponent
    indices = x.view(np.uint32) - np.float32(lowest).view(np.uint32)
    powers = _power_table(lowest, exponent).take(indices, mode="clip")
    if indices.max() >= _TABULATED_POWERS:
        out_of_range = indices >= _TABULATED_POWERS
        powers[out_of_range] = x[out_of_range] ** exponent
    return powers


@lru_cache(maxsize=4)
def _power_table(lowest: float, exponent: float) -> np.ndarray:
    bits = np.float32(lowest).view(np.uint32) + np.arange(
        _TABULATED_POWERS, dtype=np.uint32
    )
    return bits.view(np.float32) ** exponent


def max_pool(x: np.ndarray, size: int, stride: int) -> tuple[np.ndarray, Callable]:
    """Apply max pooling, ignoring out-of-bounds cells, and return the output and the backward function.

    Each window routes its gradient to its first maximum in row-major order; overlapping windows accumulate.
    That is the first maximum in the first row containing one, so the argmax is computed one axis at a time.
    """
    taps_h, taps_w = (_pool_taps(cells, size, stride) for cells in x.shape[:2])
    row_maxima = _window_maxima(x.swapaxes(0, 1), taps_w).swapaxes(0, 1)
    y = _window_maxima(row_maxima, taps_h)

    def backward(dy):
        width = x.shape[1]
        cell_size = x[0, 0].size
        index_dtype = np.min_scalar_type(size * (x.shape[1] + 1))
        argmax_w = _window_argmax(
            x.swapaxes(0, 1), row_maxima.swapaxes(0, 1), taps_w, index_dtype
        ).swapaxes(0, 1)
        argmax_h = _window_argmax(row_maxima, y, taps_h, index_dtype)
        offsets = argmax_h * width
        for tap, (out_slice, in_slice, _) in enumerate(taps_h):
            offsets[out_slice] += argmax_w[in_slice] * (
                argmax_h[out_slice] == tap
            ).view(np.uint8)
        (*_, top), (*_, left) = taps_h[0], taps_w[0]
        origins = (
            np.arange(width * cell_size).reshape(width, cell_size)[::stride].ravel()
            + (top * width + left) * cell_size
        )
        dx = np.zeros(x.size, dy.dtype)
        for offset_row, dy_row in zip(offsets, dy):
            indices = np.multiply(offset_row.ravel(), cell_size, dtype=np.intp)
            indices += origins
            np.add.at(dx, indices, dy_row.ravel())
            origins += stride * width * cell_size
        return dx.reshape(x.shape)

    return y, backward


def _window_maxima(x: np.ndarray, taps: list[tuple[slice, slice, int]]) -> np.ndarray:
    """Return the maximum of each window along the first axis."""
    y = next(x[in_slice] for _, in_slice, offset in taps if offset == 0).copy("K")
    for out_slice, in_slice, offset in taps:
        if offset:
            np.maximum(y[out_slice], x[in_slice], out=y[out_slice])
    return y


def _window_argmax(
    x: np.ndarray,
    maxima: np.ndarray,
    taps: list[tuple[slice, slice, int]],
    dtype: np.dtype,
) -> np.ndarray:
    """Return the tap index of the first maximum in each window along the first axis."""
    not_found = np.ones_like(maxima, bool)
    argmax = np.zeros_like(maxima, dtype)
    for out_slice, in_slice, _ in taps[:-1]:
        not_found[out_slice] &= x[in_slice] < maxima[out_slice]
        argmax += not_found.view(np.uint8)
    return argmax


def _pool_taps(cells: int, size: int, stride: int) -> list[tuple[slice, slice, int]]:
    """Return (output slice, input slice, offset) for each window offset, covering only in-bounds positions."""
    n_outputs = -(-cells // stride)
    pad_before = max((n_outputs - 1) * stride + size - cells, 0) // 2
    taps = []
    for offset in range(-pad_before, size - pad_before):
        valid_outputs = [
            o for o in range(n_outputs) if 0 <= o * stride + offset < cells
        ]
        if valid_outputs:
            first, last = valid_outputs[0], valid_outputs[-1]
            in_slice = slice(
                first * stride + offset, last * stride + offset + 1, stride
            )
            taps.append((slice(first, last + 1), in_slice, offset))
    return taps
