"""Test that training optimisations avoid redundant work without changing numerical results."""

import multiprocessing
import resource
from concurrent.futures import ProcessPoolExecutor
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.networks import kernels
from pixelmill.networks.presets import CONV_FACTORIZED, IMAGE_INPUT, IMAGE_OBJECTIVE
from pixelmill.training import measure


def make_random_image_batch(n_minibatches: int) -> pa.RecordBatch:
    """Build an Arrow record batch of random images, with 32 images per step."""
    rng = np.random.default_rng(0)
    row_indices = np.arange(32 * n_minibatches)
    return pa.record_batch(
        {
            "step": row_indices // 32,
            "label": row_indices % 10,
            "features": [rng.bytes(IMAGE_INPUT.size) for _ in row_indices],
        }
    )


def count_page_faults(task, accumulators: list[np.ndarray], n_minibatches: int) -> int:
    batch = make_random_image_batch(n_minibatches)
    faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    task(iter([batch]), accumulators)
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before


def run_in_subprocess(function):
    """Run a function in a new process to isolate it from heap state left by earlier tests."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(function).result()


def faults_of_a_measurement() -> list[int]:
    weights = np.random.default_rng(0).normal(0, 0.04, CONV_FACTORIZED.n_parameters)
    broadcast_models = [
        (CONV_FACTORIZED, SimpleNamespace(value=weights), IMAGE_OBJECTIVE.loss)
    ]
    accumulate = measure._make_evaluation_task(broadcast_models, IMAGE_INPUT.size, 32)
    return [
        count_page_faults(
            accumulate, [np.zeros(3), np.ones_like(weights)], n_minibatches
        )
        for n_minibatches in (1, 2, 12)
    ]


def test_evaluation_reuses_memory_across_minibatches():
    _, short_run_faults, long_run_faults = run_in_subprocess(faults_of_a_measurement)
    assert long_run_faults < 2 * short_run_faults


@pytest.mark.parametrize("lowest", [0.0, 0.1, 1.0])
def test_power_is_exact_inside_and_outside_lookup_table_range(lowest):
    offsets = np.concatenate(
        [np.geomspace(1e-9, 1e9, 100_000), [np.inf, np.nan, -lowest / 2, -3]]
    )
    x = (lowest + offsets).astype(np.float32)
    with np.errstate(all="ignore"):
        np.testing.assert_array_equal(
            kernels.power(x, -0.75, lowest), x**-0.75, strict=True
        )


@pytest.mark.parametrize(
    "channels, radius", [(1, 4), (16, 0), (17, 4), (64, 4), (50, 20), (40, 100)]
)
def test_channel_sums_are_correct_across_band_matrix_blocks(channels, radius):
    x = (
        np.random.default_rng(0)
        .integers(0, 100, (2, 3, 4, channels))
        .astype(np.float32)
    )
    expected = [
        x[..., max(c - radius, 0) : c + radius + 1].sum(3) / 2 for c in range(channels)
    ]
    np.testing.assert_array_equal(
        kernels.channel_sums(x, radius, 0.5), np.stack(expected, 3), strict=True
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.integers(1, 9),
    st.sampled_from([1, 2, 3, 4, 7, 8, 84, 85, 300]),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_separable_max_pool_selects_first_maximum_in_each_window(
    height, width, size, stride
):
    rng = np.random.default_rng(0)
    x = rng.integers(-2, 2, (height, width, 1, 2)).astype(float)
    y, backward = kernels.max_pool(x, size, stride)
    grad_output = rng.normal(size=y.shape)
    expected = np.zeros_like(x)
    pad_top, pad_left = (
        max((n_out - 1) * stride + size - n_in, 0) // 2
        for n_out, n_in in zip(y.shape, (height, width))
    )
    padded = np.pad(
        x, [(pad_top, size), (pad_left, size), (0, 0), (0, 0)], constant_values=-np.inf
    )
    for row, column, n, channel in np.ndindex(y.shape):
        window = padded[row * stride :, column * stride :, n, channel][:size, :size]
        row_offset, column_offset = divmod(window.argmax(), size)
        assert y[row, column, n, channel] == window.max()
        expected[
            row * stride + row_offset - pad_top,
            column * stride + column_offset - pad_left,
            n,
            channel,
        ] += grad_output[row, column, n, channel]
    np.testing.assert_array_equal(backward(grad_output), expected)


def test_max_pool_uses_fewer_comparisons_than_naive_window_scan(monkeypatch):
    comparison_counts = []
    original_maximum = np.maximum
    monkeypatch.setattr(
        np,
        "maximum",
        lambda a, b, out: comparison_counts.append(out.size)
        or original_maximum(a, b, out=out),
    )
    y, _ = kernels.max_pool(np.zeros((32, 32, 1, 1)), 3, 2)
    assert sum(comparison_counts) <= 6 * y.size


def test_column_kernel_uses_one_matmul_per_row_frequency(monkeypatch):
    rng = np.random.default_rng(0)
    matmul_shapes = []
    original_matmul = np.matmul
    x = rng.normal(size=(8, 7, 3, 16))
    kernel = rng.normal(size=(5, 1, 16, 20))
    monkeypatch.setattr(
        np,
        "matmul",
        lambda a, b, out: matmul_shapes.append((a.shape, b.shape))
        or original_matmul(a, b, out=out),
    )
    y, _ = kernels.correlate_spectral(x, kernel)
    assert matmul_shapes.count(((7 * 3, 16), (16, 20))) == 14
    np.testing.assert_allclose(y, kernels.correlate(x, kernel)[0], atol=1e-12)


def test_power_via_square_roots_preserves_double_precision():
    x = np.concatenate([np.geomspace(1e-300, 1e300, 100_000), [0, np.inf, np.nan, -3]])
    with np.errstate(all="ignore"):
        np.testing.assert_allclose(kernels.power(x, -0.75, 1.0), x**-0.75, rtol=1e-15)
