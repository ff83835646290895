"""Builders for test input rows. All data is synthetic, including the corrupt files."""

import math
import pickle
import random
import shutil
import struct
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelmill.sources.catalog import SCHEMAS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def write_tables(
    output_dir: Path, reference_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write all input tables using the schemas in ``reference_dir``, and copy its model tensors."""
    for name in SCHEMAS:
        source = f"{reference_dir}/{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name == "model_tensors":
            shutil.copyfile(source, target)
        else:
            schema = pq.read_schema(source)
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(pa.Table.from_pylist(rows, schema), target)
    return str(output_dir)


def make_batch_file(
    pixels: np.ndarray, labels, fortran: bool = False, extra: bytes = b""
) -> bytes:
    """Serialize a batch as a Python 2 pickle; ``extra`` holds opcodes for additional keys and values."""
    array = b"".join(
        [
            b"cnumpy.core.multiarray\n_reconstruct\ncnumpy\nndarray\nK\x00\x85U\x01b\x87R(K\x01",
            plain(pixels.shape),
            b"cnumpy\ndtype\n"
            + text(pixels.dtype.str[1:].encode())
            + b"K\x00K\x01\x87R",
            plain((3, "|", None, None, None, -1, -1, 0)) + b"b",
            plain(fortran),
            text(pixels.tobytes("F" if fortran else "C")) + b"tb",
        ]
    )
    return (
        b"\x80\x02}("
        + text(b"data")
        + array
        + text(b"labels")
        + plain(labels)
        + extra
        + b"u."
    )


def text(value: bytes) -> bytes:
    return b"T" + struct.pack("<i", len(value)) + value


def plain(value) -> bytes:
    return pickle.dumps(value, protocol=2)[2:-1]


def generate_pixels(labels, seed: int = 0) -> np.ndarray:
    """Generate noisy 32x32 RGB planes whose base colour encodes the class label."""
    rng = np.random.default_rng(seed)
    colours = [(k % 3 * 100, k // 3 % 2 * 200, k // 6 % 2 * 200) for k in labels]
    planes = np.repeat(np.reshape(colours, (-1, 3)), 1024, axis=1)
    return (planes + rng.integers(0, 56, planes.shape)).astype(np.uint8)


def make_csv_line(label, seed: int = 0, **overrides: str) -> str:
    """Build a CSV line with a label and 784 features; ``f3="x"`` overrides feature 3."""
    rng = random.Random(seed)
    features = (
        overrides.get(f"f{i}", str(rng.choice([0, 0, rng.randrange(256)])))
        for i in range(784)
    )
    return ",".join([str(label), *features])


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "images": _make_images(rng),
        "batch_files": [row[:4] for row in make_batch_file_cases()],
        "csv_lines": _make_csv_lines(),
        "feature_maps": _make_feature_maps(rng),
        "training_runs": _make_training_runs(),
        "run_history": _make_run_history(rng),
        "eval_scores": _make_eval_scores(rng),
        **_make_parameter_tables(rng),
    }


def make_batch_file_cases() -> list[tuple]:
    """Build batch-file rows, each extended with its expected verdict and, if valid, its pixels and labels."""
    rows = []

    def add_valid(name, minutes, labels, **options):
        pixels = generate_pixels(labels, seed=len(rows))
        payload = make_batch_file(pixels, labels, **options)
        rows.append(
            (len(rows) + 1, name, timestamp_at(minutes), payload, "ok", pixels, labels)
        )

    def add_invalid(name, payload, verdict):
        rows.append(
            (len(rows) + 1, name, timestamp_at(999), payload, verdict, None, None)
        )

    add_valid("data_batch_10", 5, [0, 1, 2, 3, 4])
    add_valid("data_batch_9", 5, [5, -1, 7], fortran=True)
    add_valid("data_batch_10", 9, [8, 9])
    add_valid("data_batch_10", 1, [1, 1, 1, 1, 1, 1])
    add_valid("data_batch_009", 5, [k % 10 for k in range(40)])
    add_valid("test_batch", 5, [2, 2**31 - 1])
    add_valid("test_batch", 5, [3])
    add_valid("test_batch.old", 5, [4, 5])
    add_valid("test_batch.old", 6, [])
    add_valid("data_batch_2.bak", 5, [6], extra=text(b"caf\xe9") + b"S'caf\\xe9'\n")
    single_image = generate_pixels([1])
    valid_payload = make_batch_file(generate_pixels([1]), [1])
    add_invalid("data_batch_10", None, "empty")
    add_invalid("data_batch_9", b"", "empty")
    add_invalid("test_batch", valid_payload[:-1], "unreadable")
    add_invalid("data_batch_3", valid_payload[:900], "unreadable")
    add_invalid("data_batch_3", b"<html>not found</html>", "unreadable")
    add_invalid(
        "data_batch_3",
        make_batch_file(single_image, [1], extra=text(b"k") + b"cdatetime\ndate\n"),
        "unreadable",
    )
    add_invalid("data_batch_3", pickle.dumps([1, 2], 2), "bad_fields")
    add_invalid("data_batch_3", pickle.dumps({"labels": [1]}, 2), "bad_fields")
    add_invalid(
        "data_batch_3", make_batch_file(single_image.view(np.int8), [1]), "bad_fields"
    )
    add_invalid("data_batch_3", make_batch_file(single_image[0], [1]), "bad_fields")
    for labels in ([2**31], [1.0], [True], (1,), None):
        add_invalid("data_batch_3", make_batch_file(single_image, labels), "bad_fields")
    add_invalid(
        "data_batch_3", make_batch_file(single_image[:, :1024], [1, 2]), "bad_width"
    )
    add_invalid("data_batch_3", make_batch_file(single_image, [1, 2]), "bad_count")
    return rows


def _make_images(rng: random.Random) -> list[tuple]:
    shards = [
        *["data_batch_10"] * 6,
        *["data_batch_9", "data_batch_009", "data_batch_" + "9" * 18, "test_batch"] * 2,
        *[
            "test_batch_é",
            "test_batch_z",
            "DATA_BATCH_1",
            "data_batch_",
            "data_batch_1\n",
        ],
        *["data_batch_" + "9" * 19, "data_batch_٣"],
    ]
    rows = []
    for image_id in rng.sample(range(-5, 85), 90):
        label = rng.choice([*range(10), *range(10), None, -1, 10])
        pixels = generate_pixels([(label or 0) % 10], seed=image_id % 80)[0].tolist()
        taken_at = rng.choice([None, timestamp_at(image_id)])
        rows.append(
            [image_id, rng.choice(shards), rng.randrange(12), pixels, label, taken_at]
        )
    valid_pixels = rows[0][3]
    wrong_size = [None, [], valid_pixels[:100], valid_pixels * 2]
    with_null = [
        [None, *valid_pixels[1:]],
        [*valid_pixels[1:], None],
        [-(2**31), None, *valid_pixels[2:]],
    ]
    edge_cases = [[0] * 3072, [-7, 300, *valid_pixels[2:]], *[valid_pixels] * 6]
    for row, pixels in zip(rows[1:], wrong_size + with_null + edge_cases):
        row[3] = pixels
    return rows


def _make_csv_lines() -> list[tuple]:
    valid = [
        make_csv_line(3) + "\r",
        make_csv_line(" 4 ", 1, f0=" -0 ", f1="\r12.125", f2="007", f783="-3.3  "),
        *(make_csv_line(k % 10, k % 11) for k in range(22)),
    ]
    invalid_numbers = [
        "",
        " ",
        "NaN",
        "1e3",
        "+1",
        ".5",
        "5.",
        "--1",
        "1 2",
        "\t1",
        "٣",
        "1.2.3",
        '"1"',
        "1f",
    ]
    invalid = [
        *(
            None,
            "",
            " \r ",
            "\t",
            make_csv_line(1) + ",",
            make_csv_line(1) + "\n",
            make_csv_line(1)[:500],
        ),
        *(
            make_csv_line(1).replace(",", ";"),
            ",".join([make_csv_line(1)] * 30),
            "," * 784,
        ),
        *(make_csv_line(label) for label in ("10", "-1", "1.0", "", "label")),
        *(make_csv_line(1, f400=number) for number in invalid_numbers),
    ]
    files = {
        "é.csv": [make_csv_line(1), *valid[:12], *invalid],
        "z.csv": [None, *valid[12:]],
        "Z.csv ": ["label,pixel0"],
    }
    lines = [
        (name, line_no, line)
        for name, texts in files.items()
        for line_no, line in enumerate(texts, 1)
    ]
    lines += [("no header.csv", 7, valid[0]), ("é.csv", 10, valid[5])]
    return [(1000 - 7 * i, *line) for i, line in enumerate(lines)]


def _make_feature_maps(rng: random.Random) -> list[tuple]:
    shapes = [
        *(("input", h, w, 3) for h, w in [(1, 1), (4, 4), (4, 4), (5, 2), (7, 6)]),
        *(("conv1", h, w, 64) for h, w in [(1, 1), (1, 1), (2, 3), (6, 1)]),
        *[
            ("conv2", 3, 3, 64),
            ("conv2", 2, 2, 3),
            ("Conv1", 1, 2, 64),
            ("other", 3, 4, 1),
        ],
        *[
            ("pool2", 8, 8, 64),
            ("pool2", 4, 4, 256),
            ("pool2", 1, 1, 384),
            ("out", 2, 1, 10),
        ],
        *[
            ("fc1", 1, 1, 384),
            ("fc1", 2, 3, 64),
            ("fc2", 1, 1, 192),
            ("fc2", 1, 1, 384),
        ],
    ]
    maps = [(*s, [rng.gauss(0, 30) for _ in range(math.prod(s[1:]))]) for s in shapes]
    edge_cases = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [NAN, -1.0, 2.0],
        [INF, -INF, -0.0],
        [0.0] * 3,
    ]
    maps += [
        ("input", 1, 1, 3, values) for values in [*edge_cases, [1e30, -1e30, 1e-30]]
    ]
    maps += [
        ("input", 0, 1, 3, []),
        ("input", -1, -1, 3, [1.0] * 3),
        ("input", 2**30, 2**30, 2**30, [1.0]),
    ]
    return [(map_id, None, *row) for map_id, row in enumerate(maps)]


def _make_training_runs() -> list[tuple]:
    run_configs = [
        ("conv_factorized", 0.05, 14120, 0.1, 0.004),
        ("mlp", 0.00015, None, NAN, 0.0005),
        ("conv_dropout", 0.05, 0, 0.1, NAN),
        (None, 0.05, 100, 0.0, 0.004),
        ("mlp", INF, None, None, None),
        ("MLP", None, 10, 0.5, 0.0),
        ("conv_basic", 0.1, -5, 0.5, INF),
        ("mlp", 0.1, 100, NAN, 0.01),
        *[("mlp", 0.1, 100, None, 0.01)] * 6,
    ]
    return [
        (run_id, preset, timestamp_at(run_id), *hyperparams)
        for run_id, (preset, *hyperparams) in enumerate(run_configs, 1)
    ]


def _sample_skewed_run_id(rng: random.Random) -> int:
    return rng.choice([1, rng.randrange(2, 17)])


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_run_history(rng: random.Random) -> list[tuple]:
    rows = [(0, 1, 0, 0, "train", "loss", 2.5, timestamp_at(0))]
    for entry_id in range(1, 3000):
        epoch = rng.randrange(14)
        step = 2500 * epoch + rng.choice([0, 100, 200])
        split = rng.choice(
            ["train", "validation", "validation", "test", "Validation", "train "]
        )
        metric = rng.choice(["accuracy", "accuracy", "loss", "Accuracy"])
        value = rng.choice(
            [None, NAN, INF, 0.0, *(5.0 * rng.randrange(epoch + 4) for _ in range(8))]
        )
        logged_at = timestamp_at(20 * rng.randrange(8))
        rows.append(
            (
                entry_id,
                _sample_skewed_run_id(rng),
                epoch,
                step,
                split,
                metric,
                value,
                logged_at,
            )
        )
    return _add_duplicates(rng, rows)


def _make_eval_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for score_id in range(1500):
        z = [rng.gauss(0, 3) for _ in range(10)]
        invalid = [
            None,
            [],
            z[:9],
            [*z, 0.0],
            *([v, *z[1:]] for v in (None, NAN, INF, -INF)),
        ]
        tied = [[1.5] * 10, [-1.0, -0.0, 0.0] + [-2.0] * 7, [float(v > 0) for v in z]]
        logits = rng.choice(
            [*invalid, *tied, [1000 * v for v in z], [v + 5000 for v in z], *[z] * 25]
        )
        group_key = (
            _sample_skewed_run_id(rng),
            rng.choice([0, 3]),
            rng.choice(["test", "test", "train", "Test"]),
        )
        image_id = rng.choice([3, rng.randrange(-5, 95), rng.randrange(-5, 95)])
        rows.append(
            (score_id, *group_key, image_id, logits, timestamp_at(rng.randrange(9000)))
        )
    return _add_duplicates(rng, rows)


def _make_parameter_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_value():
        return rng.choice([None, NAN, INF, 0.0, *(rng.gauss(0, 1) for _ in range(8))])

    tensors = ["fc1_w", "fc2_w", "out_w", "conv1_w", "conv4_w", "fc1_b", "FC1_W"]
    keys = [
        (_sample_skewed_run_id(rng), rng.choice(tensors), idx) for idx in range(400)
    ]
    params = [(*key, sample_value(), sample_value()) for key in keys[:380]]
    return {
        "run_params": params,
        "run_grads": _add_duplicates(rng, [(*k, sample_value()) for k in keys[20:]]),
    }
