"""Tests for CSV ingestion, output tables, model persistence and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col

from pixelmill import workspace
from pixelmill.networks.layers import Dense
from pixelmill.networks.network import InputSpec, Model, Network
from pixelmill.plans import ingestion, preparation
from pixelmill.sources import labeled_csv
from pixelmill.sources.catalog import load
from pixelmill.sources.models import load_model, save_model
from pixelmill.sources.tables import (
    TableWriteError,
    read_table,
    create_small_dataframe,
    write_table,
)
from tests import made_up
from tests.support import collect_column, collect_rows, spark_settings

TINY_NETWORK = Network("tiny", InputSpec((1, 1, 2)), (Dense("out", 3),))


def test_invalid_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    ingestion.read_labeled_csv(spark, awkward_dir, str(tmp_path))
    reasons = collect_column(
        read_table(spark, f"{tmp_path}/quarantine"), "reason", "file_name", "line_no"
    )
    blank = ["blank"]
    wrong_width = ["wrong_width"]
    bad_value = ["bad_value"]
    assert (
        reasons
        == 3 * blank + 2 * wrong_width + bad_value + 3 * wrong_width + 20 * bad_value
    )


def test_strict_mode_error_identifies_invalid_line(spark, awkward_dir):
    with pytest.raises(TableWriteError, match=r"é.csv line \d+ is invalid"):
        ingestion.read_labeled_csv(spark, awkward_dir, strict=True)


def test_raw_file_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "a+b c.csv": [
            "label,pixel0",
            *(made_up.make_csv_line(k % 10, k) + "\r" for k in range(60)),
        ],
        "é.csv": ["header", "", made_up.make_csv_line(7), "broken"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        rows = collect_rows(labeled_csv.read_csv_files(spark, str(tmp_path)), "line_id")
    assert [tuple(row.values()) for row in rows] == [
        (i, *line) for i, line in enumerate(expected, 1)
    ]
    assert ingestion.read_labeled_csv(spark, str(tmp_path)).count() == 61


def test_hidden_and_empty_csv_files_are_validated(spark, tmp_path):
    content = f"header\n{made_up.make_csv_line(1)}\r\nbroken"
    for name, text in {
        "a.csv": content,
        "_b c.csv": content,
        ".d.csv": content,
        "e.csv": "",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    audit_rows = ingestion.validate_csv_files(spark, str(tmp_path)).collect()
    assert {
        row.file_name: (row.n_lines, row.n_valid, row.first_bad_line)
        for row in audit_rows
    } == {
        **dict.fromkeys(["a.csv", "_b c.csv", ".d.csv"], (2, 1, 3)),
        "e.csv": (0, 0, None),
    }
    assert (
        labeled_csv.read_csv_files(
            spark, [f"{tmp_path}/a.csv", f"{tmp_path}/.d.csv"]
        ).count()
        == 6
    )


def test_reads_custom_csv_layout(spark):
    lines_df = create_small_dataframe(
        spark, [(1, "1.5|7|-2"), (2, "1|77|2")], "line_no bigint, line_text string"
    )
    layout = labeled_csv.CsvLayout(
        n_features=2, label_index=1, header=False, separator="|"
    )
    assert collect_rows(labeled_csv.read_labeled_csv(lines_df, layout)) == [
        {"line_no": 1, "label": 7, "features": [1.5, -2.0]}
    ]


def test_check_shape_quarantines_drops_or_raises_on_invalid_images(
    spark, awkward_dir, tmp_path
):
    valid_df = preparation.check_shape(
        spark, awkward_dir, str(tmp_path), on_error="drop"
    )
    assert collect_column(valid_df, "status") == ["ok"] * 83
    statuses = collect_column(
        read_table(spark, f"{tmp_path}/quarantine"), "status", "status"
    )
    assert statuses == ["missing"] + ["null_pixel"] * 3 + ["wrong_length"] * 3
    with pytest.raises(Exception, match="pixels must hold 3072 values"):
        preparation.check_shape(spark, awkward_dir, on_error="raise").count()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(TableWriteError):
        write_table(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), str(tmp_path)
        )
    assert read_table(spark, str(tmp_path)).count() == 3
    write_table(spark.range(5), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 5
    assert unrelated_file.read_text() == "kept"


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_model_save_load_round_trip_is_exact(spark, tmp_path, dtype):
    model = Model(TINY_NETWORK, np.random.default_rng(0).normal(size=9).astype(dtype))
    loaded_model = load_model(
        save_model(spark, model, str(tmp_path)), TINY_NETWORK, dtype
    )
    assert loaded_model.weights.tobytes() == model.weights.tobytes()


@pytest.mark.parametrize(
    "biases, message",
    [
        ([], "lacks"),
        ([([3], [0.0] * 3)] * 2, "twice"),
        ([([1, 3], [0.0] * 3)], "shape"),
        ([([3], [0.0] * 99)], "shape"),
        ([([3], [0.0, None, 0.0])], "not finite"),
    ],
)
def test_load_model_rejects_invalid_tensors(spark, biases, message):
    rows = [
        ("tiny", "out_w", [2, 3], [0.0] * 6),
        *(("tiny", "out_b", *bias) for bias in biases),
    ]
    tensors_df = create_small_dataframe(
        spark, rows, "model string, tensor string, shape array<int>, vals array<double>"
    )
    with pytest.raises(ValueError, match=message):
        load_model(tensors_df, TINY_NETWORK)


def test_scratch_folder_is_created_in_shared_folder_and_removed_on_exit(spark):
    with workspace.scratch_folder(spark) as scratch_dir:
        path = Path(scratch_dir.removeprefix("file:"))
        assert (
            scratch_dir.startswith(workspace.get_shared_folder(spark)) and path.is_dir()
        )
    assert not path.exists() and path.parent.exists()


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
