"""Test that streaming output is independent of input order, micro-batch boundaries and interruptions."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pixelmill.networks.presets import CONV_FACTORIZED
from pixelmill.plans import inputs, live
from pixelmill.sources import catalog, tables
from pixelmill.sources.tables import create_small_dataframe
from pixelmill.streaming import images
from tests import made_up
from tests.support import collect_column


def stream_one_row_per_batch(spark, data_dir, table_name, rows):
    (data_dir / f"{table_name}.parquet").mkdir()
    for index, row in enumerate(rows):
        arrow_table = create_small_dataframe(
            spark, [row], catalog.SCHEMAS[table_name]
        ).toArrow()
        pq.write_table(
            arrow_table, data_dir / f"{table_name}.parquet" / f"{index}.parquet"
        )
    return catalog.load_stream(spark, str(data_dir), table_name, max_bytes_per_batch=1)


def test_compaction_removes_superseded_file_versions(spark, tmp_path):
    rows = [
        (
            k,
            "same name",
            made_up.timestamp_at(k),
            made_up.make_batch_file(made_up.generate_pixels([k]), [k]),
        )
        for k in range(8)
    ]
    file_stream = stream_one_row_per_batch(spark, tmp_path, "batch_files", rows)
    output_dir = str(tmp_path / "out")
    images.ingest_batches(file_stream, output_dir).awaitTermination()
    assert collect_column(images.read_current_images(spark, output_dir), "label") == [7]
    assert images.DECODED_IMAGES.read(spark, output_dir).count() == 2


def test_stream_broadcasts_model_once(spark, small_dir, tmp_path, monkeypatch):
    rows = [(k, "any", k, made_up.generate_pixels([k])[0], k, None) for k in range(3)]
    image_stream = stream_one_row_per_batch(spark, tmp_path, "images", rows)
    output_dir = str(tmp_path / "out")
    model = inputs.load_stored_model(spark, small_dir, CONV_FACTORIZED)
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )
    query = images.label_images(image_stream, model, output_dir)
    query.awaitTermination()
    assert (
        len(query.recentProgress)
        == images.PREDICTIONS.read(spark, output_dir).count()
        == 3
    )
    assert len(broadcast_values) == 1


def test_starting_stream_preserves_session_config(spark, small_dir):
    original_conf = spark.conf.getAll
    live.stream_loss_windows(spark, small_dir)
    assert spark.conf.getAll == original_conf
