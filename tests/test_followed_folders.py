"""Tests for incremental ingestion from a watched directory of raw files. All files are synthetic."""

import codecs
import gzip
import math
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.operators import joins
from pixelmill.plans import live
from pixelmill.sources import files, labeled_csv
from pixelmill.sources.tables import read_table
from pixelmill.streaming import csv_examples, folders, images
from tests import made_up
from tests.support import assert_same_rows, collect_column, get_physical_plan


class InputFolder:
    """Test input directory that advances the modification time by one second for each file written."""

    def __init__(self, parent: Path):
        self.path = parent / "in box"
        self.output = str(parent / "output")
        self._time = 1_700_000_000
        self.path.mkdir()

    def put(self, contents: dict[str, bytes]) -> None:
        for name, content in contents.items():
            (self.path / name).parent.mkdir(parents=True, exist_ok=True)
            (self.path / name).write_bytes(content)
            self._time += 1
            os.utime(self.path / name, (self._time, self._time))

    def images(self, spark) -> list[tuple]:
        images_df = live.stream_ingest_batches(
            spark, str(self.path), self.output, shape=[1, 2, 1]
        )
        return sorted(map(tuple, images_df.drop("file_id").collect()))

    def examples(self, spark, **options):
        return live.stream_ingest_csv(
            spark, str(self.path), self.output, features=2, classes=12, **options
        )


@pytest.fixture
def inbox(tmp_path) -> InputFolder:
    return InputFolder(tmp_path)


def make_batch(*labels: int) -> bytes:
    return made_up.make_batch_file(
        np.array([[label, 100] for label in labels], np.uint8), list(labels)
    )


def assert_same_without_broadcast(read_fn, monkeypatch) -> None:
    """Assert that a read returns the same rows without a shuffle when the file list is too large to broadcast."""
    expected = read_fn().toArrow()
    monkeypatch.setattr(joins, "_row_bytes", lambda table: math.inf)
    actual_df = read_fn()
    assert "Exchange" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, expected)


def test_polling_creates_batch_only_when_files_change(spark, inbox, monkeypatch):
    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(
            (seconds, csv_examples.read_current_rows(spark, inbox.output).count())
        )
        next(events)()

    sleep_calls = []
    events = iter(
        [
            lambda: inbox.put({"a.csv": b"h\n1,2,3"}),
            lambda: None,
            (inbox.path / "a.csv").unlink,
        ]
    )
    monkeypatch.setattr(folders, "sleep", fake_sleep)
    with pytest.raises(StopIteration):
        inbox.examples(spark, interval="2 minutes")
    assert sleep_calls == [(120, 0), (120, 1), (120, 1), (120, 0)]
    assert collect_column(
        folders.CHANGES.read(spark, inbox.output), "length", "batch_id"
    ) == [7, None]


def test_rejects_output_inside_watched_directory(spark, inbox):
    with pytest.raises(ValueError, match="outside"):
        live.stream_ingest_csv(spark, str(inbox.path), f"{inbox.path}/output")


def test_hidden_file_is_split_across_tasks_and_matches_native_read(
    spark, inbox, monkeypatch
):
    content = codecs.BOM_UTF8 + "h\n\n1,é,3\r\n".encode() + b"7" * 70 + b"\n2,0,0\nlast"
    inbox.put(
        {
            "plain.csv": content,
            "_hidden.csv": content,
            "_packed.csv.gz": gzip.compress(content),
        }
    )
    monkeypatch.setattr(files, "_TASK_BYTES", 24)
    listing = files.list_files(spark, str(inbox.path))
    assert listing.skipped_pieces().count() == -(-len(content) // 24) + 1
    lines = labeled_csv.read_listed_lines(listing).orderBy("line_no").collect()
    for name in ("plain.csv", "_hidden.csv", "_packed.csv.gz"):
        assert [
            row.line_text for row in lines if row.file_name == name
        ] == content.decode("utf-8-sig").split("\n")


@settings(deadline=None)
@given(st.text("a\n\ré\ufeff", max_size=30), st.integers(1, 8))
def test_each_line_is_read_once_for_any_split_size(tmp_path_factory, text, split_size):
    path = tmp_path_factory.mktemp("pieces") / "lines"
    content = text.encode()
    path.write_bytes(content)
    splits = [
        files.open_lines(path.as_uri(), start, split_size, False)
        for start in range(0, len(content), split_size)
    ]
    assert [line for split in splits for line in split] == list(
        files.open_lines(path.as_uri(), 0, len(content), True)
    )
