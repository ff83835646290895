"""Tests for validating, decoding, preparing and merging pickled image batches."""

import pickle
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest

from pixelmill import workspace
from pixelmill.operators.file_lists import ListedFileError
from pixelmill.operators.images import merge_images
from pixelmill.plans import ingestion, live
from pixelmill.sources import batch_files
from pixelmill.sources.catalog import load
from pixelmill.sources.tables import (
    list_complete_versions,
    read_table,
    create_small_dataframe,
)
from tests import made_up
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    read_rows,
    collect_rows,
    shuffled_columns,
)
from tests.test_inert_pickle import verdict

BATCH_FILE_CASES = made_up.make_batch_file_cases()
VALID_CASES = [case for case in BATCH_FILE_CASES if case[4] == "ok"]
EXPECTED_IMAGES = [
    (file_id, shard_pos, name, pixels[shard_pos].tolist(), label)
    for file_id, name, _, _, _, pixels, labels in VALID_CASES
    for shard_pos, label in enumerate(labels)
]
REJECTION_REASONS = {case[0]: case[4] for case in BATCH_FILE_CASES if case[4] != "ok"}

# Synthetic denial-of-service payloads for the unpickler: dict keys that hang or overflow the stack when hashed,
# keys with colliding hashes, and arguments that are copied repeatedly.
DEEP_KEY = b")" + b"\x85" * 1_000_000
DOUBLING_KEY = b")" + b"2\x86" * 60
RESOURCE_EXHAUSTION_PAYLOADS = [
    b"\x80\x02}" + DEEP_KEY + b"K\x00s.",
    b"\x80\x02}" + DOUBLING_KEY + b"K\x00s.",
    b"\x80\x04(" + DOUBLING_KEY + b"\x91.",
    b"}" + b"".join(b"L%dL\nNs" % (k * (2**61 - 1)) for k in range(100_000)) + b".",
    b"cnumpy\ndtype\nq\x00("
    + b"N" * 100_000
    + b"tq\x01"
    + b"h\x00h\x01R" * 100_000
    + b".",
]


def read_quarantine_reasons(spark, output_dir) -> dict[int, str]:
    return {
        r["file_id"]: r["reason"]
        for r in collect_rows(read_table(spark, f"{output_dir}/quarantine"))
    }


def test_validation_reports_first_applicable_verdict(spark, awkward_dir):
    expected = [
        (file_id, name, outcome, len(payload or b""))
        + (
            (None, None)
            if labels is None
            else (len(labels), sum(k not in range(10) for k in labels))
        )
        for file_id, name, _, payload, outcome, _, labels in BATCH_FILE_CASES
    ]
    audit_rows = collect_rows(
        ingestion.validate_batch_files(spark, awkward_dir), "file_id"
    )
    assert [tuple(row.values()) for row in audit_rows] == expected


def test_malicious_payloads_do_not_execute_code_or_exhaust_memory(tmp_path):
    # These exploits are synthetic; at worst they would create an empty directory.
    marker = tmp_path / "made_by_payload"
    payloads = [
        b"cos\nmkdir\n" + made_up.plain((str(marker),)) + b"R.",
        b"\x80\x04\x8c\x02os\x8c\x05mkdir\x93" + made_up.plain((str(marker),)) + b"R.",
        b"(" + made_up.plain(str(marker)) + b"ios\nmkdir\n.",
        b"\x80\x02Nr\xff\xff\xff\x7f.",
        b"\x80\x04\x8e" + (2**50).to_bytes(8, "little") + b".",
        b"cnumpy\ndtype\nN" + made_up.plain({"arguments": ("u1",)}) + b"\x86b.",
    ]
    assert [verdict(payload) for payload in payloads] == ["unreadable"] * len(payloads)
    assert (
        verdict(b"cnumpy\nndarray\n" + made_up.plain(((2**40,), "O")) + b"R.")
        == "bad_fields"
    )
    assert not marker.exists()


@pytest.mark.filterwarnings("ignore:invalid escape sequence")
def test_corrupted_payloads_raise_only_validation_errors():
    # Fuzz the parser by overwriting one random byte per iteration.
    rng = random.Random(0)
    original = made_up.make_batch_file(np.zeros((1, 4), np.uint8), [1])
    verdicts = set()
    for _ in range(5000):
        corrupted = bytearray(original)
        corrupted[rng.randrange(len(original))] = rng.randrange(256)
        verdicts.add(verdict(bytes(corrupted)))
    assert verdicts == {"unreadable", "bad_fields", "bad_width"}


def test_decoded_images_match_pickled_data(spark, awkward_dir, tmp_path):
    decoded_df = ingestion.read_image_batches(spark, awkward_dir, str(tmp_path))
    assert [
        tuple(row.values()) for row in collect_rows(decoded_df, "file_id", "shard_pos")
    ] == EXPECTED_IMAGES
    assert_same_rows(read_table(spark, f"{tmp_path}/images"), decoded_df)
    assert read_quarantine_reasons(spark, tmp_path) == REJECTION_REASONS


def test_large_file_is_decoded_in_chunks(spark):
    pixels = np.arange(5000, dtype=np.uint16).view(np.uint8).reshape(-1, 2)
    files_df = create_small_dataframe(
        spark,
        [(1, made_up.make_batch_file(pixels, [3] * 5000))],
        "id int, payload binary",
    )
    decoded_df = batch_files.read_image_batches(files_df, width=2)
    assert collect_column(decoded_df, "pixels", "shard_pos") == pixels.tolist()


def test_accepts_raw_file_directory_as_input(spark, tmp_path):
    for _, name, _, payload, *_ in VALID_CASES[:2]:
        (tmp_path / name).write_bytes(payload)
    (tmp_path / "read me+é.html").write_text("<html>")
    audit_df = ingestion.validate_batch_files(spark, str(tmp_path))
    assert {row["file_name"]: row["verdict"] for row in collect_rows(audit_df)} == {
        "data_batch_10": "ok",
        "data_batch_9": "ok",
        "read me+é.html": "unreadable",
    }
    decoded_df = ingestion.read_image_batches(spark, str(tmp_path))
    assert collect_column(decoded_df, "pixels", "shard", "shard_pos") == [
        image[3] for image in EXPECTED_IMAGES[:8]
    ]


def test_prepared_splits_are_ordered_scaled_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    train_images = [
        image
        for file_id in (2, 5, 1, 3, 4)
        for image in EXPECTED_IMAGES
        if image[0] == file_id
    ]
    n_train = 904 * len(train_images) // 1000
    images_by_split = {
        "test": [
            image for image in EXPECTED_IMAGES if image[2].startswith("test_batch")
        ],
        "train": train_images[:n_train],
        "validation": train_images[n_train:],
    }
    expected = [
        (
            file_id,
            shard_pos,
            split,
            pos,
            (np.reshape(pixels, (3, -1)).T.ravel() / 255).astype(np.float32).tolist(),
            [int(label == k) for k in range(10)],
        )
        for split, images in images_by_split.items()
        for pos, (file_id, shard_pos, _, pixels, label) in enumerate(images)
    ]
    for _ in range(2):
        prepared_df = ingestion.prepare_image_sets(spark, awkward_dir, str(tmp_path))
    assert [
        tuple(row.values()) for row in collect_rows(prepared_df, "split", "pos")
    ] == expected
    assert read_table(spark, f"{tmp_path}/sets").count() == len(expected)
    latest_version_path = list_complete_versions(spark, f"{tmp_path}/sets")[1]
    assert spark.read.parquet(f"{latest_version_path}/split=train").count() == n_train


def test_merge_upserts_latest_records_and_is_idempotent(spark, awkward_dir, tmp_path):
    expected = {}
    for image in sorted(
        read_rows(awkward_dir, "images"), key=lambda row: row["image_id"]
    ):
        pixel_sum = (
            None if image["pixels"] is None else sum(filter(None, image["pixels"]))
        )
        expected[image["shard"], image["shard_pos"]] = (
            "kept",
            image["image_id"],
            image["label"],
            pixel_sum,
        )
    existing_keys = set(expected)
    modified_at_by_id = {case[0]: case[2] for case in VALID_CASES}
    for file_id, shard_pos, name, pixels, label in sorted(
        EXPECTED_IMAGES, key=lambda row: (modified_at_by_id[row[0]], row[0])
    ):
        action = "updated" if (name, shard_pos) in existing_keys else "inserted"
        expected[name, shard_pos] = (action, file_id, label, sum(pixels))

    report_rows = collect_rows(
        ingestion.merge_image_batches(spark, awkward_dir, str(tmp_path)),
        "shard",
        "shard_pos",
    )
    assert [tuple(row.values()) for row in report_rows] == [
        key + row for key, row in sorted(expected.items())
    ]
    assert read_quarantine_reasons(spark, tmp_path) == REJECTION_REASONS

    merged_df = read_table(spark, f"{tmp_path}/images")
    column_mapping = {"file_id": "source_id", "file_name": "shard"}
    files_df = load(spark, awkward_dir, "batch_files").withColumnsRenamed(
        column_mapping
    )
    remerged_df = merge_images(merged_df, batch_files.read_image_batches(files_df))
    assert_same_rows(remerged_df.drop("action"), merged_df.drop("action"))
    assert "hashpartitioning" not in get_physical_plan(remerged_df)


def test_all_valid_files_are_fully_decoded(spark, medium_dir):
    valid_files = collect_rows(
        ingestion.validate_batch_files(spark, medium_dir).filter("verdict = 'ok'")
    )
    payloads = {
        row["file_id"]: row["payload"] for row in read_rows(medium_dir, "batch_files")
    }
    decoded_rows = collect_rows(
        ingestion.read_image_batches(spark, medium_dir), "shard_pos"
    )
    assert valid_files
    for file in valid_files:
        images = [
            bytes(row["pixels"])
            for row in decoded_rows
            if row["file_id"] == file["file_id"]
        ]
        assert made_up.text(b"".join(images)) in payloads[file["file_id"]]


@pytest.mark.parametrize("attack", range(len(RESOURCE_EXHAUSTION_PAYLOADS)))
def test_resource_exhaustion_payloads_are_rejected_within_time_limit(attack):
    start = time.process_time()
    assert verdict(RESOURCE_EXHAUSTION_PAYLOADS[attack]) == "bad_fields"
    assert time.process_time() - start < 20


def test_malicious_files_are_quarantined_without_failing_job(
    spark, small_dir, tmp_path
):
    valid_with_extra_key = made_up.make_batch_file(
        made_up.generate_pixels([4]), [4], extra=DOUBLING_KEY + b"N"
    )
    payloads = [
        *RESOURCE_EXHAUSTION_PAYLOADS[:2],
        VALID_CASES[0][3],
        valid_with_extra_key,
    ]
    rows = [
        (k, f"file {k}", made_up.START_TIME, payload)
        for k, payload in enumerate(payloads)
    ]
    data_dir = made_up.write_tables(tmp_path, small_dir, {"batch_files": rows})
    audit_df = ingestion.validate_batch_files(spark, data_dir)
    assert collect_column(audit_df, "verdict", "file_id") == [
        "bad_fields",
        "bad_fields",
        "ok",
        "ok",
    ]
    for job in (ingestion.read_image_batches, live.stream_ingest_batches):
        decoded_df = job(spark, data_dir, f"{tmp_path}/{job.__name__}")
        assert collect_column(decoded_df, "file_id", "file_id") == [2] * 5 + [3]
        assert read_quarantine_reasons(spark, f"{tmp_path}/{job.__name__}") == {
            0: "bad_fields",
            1: "bad_fields",
        }


def test_decodes_full_size_file():
    pixels = np.random.default_rng(0).integers(0, 256, (10_000, 3072), np.uint8)
    labels = [7] * 10_000
    decoded = batch_files.parse_batch(made_up.make_batch_file(pixels, labels), 3072)
    assert (decoded[0][:] == pixels).all() and decoded[1].tolist() == labels


def test_no_file_in_directory_or_path_list_is_skipped(spark, tmp_path):
    (raw_dir := tmp_path / "raw [1]").mkdir()
    files = {
        "data_batch_1": VALID_CASES[0][3],
        "data_batch_2": b"",
        "_extra é": VALID_CASES[1][3],
        "_metadata": b"?",
    }
    for name, payload in files.items():
        (raw_dir / name).write_bytes(payload)
    audit_rows = (
        ingestion.validate_batch_files(spark, str(raw_dir))
        .select("file_name", "verdict")
        .collect()
    )
    assert sorted(map(tuple, audit_rows)) == sorted(
        zip(files, ["ok", "empty", "ok", "unreadable"])
    )
    decoded_df = ingestion.read_image_batches(spark, str(raw_dir), str(tmp_path))
    assert (
        collect_column(decoded_df, "shard", "shard")
        == ["_extra é"] * 3 + ["data_batch_1"] * 5
    )
    assert sorted(read_quarantine_reasons(spark, tmp_path).values()) == [
        "empty",
        "unreadable",
    ]

    assert (
        batch_files.read_batch_files(
            spark, [str(raw_dir / name) for name in files]
        ).count()
        == 4
    )
    with pytest.raises(FileNotFoundError, match="data_batch_3"):
        batch_files.read_batch_files(
            spark, [f"{raw_dir}/data_batch_1", f"{raw_dir}/data_batch_3"]
        )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.read_image_batches,
        ingestion.prepare_image_sets,
        ingestion.merge_image_batches,
        ingestion.load_listed_batches,
        ingestion.append_image_sources,
        live.stream_ingest_batches,
    ],
)
def test_each_payload_is_parsed_once(spark, small_dir, tmp_path, monkeypatch, job):
    rows = [
        VALID_CASES[0][:4],
        VALID_CASES[1][:4],
        (99, "data_batch_3", made_up.START_TIME, b"?"),
    ]
    data_dir = made_up.write_tables(tmp_path, small_dir, {"batch_files": rows})
    call_log_path = str(tmp_path / "tally")
    parse_batch = batch_files.parse_batch

    def parse_batch_spy(payload, width):
        with open(call_log_path, "a") as file:
            file.write("x")
        return parse_batch(payload, width)

    monkeypatch.setattr(batch_files, "parse_batch", parse_batch_spy)
    assert job(spark, data_dir).collect()
    assert (tmp_path / "tally").read_text() == "xxx"


def test_large_merge_does_not_shuffle_pixels(spark):
    def make_images(ids_df, source_id):
        columns = [
            "'s' shard",
            "id shard_pos",
            f"{source_id} source_id",
            "1 label",
            "array(id) pixels",
        ]
        return workspace.stage(
            ids_df.selectExpr(*columns, "timestamp_seconds(0) modified_at")
        )

    existing_df = make_images(spark.range(20_000), "id")
    incoming_df = make_images(spark.range(9_900, 20_050), "-1L")
    with shuffled_columns(spark) as shuffled:
        merged_df = workspace.stage(merge_images(existing_df, incoming_df))
    assert_same_rows(merged_df, merge_images(existing_df, incoming_df))
    assert "shard_pos" in shuffled and "pixels" not in shuffled


def test_listed_files_load_in_order_with_status_per_file(spark, small_dir, tmp_path):
    def make_valid_batch(*labels):
        return made_up.make_batch_file(
            np.full((len(labels), 3072), 2, np.uint8), list(labels)
        )

    input_files = [
        (1, "data_batch_10", 0, make_valid_batch(1, 2)),
        (2, "data_batch_9", 5, make_valid_batch(0)),
        (3, "data_batch_9", 5, make_valid_batch(3, -1, 4)),
        (4, "data_batch_9", 1, make_valid_batch(0)),
        (5, "data_batch_09", 0, make_valid_batch(5)),
        (6, "data_batch_2", 0, make_valid_batch(0)),
        (7, "data_batch_2", 1, b"cut"),
        (8, "data_batch_3", 0, None),
        (9, "test_batch", 0, make_valid_batch()),
        (10, "test_batch.b", 0, make_valid_batch(6)),
        (11, "scratch", 0, make_valid_batch(0)),
    ]
    tables = {
        "batch_files": [
            (file_id, name, made_up.timestamp_at(minute), payload)
            for file_id, name, minute, payload in input_files
        ],
        "images": [(1, "data_batch_1", 0), (2, "other", 0)],
    }
    data_dir = made_up.write_tables(tmp_path, small_dir, tables)
    output_dir = f"{tmp_path}/out"
    assert sorted(
        map(tuple, ingestion.load_listed_batches(spark, data_dir, output_dir).collect())
    ) == [
        ("data_batch_09", "train", 5, "loaded", 1, 6144, 0),
        ("data_batch_1", "train", None, "absent", None, None, None),
        ("data_batch_10", "train", 1, "loaded", 2, 12288, 4),
        ("data_batch_2", "train", 7, "unsound", None, None, None),
        ("data_batch_3", "train", 8, "empty", None, None, None),
        ("data_batch_9", "train", 3, "loaded", 3, 18432, 1),
        ("test_batch", "test", 9, "empty", None, None, None),
        ("test_batch.b", "test", 10, "loaded", 1, 6144, 0),
    ]
    split_rows = collect_rows(read_table(spark, f"{output_dir}/sets"), "split", "pos")
    assert [(row["pos"], row["label"]) for row in split_rows] == [
        (0, 6),
        *enumerate([5, 3, -1, 4, 1, 2]),
    ]
    assert all(row["pixels"] == [2] * 3072 for row in split_rows)
    with pytest.raises(ListedFileError, match="data_batch_2 is unsound"):
        ingestion.load_listed_batches(
            spark, data_dir, train=["scratch", "data_batch_2"], strict=True
        )


def test_path_list_order_is_preserved(spark, tmp_path):
    paths = [
        str(tmp_path / name) for name in ("z", "missing", "_hidden", "no bytes", "a*")
    ]
    for path, payload in zip(
        paths, [VALID_CASES[0][3], None, VALID_CASES[1][3], b"", VALID_CASES[2][3]]
    ):
        if payload is not None:
            Path(path).write_bytes(payload)
    report_df = ingestion.load_listed_batches(
        spark, str(tmp_path), train=paths, paths=True
    )
    actual = {row.file_name: (row.status, row.first_pos) for row in report_df.collect()}
    expected = [
        ("loaded", 0),
        ("absent", None),
        ("loaded", 5),
        ("empty", None),
        ("loaded", 8),
    ]
    assert actual == dict(zip(paths, expected))
    with pytest.raises(ListedFileError, match="missing is absent"):
        ingestion.load_listed_batches(
            spark, str(tmp_path), test=paths[1:2], paths=True, strict=True
        )


def test_sources_are_appended_without_interleaving(spark, awkward_dir, empty_dir):
    stored_images = sorted(
        (
            int(shard_match[1]),
            row["shard_pos"],
            row["image_id"],
            row["label"],
            row["pixels"],
        )
        for row in read_rows(awkward_dir, "images")
        if (shard_match := re.fullmatch("data_batch_([0-9]{1,18})", row["shard"]))
    )
    table_rows = [
        (0, image_id, shard_pos, label, pixels)
        for _, shard_pos, image_id, label, pixels in stored_images
    ]
    batch_rows = [
        (1, i[0], i[1], i[4], i[3])
        for file_id in (2, 5, 1, 3, 4)
        for i in EXPECTED_IMAGES
        if i[0] == file_id
    ]
    custom_sources = [f"images={empty_dir}", "batch_files"]
    for sources, expected in (
        (None, table_rows + batch_rows),
        (custom_sources, batch_rows),
    ):
        rows = collect_rows(
            ingestion.append_image_sources(spark, awkward_dir, sources=sources), "pos"
        )
        assert [tuple(row.values()) for row in rows] == [
            (pos, *row) for pos, row in enumerate(expected)
        ]
