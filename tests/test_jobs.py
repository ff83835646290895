"""Tests for the CLI and for empty-input handling in jobs that have no reference SQL."""

import uuid

import pytest

from pixelmill import cli, workspace
from pixelmill.sources.tables import read_table
from tests import made_up
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB

EMPTY_INPUT_ROW_COUNTS = {
    "init_truncated_normal": 1_755_712,
    "init_xavier": 468_224,
    "fit_mlp": 10,
    "fit_mlp_relu_output": 10,
    "sampled_accuracy": 1,
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in cli.discover_jobs().items()
        if job not in REFERENCE_SQL_BY_JOB
    ],
)
def test_jobs_handle_empty_tables_and_leave_cache_empty(spark, empty_dir, name):
    assert cli.discover_jobs()[name](
        spark, empty_dir
    ).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_report_is_printed_and_written(spark, run, small_dir, tmp_path, capsys):
    run("worst_errors", "--input", small_dir, "--output", tmp_path, "--top", 1)
    assert "margin" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/worst_errors").filter("place > 1").isEmpty()


def test_parser_accepts_lists_choices_and_aliases():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        "load_listed_batches --input x --train b a --strict".split()
    ).train == ["b", "a"]
    assert (
        parse_args(
            "retrain_best_run --input x --preset conv_dropout --l2 0.5".split()
        ).l2
        == 0.5
    )
    assert (
        parse_args("fit_slides_variant --input x".split()).job
        == "fit_binary_loss_variant"
    )


@pytest.mark.parametrize(
    "name",
    "read_image_batches prepare_image_sets merge_image_batches load_listed_batches append_image_sources "
    "stream_ingest_batches read_labeled_csv".split(),
)
def test_jobs_clean_up_staging_data(spark, small_dir, tmp_path, monkeypatch, name):
    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "a.csv").write_text(f"header\n{made_up.make_csv_line(1)}\n")
    (shared_dir := tmp_path / "shared").mkdir()
    monkeypatch.setattr(
        workspace,
        "new_folder",
        lambda _, purpose: f"{shared_dir}/{purpose}-{uuid.uuid4().hex}",
    )
    result_df = cli.discover_jobs()[name](
        spark, str(raw_dir) if "csv" in name else small_dir, str(tmp_path / "out")
    )
    assert result_df.count() > 0 and not any(shared_dir.iterdir())
