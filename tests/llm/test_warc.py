import gzip
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pixelmill import workspace
from pixelmill.llm import jobs, jobs_sql, tasks, warc
from pixelmill.llm.warc import RecordLocation
from tests.llm.texts import make_pages_df, generate_text
from tests.support import assert_same_rows, collect_rows, run_sql, shuffled_columns


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_texts", "no_texts"])
def test_records_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        jobs.archive_pages(spark, data_dir), run_sql(jobs_sql.ARCHIVE_RECORDS, data_dir)
    )


def test_duplicates_of_at_least_100_bytes_become_revisit_records(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [
        (5, large),
        (3, large),
        (3, large),
        (None, large),
        (1, small),
        (2, small),
        (8, None),
    ]
    pages_df = make_pages_df(spark, [(i, None, page) for i, page in rows]).withColumn(
        "digest", lit(0)
    )
    records = warc.read_warc(
        warc.write_warc(pages_df, str(tmp_path)), str(tmp_path)
    ).collect()
    assert Counter(
        (r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode())
        for r in records
    ) == {
        (3, "response", None, large): 2,
        (5, "revisit", 3, large): 1,
        (None, "revisit", 3, large): 1,
        (1, "response", None, small): 1,
        (2, "response", None, small): 1,
        (8, "response", None, ""): 1,
    }


def test_files_follow_warc_format_and_index_locates_each_record(spark, tmp_path):
    body = "<p>\r\n\r\nWARC/1.1\r\n" + generate_text(1)
    pages_df = make_pages_df(
        spark, [(1, "http://a.test/é\r\nX: y", body), (2, None, body)]
    ).coalesce(1)
    index_df = warc.write_warc(
        pages_df, str(tmp_path), captured_at=datetime(2020, 1, 2, tzinfo=timezone.utc)
    )
    index = collect_rows(index_df, "page_id")
    content = (tmp_path / "archives" / index[0]["file"]).read_bytes()
    response, revisit = (
        gzip.decompress(content[e["offset"] :][: e["length"]]).decode() for e in index
    )
    assert (
        sum(entry["length"] for entry in index) == len(content)
        and index[0]["url"] == "http://a.test/é\r\nX: y"
    )
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(f"\r\n\r\n{body}\r\n\r\n")
    assert (
        "WARC-Date: 2020-01-02T00:00:00Z\r\nWARC-Target-URI: http://a.test/%C3%A9%0D%0AX:%20y\r\n"
        in response
    )
    assert (
        re.search("WARC-Refers-To: (.*)", revisit)[1]
        == re.search("WARC-Record-ID: (.*)", response)[1]
    )
    assert "identical-payload-digest" in revisit and generate_text(1) not in revisit


def test_read_ignores_corruption_in_unselected_records(spark, tmp_path):
    rows = [(i, f"http://a.test/{i}", generate_text(i % 40)) for i in range(60)]
    warc.write_warc(make_pages_df(spark, rows), str(tmp_path), file_bytes=4000)
    index_df = warc.read_index(spark, str(tmp_path))
    assert index_df.select("file").distinct().count() > 6
    for entry in index_df.filter("page_id NOT IN (7, 20, 47)").collect():
        with open(tmp_path / "archives" / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))

    records = collect_rows(
        warc.read_warc(index_df.filter("page_id IN (20, 47)"), str(tmp_path)), "page_id"
    )
    assert [(r["page_id"], r["url"], r["payload"].decode()) for r in records] == [
        rows[20],
        rows[47],
    ]
    with pytest.raises(PythonException, match="damaged WARC record"):
        warc.read_warc(index_df.filter("page_id = 8"), str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges():
    a = RecordLocation("x", 0, 10)
    b = RecordLocation("x", 15, 10)
    c = RecordLocation("x", 31, 30)
    d = RecordLocation("x", 61, 30)
    e = RecordLocation("y", 95, 99)
    assert warc.coalesce_ranges([e, c, a, d, b], max_gap=5, max_bytes=50) == [
        [a, b],
        [c],
        [d],
        [e],
    ]
    assert warc.coalesce_ranges([e, c, a, d, b], max_gap=6) == [[a, b, c, d], [e]]


def test_failed_or_retried_task_leaves_committed_files_unchanged(tmp_path):
    def yield_then_fail():
        yield b"half"
        raise OSError("lost")

    name = tasks.write_atomically(tmp_path.as_uri(), "part", ".bin", [b"whole"])
    with pytest.raises(OSError):
        tasks.write_atomically(tmp_path.as_uri(), "part", ".bin", yield_then_fail())
    assert (
        tasks.write_atomically(tmp_path.as_uri(), "part", ".bin", [b"who", b"le"])
        == name
    )
    assert [path.read_bytes() for path in tmp_path.glob("part*")] == [b"whole"]
    assert tasks.write_atomically(tmp_path.as_uri(), "part", ".bin", [b"other"]) != name


def test_records_match_brute_force_without_shuffling_payloads(spark, tmp_path):
    rows = [
        (
            n * 37 % 200,
            f"http://a.test/{n}",
            "é" * (n * n % 61) if n % 3 else generate_text(0),
        )
        for n in range(200)
    ]
    staged_df = workspace.stage(make_pages_df(spark, rows))
    with shuffled_columns(spark) as shuffled:
        index_df = warc.write_warc(staged_df, str(tmp_path))
    assert "digest" in shuffled and not shuffled & {"payload", "html"}

    def make_expected_record(page_id, url, html):
        canonical_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = canonical_id != page_id and len(html.encode()) >= 100
        return (
            page_id,
            url,
            "revisit" if is_revisit else "response",
            canonical_id if is_revisit else None,
            html.encode(),
        )

    assert sorted(
        map(tuple, warc.read_warc(index_df, str(tmp_path)).collect())
    ) == sorted(make_expected_record(*row) for row in rows)
