import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pixelmill.llm import decontamination, item_matcher, jobs
from pixelmill.llm.decontamination import MatchTolerance
from pixelmill.llm.item_matcher import Matcher, least_distance, word_hashes
from pixelmill.sources.tables import create_small_dataframe
from tests.llm.texts import (
    BENCHMARK_ITEM,
    LONG_TEXT,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_rows, collect_rows

WORDS = st.sampled_from("abc")


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def find_matches(matcher: Matcher, text: str) -> list[tuple]:
    return sorted(matcher.matches(word_hashes(text)))


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@given(st.lists(WORDS, min_size=1, max_size=80), st.lists(WORDS, max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("crowd", [0, 8])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=16), max_size=4),
    st.lists(WORDS, max_size=50),
    st.sampled_from([0, 0.3, 0.6]),
)
def test_matcher_finds_all_matches_within_max_edit_distance(
    crowd, items, text, error_rate
):
    matcher = Matcher.of(
        [(i, " ".join(item)) for i, item in enumerate(items)], error_rate
    )
    distances = [
        (i, reference_edit_distance(item, text), len(item))
        for i, item in enumerate(items)
    ]
    with patch.object(item_matcher, "_CROWD", crowd):
        assert find_matches(matcher, " ".join(text)) == [
            row for row in distances if row[1] <= int(error_rate * row[2])
        ]


def test_shared_prefix_does_not_trigger_verification_of_every_item():
    prefix = "Which of the following is true "
    matcher = Matcher.of(
        [(n, prefix + generate_text(n, 20)) for n in range(8000)], 0.25
    )
    # Corrupt every segment except the shared one, which takes the maximum number of allowed edits.
    corrupted = " ".join(
        "x" if i in (4, 8, 12, 16, 20, 24) else w
        for i, w in enumerate((prefix + generate_text(77, 20)).split())
    )
    with patch.object(
        item_matcher, "least_distance", wraps=least_distance
    ) as distance_spy:
        assert (
            find_matches(
                matcher, f"{generate_text(-9000)} {prefix} {generate_text(-9001)}"
            )
            == []
            and distance_spy.call_count < 5
        )
        assert (
            find_matches(matcher, f"{generate_text(-9000)} {corrupted}")
            == [(77, 6, 26)]
            and distance_spy.call_count < 10
        )


def test_flags_edited_items_up_to_max_edit_distance(spark):
    def replace_words(n: int) -> str:
        positions = set(random.Random(n).sample(range(40), n))
        return " ".join(
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM.split())
        )

    texts = [
        BENCHMARK_ITEM,
        f"{LONG_TEXT} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM.upper().replace(" ", " |\n"),
        replace_words(10),
        replace_words(11),
        generate_text(1),
        None,
        "",
    ]
    items = make_benchmark_df(
        spark, [(8, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM)]
    )
    flagged = decontamination.flag_contaminated(
        *map(with_clashing_columns, (documents(spark, texts), items))
    )
    assert [tuple(row.values())[1:] for row in collect_rows(flagged, "doc_id")] == (
        [(True, 2, 7, 0, 40)] * 3
        + [(True, 2, 7, 10, 40)]
        + [(False, 0, None, None, None)] * 4
    )


def test_short_items_match_with_full_edit_tolerance(spark):
    items = [
        (1, "Yes, it is."),
        (2, "?!"),
        (3, "日本の首都はどこですか"),
        (4, "a b c d e"),
        (5, "one two three four five six"),
    ]
    texts = [
        "yes it is",
        "問題：日本の首都はどこでしょうか。",
        "She said yes, it is a fine day.",
        "",
        "x a b c d e x",
    ]
    docs = documents(
        spark, [*texts, "x one two 3 four five six x", "x one 2 3 four five six x"]
    )

    def collect_leaks(tolerance):
        return sorted(
            map(
                tuple,
                decontamination.find_leaks(
                    docs, make_benchmark_df(spark, items), tolerance
                ).collect(),
            )
        )

    assert collect_leaks(MatchTolerance()) == [
        (0, 0, 1, 3),
        (1, 2, 3, 11),
        (2, 0, 1, 3),
        (4, 0, 4, 5),
        (5, 1, 5, 6),
    ]
    assert collect_leaks(MatchTolerance(min_words=6)) == [(1, 2, 3, 11), (5, 1, 5, 6)]


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    docs = documents(
        spark,
        [BENCHMARK_ITEM, "clean", BENCHMARK_ITEM, "fine", "fine", None],
        [1, 1, None, None, None, 2],
    )
    clean_docs = decontamination.drop_contaminated(
        docs.withColumn("row", lit(0)),
        make_benchmark_df(spark, [(None, BENCHMARK_ITEM)]),
    )
    expected = [(1, "clean", 0), (2, None, 0), (None, "fine", 0), (None, "fine", 0)]
    assert sorted(map(tuple, clean_docs.collect()), key=str) == expected


def test_multiple_item_blocks_find_same_leaks_in_single_scan(spark, small_dir):
    docs, items = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    single_block_leaks = decontamination.find_leaks(docs, items)
    assert single_block_leaks.count() > 0
    multi_block_leaks = decontamination.find_leaks(docs, items, block_bytes=1000)
    assert_same_rows(multi_block_leaks, single_block_leaks)
    for result in (
        multi_block_leaks,
        decontamination.drop_contaminated(docs, items),
        jobs.flag_benchmark_leaks(spark, small_dir),
    ):
        plan = get_physical_plan(result)
        assert (
            plan.count("FileScan") == plan.count("search(") == 1
            and "Exchange" not in plan
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    items = [normalize(item["text"]) for item in read_rows(medium_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_rows(medium_dir, "documents")
    }
    flagged = jobs.flag_benchmark_leaks(spark, medium_dir).filter("contaminated")
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {row.doc_id for row in flagged.collect()} == expected


def test_rejects_invalid_tolerance():
    with pytest.raises(ValueError):
        MatchTolerance(error_rate=1)
