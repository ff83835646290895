import json
import weakref
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pixelmill.llm import grammar, jobs, token_counts, token_shards, vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_column, read_rows, collect_rows, spark_settings

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\xa0.,!'\x1c",
        "the",
        "Ünd",
        "İ",
        "ſ",
        "'s",
        "42",
        "<|endoftext|>",
        "\N{COMBINING TILDE}",
        "n",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def tools(tokenizer_path):
    definition = vocabulary.read_tokenizer(tokenizer_path)
    return token_counts.TokenCounter(definition), token_shards.Encoder(definition)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        token_counts.count_after_merging(
            list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
        )
        == 2
    )
    assert (
        token_counts.count_after_merging(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1})
        == 1
    )
    assert (
        token_counts.count_after_merging(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1})
        == 2
    )
    assert token_counts.count_after_merging([], {}) == 0


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_tokenization_matches_library(tools, library_ids, texts):
    counter, encoder = tools
    column = pa.array(texts, pa.string())
    assert counter.count(column).tolist() == [len(library_ids(text)) for text in texts]
    _, ids = encoder.encode(
        pa.record_batch(
            {"doc_id": pa.array(range(len(texts)), pa.int64()), "text": column}
        ),
        1,
    )
    assert ids.tolist() == [i for text in texts for i in (*library_ids(text), 1)]


def test_plain_word_pre_tokenizer_matches_library_or_returns_none(tokenizer_path):
    tokenizer = vocabulary.build_tokenizer(vocabulary.read_tokenizer(tokenizer_path))
    pre_tokenizer = vocabulary.PlainWordPreTokenizer(tokenizer)
    assert pre_tokenizer.pre_tokens("Größe?!") == vocabulary.pre_tokens(
        tokenizer, "Größe?!"
    )
    assert (
        pre_tokenizer.pre_tokens("it's") is None
        and pre_tokenizer.pre_tokens("İzmir") is None
    )


def test_counts_stay_correct_after_cache_eviction(tools, library_ids, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 100)
    for texts in (
        [generate_text(1), generate_text(2)],
        [generate_text(2), generate_text(3)],
        [generate_text(1)],
    ):
        assert tools[0].count(pa.array(texts)).tolist() == [
            len(library_ids(text)) for text in texts
        ]


def test_token_counts_match_library(spark, small_dir, tokenizer_path, library_ids):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in read_rows(small_dir, "documents")]
    counts_df = token_counts.count_tokens(
        documents(spark, texts).withColumn("n_tokens", lit("old")), tokenizer_path
    )
    assert counts_df.columns == ["doc_id", "text", "n_tokens"]
    assert collect_column(counts_df, "n_tokens", "doc_id") == [
        len(library_ids(text)) for text in texts
    ]


def test_job_reports_sizes_and_flags_documents_over_limit(spark, odd_texts):
    rows = collect_rows(jobs.count_tokens(spark, odd_texts, limit=2), "doc_id")[
        : len(EDGE_CASE_TEXTS)
    ]
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    assert [(row["n_tokens"], row["over_limit"]) for row in rows[:5]] == [
        (0, False)
    ] * 3 + [(1, False), (2, False)]
    assert rows[5]["over_limit"]


def test_rejects_tokenizer_with_byte_fallback(spark, tmp_path):
    definition = json.loads(vocabulary.read_tokenizer())
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte_fallback"):
        token_counts.count_tokens(documents(spark, ["a"]), str(tmp_path / "other.json"))


def make_shard(ids) -> grammar.Shard:
    return grammar.Shard(pa.BufferReader(grammar.compress(np.array(ids, np.uint32))))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 7, 70_000]), max_size=5),
            st.integers(1, 300),
        )
    ),
    st.data(),
)
def test_compressed_shard_decodes_any_range(runs, data):
    ids = [i for phrase, repeats in runs for i in phrase * repeats]
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    shard = make_shard(ids)
    assert shard.read(0, len(ids)).tolist() == ids
    assert shard.read(start, stop).tolist() == ids[start:stop]


def test_nested_rules_compress_repeated_sequence():
    ids = np.tile(np.arange(50, dtype=np.uint32), 2000)
    assert len(grammar.compress(ids)) < 1000


@pytest.mark.parametrize("alphabet", [2, 30, 3000])
def test_compression_leaves_no_frequent_pairs(alphabet):
    rng = np.random.default_rng(alphabet)
    passages = [rng.integers(0, alphabet, rng.integers(1, 300)) for _ in range(150)]
    ids = np.concatenate(
        [passages[n % 150] for n in rng.zipf(1.2, 900)]
        + [rng.integers(0, alphabet, 50_000)]
    )
    shard = make_shard(ids)
    pair_counts, last_end = Counter(), Counter()
    for position, pair in enumerate(
        pairwise(shard._numbers(shard._sequence_at, shard._n_sequence, shard._width))
    ):
        if position >= last_end[pair]:
            pair_counts[pair], last_end[pair] = pair_counts[pair] + 1, position + 2
    assert max(pair_counts.values()) < 5 and (shard.read(0, len(ids)) == ids).all()


def test_long_repeated_sequence_compresses_in_few_passes(monkeypatch):
    passes, replace_pairs = [], grammar._replace_pairs
    monkeypatch.setattr(
        grammar,
        "_replace_pairs",
        lambda *args: passes.append(1) or replace_pairs(*args),
    )
    assert (
        make_shard(np.tile(np.arange(40_000), 5))._n_sequence == 5 and len(passes) < 50
    )


def test_random_access_reads_with_large_alphabet():
    rng = np.random.default_rng(0)
    ids = np.concatenate([rng.permutation(90_000), rng.integers(0, 20, 50_000)])
    shard = make_shard(ids)
    assert shard.n_rules > 0
    for start in (0, 255, 256, 89_990, 139_000):
        assert (shard.read(start, start + 1000) == ids[start : start + 1000]).all()


def test_rejects_corrupt_shards_and_out_of_bounds_reads():
    content = grammar.compress(np.arange(1000, dtype=np.uint32))
    with pytest.raises(ValueError, match="not a token shard"):
        grammar.Shard(pa.BufferReader(content[1:]))
    with pytest.raises(ValueError, match="cut short"):
        grammar.Shard(pa.BufferReader(content[:-1])).read(0, 1000)
    with pytest.raises(IndexError):
        grammar.Shard(pa.BufferReader(content)).read(5, 1001)


def test_shards_round_trip_in_id_order(
    spark, small_dir, tmp_path, tokenizer_path, library_ids
):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in read_rows(small_dir, "documents")]
    output_dir = str(tmp_path / "with space")
    doc_ids = [7 * i - 100 for i in range(len(texts))]
    docs_df = documents(spark, texts, doc_ids)
    manifest_df = token_shards.write_token_shards(
        docs_df, output_dir, tokenizer_path, shard_tokens=20_000
    )
    expected = [[*library_ids(text), 1] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    rows = [
        dict(doc_id=i, start=offset, n_tokens=len(ids), ids=ids)
        for i, offset, ids in zip(doc_ids, offsets, expected)
    ]
    assert (
        collect_rows(token_shards.read_token_shards(spark, output_dir), "doc_id")
        == rows
    )
    assert (
        collect_rows(
            token_shards.read_token_shards(
                spark, output_dir, (doc_ids[40], doc_ids[90] + 1)
            ),
            "doc_id",
        )
        == rows[40:91]
    )

    files = collect_rows(manifest_df, "start")
    assert len(files) > 5 and [f["file"] for f in files] == sorted(
        p.name for p in Path(output_dir, "shards").iterdir()
    )
    assert sum(f["n_bytes"] for f in files) < 2 * sum(f["n_tokens"] for f in files)


def test_sorts_null_ids_first_and_preserves_duplicates(
    spark, tmp_path, tokenizer_path, library_ids
):
    docs_df = documents(spark, ["b c", "a", "b c", None], [5, None, 5, 0])
    stored_df = token_shards.write_and_read_back(docs_df, str(tmp_path), tokenizer_path)
    checksums = [
        zlib.crc32(np.array([*library_ids(t), 1], "<u4"))
        for t in ("a", None, "b c", "b c")
    ]
    assert [tuple(row.values()) for row in collect_rows(stored_df, "start")] == list(
        zip([None, 0, 5, 5], [0, 2, 3, 6], [2, 1, 3, 3], checksums)
    )


def test_training_order_puts_duplicates_in_separate_epochs(spark, tmp_path):
    doc_ids = [*range(60), *range(20), *range(5), None, None]
    token_shards.write_token_shards(
        documents(spark, [f"text {i}" for i in doc_ids], doc_ids), str(tmp_path)
    )
    order, same_seed_order, other_seed_order = (
        [
            (row.epoch, row.doc_id)
            for row in token_shards.read_in_training_order(
                spark, str(tmp_path), seed
            ).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert [epoch for epoch, _ in order] == [0] * 61 + [1] * 21 + [
        2
    ] * 5 and order == same_seed_order != other_seed_order
    assert (
        set(order)
        == set(other_seed_order)
        == {(doc_ids[:i].count(doc_id), doc_id) for i, doc_id in enumerate(doc_ids)}
    )


def test_write_overwrites_existing_shards(spark, tmp_path):
    for texts in (["old", "rows"], ["new"], ["new"]):
        token_shards.write_token_shards(documents(spark, texts), str(tmp_path))
    assert token_shards.read_token_shards(spark, str(tmp_path)).count() == 1


def test_skewed_duplicates_are_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(4000, numPartitions=4).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert token_shards.write_token_shards(skewed_df, str(tmp_path)).count() == 4
    assert collect_column(
        token_shards.read_token_shards(spark, str(tmp_path)), "start", "start"
    ) == list(range(0, 8000, 2))


def test_unreferenced_encoder_is_freed_immediately(tokenizer_path):
    encoder_ref = weakref.ref(
        token_shards.Encoder(vocabulary.read_tokenizer(tokenizer_path))
    )
    assert encoder_ref() is None
