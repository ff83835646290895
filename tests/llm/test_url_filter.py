import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from statistics import mean

import pytest
from pyspark.sql.functions import avg, col, isnotnull, lit, when

from pixelmill.llm import jobs, jobs_sql, url_filter, url_model
from pixelmill.sources.tables import create_small_dataframe
from tests.llm.texts import make_pages_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows, run_sql


def reference_log_likelihood(address: str, examples: list[str], order: int) -> float:
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[i - k : i] for k in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for contexts, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    log_likelihood = 0
    for contexts, character in extract_ngrams(address):
        probability = 1 / 256
        for counts in filter(None, map(next_char_counts.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(address) + 1)


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_pages_df(
        spark, [(i, url, None) for i, url in enumerate(urls)]
    ).withColumn("score", lit("mine"))
    return collect_rows(url_filter.filter_urls(pages_df, rules, **options), "page_id")


def test_parses_host_and_path_and_matches_rules(spark):
    expected = {
        "http://WWW.Example.ORG/en/12?x=/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://org/ES/://y": ("org", "/ES/://y", "org/", "allow"),
        "https://É.com/de/\nmore": ("É.com", "/de/\nmore", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.borg/": ("example.borg", "/", None),
        "http://example.org:80/": ("example.org:80", "/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    for row, values in zip(
        run_url_filter(spark, list(expected), jobs.URL_RULES),
        expected.values(),
        strict=True,
    ):
        assert tuple(row.values())[1 : 1 + len(values)] == values
        assert row["verdict"] in ("allow", "block")


@pytest.mark.parametrize("tables", ["medium_dir", "odd_texts"])
def test_rule_verdicts_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    actual_df = jobs.classify_urls(spark, data_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_rows(actual_df, run_sql(jobs_sql.URL_RULE_VERDICTS, data_dir))


@pytest.mark.parametrize("order", [0, 3])
def test_scores_match_brute_force(spark, order):
    positives = ["a.org/news", "b.org/new😀"]
    negatives = ["win.biz/$$$", "a.biz/win\n"]
    unlabelled = ["", "c.org/win", "😀😀"]
    groups = (positives, True), (negatives, False), (unlabelled, None)
    rows = [
        (address, label, fold)
        for group, label in groups
        for fold, address in enumerate(group)
    ]
    examples_df = create_small_dataframe(
        spark, rows, "key string, label boolean, fold int"
    ).withColumn("address", col("key"))
    scored_df = url_model.score_addresses(examples_df, order)
    assert get_physical_plan(scored_df).count("Exchange hashpartitioning") == 1

    def compute_expected_score(address, held_out_fold):
        training_sets = (
            [text for fold, text in enumerate(group) if fold != held_out_fold]
            for group in (positives, negatives)
        )
        positive_loglik, negative_loglik = (
            reference_log_likelihood(address, group, order) for group in training_sets
        )
        return pytest.approx(positive_loglik - negative_loglik, abs=1e-8)

    expected = {
        address: (
            compute_expected_score(address, None),
            compute_expected_score(address, fold),
        )
        for address, _, fold in rows
    }
    assert {
        row.key: (row.score, row.held_out_score) for row in scored_df.collect()
    } == expected


def test_model_backs_off_to_shorter_contexts_above_max_grams(spark):
    rows = [("abab", True, 0), ("bbba", False, 0)]
    examples_df = create_small_dataframe(
        spark, rows, "key string, label boolean, fold int"
    ).withColumn("address", col("key"))
    assert_same_rows(
        url_model.score_addresses(examples_df, 3, max_grams=4),
        url_model.score_addresses(examples_df, 0),
    )


def test_large_ngram_vocabulary_retains_all_contexts(spark):
    # Synthetic addresses covering every bigram of a 520-character alphabet.
    alphabet = [chr(0x4E00 + n) for n in range(520)]
    addresses = ["".join(first + second for second in alphabet) for first in alphabet]
    rows = [(address, n % 2 == 0, 0) for n, address in enumerate(addresses)]
    examples_df = create_small_dataframe(
        spark, rows, "key string, label boolean, fold int"
    ).withColumn("address", col("key"))
    positive_loglik, negative_loglik = (
        reference_log_likelihood(addresses[0], addresses[offset::2], 1)
        for offset in (0, 1)
    )
    scored_row = (
        url_model.score_addresses(examples_df, 1)
        .filter(col("key") == addresses[0])
        .first()
    )
    assert scored_row.score == pytest.approx(
        positive_loglik - negative_loglik, abs=1e-8
    )


def test_class_with_over_a_million_urls_is_not_downsampled(spark, monkeypatch):
    label_counts = {}

    def count_labels(examples, max_order):
        label_counts.update(examples.groupBy("label").count().collect())
        return examples.withColumns({"score": lit(0.0), "held_out_score": lit(0.0)})

    monkeypatch.setattr(url_filter, "score_addresses", count_labels)
    labels_df = spark.range(1_010_000).selectExpr(
        "concat('x://', id) url", "id >= 7 accepted"
    )
    run_url_filter(spark, [], {}, labels=labels_df)
    assert label_counts == {True: 1_009_993, False: 7}


def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ba", ""], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/y/x"]
    rules = [
        (rng.choice(hosts[:12]) + rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]

    def find_longest_match(host, path):
        matches = [
            (-len(rule), rule, verdict == "allow", verdict)
            for rule, verdict in rules
            if f".{host}".endswith("." + (domain := rule.split("/")[0]))
            and path.startswith(rule[len(domain) :])
        ]
        return min(matches)[1::2] if matches else None

    rules_df = create_small_dataframe(
        spark, [*rules, (None, "block")], "rule string, verdict string"
    )
    rows = run_url_filter(
        spark,
        [f"http://{host}{path}" for host, path in product(hosts, paths)],
        rules_df,
        max_order=0,
    )
    assert [
        row["rule"] is not None and (row["rule"], row["verdict"]) or None
        for row in rows
    ] == [find_longest_match(host, path) for host, path in product(hosts, paths)]
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], {"org/": "maybe"})


def test_rule_matching_avoids_cartesian_product_on_skewed_host(spark):
    # A Cartesian product of URLs and rules would take twenty billion comparisons.
    addresses_df = spark.range(200_000).selectExpr(
        "id key", "'docs.a.org' host", "concat('/', id, '/edit') path"
    )
    rules_df = spark.range(0, 200_000, 2).selectExpr(
        "concat('a.org/', id, '/') rule", "'block' verdict"
    )
    matched_df = url_filter._match_rules(addresses_df, rules_df)
    assert (
        tuple(
            matched_df.selectExpr(
                "count(*)", "count_if(rule = concat('a.org/', key, '/'))"
            ).first()
        )
        == (100_000,) * 2
    )


def test_calibrated_threshold_maximizes_balanced_accuracy(spark):
    rng = random.Random(0)
    rows = [(round(rng.gauss(n % 3 > 0, 1), 2) + 0.005, n % 3 > 0) for n in range(300)]

    def balanced_accuracy(threshold):
        return sum(
            mean(
                (score >= threshold) == label
                for score, accepted in rows
                if accepted == label
            )
            for label in (True, False)
        )

    calibrated = url_filter.calibrate_threshold(
        create_small_dataframe(spark, rows, "score double, accepted boolean")
    )
    assert balanced_accuracy(calibrated) == max(
        balanced_accuracy(mean(pair)) for pair in pairwise(sorted(dict(rows)))
    )


def test_threshold_calibration_weights_both_classes_equally(spark):
    def calibrate(rows):
        return url_filter.calibrate_threshold(
            create_small_dataframe(spark, rows, "score double, accepted boolean")
        )

    imbalanced_rows = [
        (-1.005, False),
        (-0.505, True),
        (-0.405, True),
        (0.205, False),
        *[(0.805, True)] * 8,
        (9.0, None),
    ]
    assert calibrate(imbalanced_rows) == pytest.approx(0.505)
    assert calibrate([(0.1, True), (0.5, True)]) is None and calibrate([]) is None


def test_model_generalizes_to_unseen_sites(spark):
    # Synthetic sites. Rules cover the first half of each class.
    rng = random.Random(0)
    words_by_verdict = {
        "allow": "library science history museum garden".split(),
        "block": "jackpot w1n bonus 777 cash".split(),
    }
    sites = [
        (f"{'-'.join(rng.sample(words, 2))}{n}.test", verdict, words)
        for n in range(200)
        for verdict, words in words_by_verdict.items()
    ]
    urls = [
        f"http://{host}/{rng.choice(words)}/{rng.randrange(999)}"
        for host, _, words in sites
    ]
    rows = run_url_filter(
        spark,
        urls + urls[-1:] * 50,
        {f"{host}/": verdict for host, verdict, _ in sites[:200]},
    )
    assert all(row["rule"] is None for row in rows[200:]) and len(rows) == 450
    assert (
        sum(row["verdict"] == site[1] for row, site in zip(rows[200:], sites[200:]))
        >= 196
    )

    labelled_urls = [
        (url, verdict == "allow") for url, (_, verdict, _) in zip(urls[:200], sites)
    ]
    labels_df = create_small_dataframe(
        spark, labelled_urls, "url string, accepted boolean"
    )
    rows = run_url_filter(spark, urls[200:], {}, labels=labels_df, max_examples=60)
    assert (
        sum(
            row["verdict"] == site[1]
            for row, site in zip(rows, sites[200:], strict=True)
        )
        >= 196
    )


def test_blocks_suspect_sites_and_allows_benign_sites(spark, data_root):
    unmatched_df = jobs.classify_urls(spark, str(data_root / "sf0.1")).filter(
        "rule IS NULL"
    )
    is_suspect = col("host").rlike("|".join(url_filter.SUSPECT_WORDS))
    is_blocked = col("verdict") == "block"
    block_rates = dict(
        unmatched_df.groupBy(is_suspect).agg(avg(is_blocked.cast("int"))).collect()
    )
    assert block_rates[True] > 0.95 and block_rates[False] < 0.02


def test_allows_urls_without_training_examples_of_both_classes(spark):
    rows = run_url_filter(
        spark, ["http://a.test/", "http://b.test/"], {}, suspect_words=()
    )
    assert [(row["verdict"], row["score"] > 0, row["threshold"]) for row in rows] == [
        ("allow", True, None)
    ] * 2
