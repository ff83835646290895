import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, when, xxhash64

from pixelmill.functions.draws import random_key
from pixelmill.llm import jobs
from pixelmill.llm.mixing import Mixture, Recipe, allocate_quotas
from pixelmill.sources.tables import create_small_dataframe
from tests.support import get_physical_plan, read_rows

DOMAINS = {"a": "web", "b": "web", "c": "books"}


def compute_quotas(spark, available: dict, recipe: Recipe) -> dict:
    rows = [(*leaf, n) for leaf, n in available.items()]
    leaves_df = create_small_dataframe(
        spark, rows, "lang string, source string, available bigint"
    )
    return {
        (row.lang, row.source): row.quota
        for row in allocate_quotas(leaves_df, recipe).collect()
    }


def reference_allocation(
    budget, capacities: dict[tuple, int], weights: list[dict], depth: int = 0
) -> dict:
    """Allocate the budget by weight at each level, repeatedly redistributing the excess from children at capacity."""
    if depth == 3:
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    allocated = Counter()
    child_capacity = {name: sum(child.values()) for name, child in children.items()}
    while (remaining := budget - sum(allocated.values())) and (
        unsaturated := [n for n in child_capacity if allocated[n] < child_capacity[n]]
    ):
        total_weight = sum(weights[depth][name] for name in unsaturated)
        for name in unsaturated:
            allocated[name] = min(
                child_capacity[name],
                allocated[name]
                + Fraction(remaining * weights[depth][name], total_weight),
            )
    child_allocations = (
        reference_allocation(allocated[name], child, weights, depth + 1)
        for name, child in children.items()
    )
    return {
        path: quota for leaves in child_allocations for path, quota in leaves.items()
    }


@pytest.mark.parametrize(
    ("en_a", "en_b", "de_a", "expected"),
    [
        (999, 999, 999, [100, 100, 200, 400]),
        (30, 999, 999, [30, 170, 200, 400]),
        (30, 50, 999, [30, 50, 320, 400]),
        (30, 50, 20, [30, 50, 20, 700]),
    ],
    ids=["plenty", "to the sibling", "to the other language", "to the other domain"],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, en_a, en_b, de_a, expected
):
    available = {
        ("en", "a"): en_a,
        ("en", "b"): en_b,
        ("de", "a"): de_a,
        ("en", "c"): 999,
    }
    assert compute_quotas(spark, available, Recipe(DOMAINS, tokens=800)) == dict(
        zip(available, expected)
    )


@pytest.mark.parametrize("share", [0, 0.3, 1.7, 5])
def test_quotas_match_reference_allocation(spark, share):
    rng = random.Random(1)
    domains = {f"s{n}": f"d{n % 3}" for n in range(12)}
    available = {
        (lang, source): rng.randint(1, 10 ** rng.randint(10, 13))
        for lang in "wxyz"
        for source in domains
    }
    weights = [
        {name: rng.randint(1, 9) for name in names}
        for names in (["d0", "d1", "d2"], "wxyz", domains)
    ]
    budget = int(share * sum(available.values()))
    quotas = compute_quotas(
        spark, available, Recipe(domains, *weights, corpus_share=share, max_epochs=2)
    )
    capacities = {
        (domains[source], lang, source): 2 * n
        for (lang, source), n in available.items()
    }
    assert sum(quotas.values()) == min(budget, sum(capacities.values()))
    for path, exact_quota in reference_allocation(budget, capacities, weights).items():
        assert (
            abs(quotas[path[1:]] - exact_quota) < 3
            and quotas[path[1:]] <= capacities[path]
        )


@pytest.mark.parametrize("scale", [1e-310, 1e-7, 1e12, 5e307])
def test_quotas_are_invariant_to_weight_scale(spark, scale):
    recipe = Recipe(source_weights={"a": 3 * scale, "b": scale}, tokens=4001)
    assert sorted(
        compute_quotas(spark, {("en", "a"): 9000, ("en", "b"): 9000}, recipe).values()
    ) in ([1000, 3001], [1001, 3000])


def test_source_with_tiny_weight_covers_sibling_shortfall(spark):
    recipe = Recipe(source_weights={"a": 1e30, "b": 1e-30}, tokens=500)
    assert compute_quotas(spark, {("en", "a"): 100, ("en", "b"): 900}, recipe) == {
        ("en", "a"): 100,
        ("en", "b"): 400,
    }


def test_quotas_use_tokenizer_counts_when_configured(
    spark, small_dir, tokenizer_path, library_ids
):
    token_counts = {
        doc["doc_id"]: len(library_ids(doc["text"]))
        for doc in read_rows(small_dir, "documents")
    }
    rows = jobs.mix_sources(spark, small_dir, tokenizer=tokenizer_path).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in rows)
    assert sum(
        {(row.lang, row.source): row.leaf_quota for row in rows}.values()
    ) == int(0.8 * sum(token_counts.values()))


def test_selects_shortest_prefix_that_meets_each_leaf_quota(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs_df = docs_df.withColumn(
        "source", when(col("doc_id") % 3 == 0, "src0").otherwise(col("source"))
    )
    mixture = Mixture(docs_df.repartition(5), jobs.RECIPE)
    doc_hash = xxhash64("doc_id", "text")
    sort_keys = array(
        *(
            random_key(jobs.RECIPE.seed, "mixture", lit(epoch), doc_hash)
            for epoch in range(2)
        )
    )
    candidates_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("keys", sort_keys).collect():
        for epoch, key in enumerate(row["keys"]):
            candidates_by_leaf[row.lang, row.source].append(
                (epoch, key, row.doc_id, len(row.text.split()))
            )

    expected = []
    for leaf in mixture.plan.collect():
        selected_tokens = 0
        for epoch, _, doc_id, n_tokens in sorted(
            candidates_by_leaf[leaf.lang, leaf.source]
        ):
            if selected_tokens < leaf.quota:
                expected.append((doc_id, epoch, n_tokens))
                selected_tokens += n_tokens
    assert {epoch for _, epoch, _ in expected} == {0, 1}
    assert sorted(
        map(tuple, mixture.selection().select("doc_id", "epoch", "n_tokens").collect())
    ) == sorted(expected)
    assert sorted(row.doc_id for row in mixture.documents().collect()) == sorted(
        record[0] for record in expected
    )


def test_sampling_depends_on_seed_and_avoids_shuffling_text(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    first_df, second_df = (
        Mixture(docs_df, replace(jobs.RECIPE, corpus_share=0.3, seed=s)).documents()
        for s in (1, 2)
    )
    assert {row.doc_id for row in first_df.collect()} != {
        row.doc_id for row in second_df.collect()
    }
    assert "Exchange hashpartitioning" not in get_physical_plan(first_df)


def test_handles_nulls_duplicates_zero_weights_and_precomputed_counts(spark):
    rows = [
        (None, "x", None, None, 4),
        (1, None, None, None, None),
        (2, "y", "en", "a", 2),
        (2, "y", "en", "a", 2),
    ]
    rows += [(3, "excluded", "en", "c", 9), (4, "", "de", "a", 0)]
    docs_df = create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, epoch bigint",
    )
    mixture = Mixture(
        docs_df,
        Recipe(DOMAINS, {"books": 0}, tokens=100, max_epochs=3),
        n_tokens="epoch",
    )
    assert Counter(map(tuple, mixture.documents().collect())) == Counter(rows[:4] * 3)


def test_recipe_loads_from_json_and_rejects_negative_weights(tmp_path):
    (tmp_path / "recipe.json").write_text('{"lang_weights": {"en": 2}, "tokens": 10}')
    assert Recipe.from_file(str(tmp_path / "recipe.json")) == Recipe(
        lang_weights={"en": 2}, tokens=10
    )
    with pytest.raises(ValueError):
        Recipe(source_weights={"a": -1})
