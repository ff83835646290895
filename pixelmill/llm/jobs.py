"""Jobs that run each operator on a directory containing the :mod:`pixelmill.llm.corpus` tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pixelmill.llm import (
    conversation_trie,
    decontamination,
    html_text,
    mixing,
    neighbours,
    quality,
    resampling,
    secret_scan,
    simhash,
    token_counts,
    token_shards,
    url_filter,
    warc,
)
from pixelmill.llm.corpus import load, null_to_empty
from pixelmill.plans.inputs import create_output_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Target 80% of the corpus, upweighting science and lower-resource languages.
_DOMAINS = {"web": range(10), "books": range(10, 15), "science": range(15, 20)}
RECIPE = mixing.Recipe(
    domain_of_source={
        f"src{n}": domain for domain, source_ids in _DOMAINS.items() for n in source_ids
    },
    domain_weights={"web": 5, "books": 2, "science": 3},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    source_weights={"src0": 2, "src15": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def extract_main_text(
    spark: SparkSession, data_dir: str, sigma: float = html_text.DEFAULT_SIGMA
) -> DataFrame:
    """Extract each page's article text, removing menus, ads, comments and markup."""
    extracted_df = html_text.extract_text(load(spark, data_dir, "pages"), sigma)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    recipe: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Select training documents for each epoch to meet the target domain, language and source weights.

    ``recipe`` is the path to a JSON file with the fields of a mixing recipe. Budgets are measured in words, or in
    tokens if ``tokenizer`` is given.
    """
    mix_recipe = mixing.Recipe.from_file(recipe) if recipe else RECIPE
    n_tokens = token_counts.token_count(spark, tokenizer) if tokenizer else None
    return mixing.Mixture(
        load(spark, data_dir, "documents"), mix_recipe, n_tokens
    ).selection()


def flag_benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    error_rate: float = decontamination.MatchTolerance.error_rate,
) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    docs_df = load(spark, data_dir, "documents")
    benchmark_df = load(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        docs_df, benchmark_df, decontamination.MatchTolerance(error_rate)
    )


def classify_urls(
    spark: SparkSession,
    data_dir: str,
    rules: str | None = None,
    labels: str | None = None,
    max_order: int = url_filter.MAX_ORDER,
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to labelled URLs.

    ``rules`` is an optional path to a Parquet table with ``rule`` and ``verdict`` columns. ``labels`` is an optional
    path to one with ``url`` and ``accepted`` columns.
    """
    url_rules = spark.read.parquet(rules) if rules else URL_RULES
    labels_df = spark.read.parquet(labels) if labels else None
    return url_filter.filter_urls(
        load(spark, data_dir, "pages"), url_rules, labels_df, max_order=max_order
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those exceeding the context length ``limit``."""
    return token_counts.count_tokens(
        load(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def scan_secrets(
    spark: SparkSession, data_dir: str, max_gap: int = secret_scan.MAX_GAP
) -> DataFrame:
    """Report the credentials in each document as ``kind:start:end`` spans, without exposing their values."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(load(spark, data_dir, "documents"), max_gap).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.STRONG),
        sha2(
            format_spans(F.filter("secrets", lambda span: ~span["linked"])), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def write_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write documents as token shards under ``<output>/tokens``, then read them back for a per-document summary."""
    output_dir = f"{create_output_folder(spark, output)}/tokens"
    return token_shards.write_and_read_back(
        load(spark, data_dir, "documents"), output_dir, tokenizer
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words, max_distance
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def assess_quality(
    spark: SparkSession,
    data_dir: str,
    max_lost_share: float = quality.QualityRules.max_lost_share,
) -> DataFrame:
    """Report whether each document passes the quality filters after removing menus, notices and junk lines."""
    rules = quality.QualityRules(max_lost_share=max_lost_share)
    return quality.assess_quality(load(spark, data_dir, "documents"), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
        "lost_share",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as indexed WARC files under ``<output>/warc``, then read them back for a per-page summary."""
    output_dir = f"{create_output_folder(spark, output)}/warc"
    index_df = warc.write_warc(load(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(index_df, output_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def find_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    recall: float = neighbours.DEFAULT_RECALL,
    partitions: int = neighbours.IndexSettings.partitions,
    sample_rows: int = neighbours.IndexSettings.sample_rows,
    partition_rows: int = neighbours.IndexSettings.partition_rows,
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    embeddings_df = load(spark, data_dir, "embeddings")
    settings = neighbours.IndexSettings(
        partitions, sample_rows, partition_rows=partition_rows
    )
    index = neighbours.PartitionIndex.build(embeddings_df, settings)
    return index.search(
        embeddings_df.filter(col("vec_id") % query_every == 0), k, recall=recall
    )


def resample_towards_benchmark(
    spark: SparkSession,
    data_dir: str,
    percent: int = 10,
    longest_run: int = resampling.NgramFeatures.longest,
    buckets: int = resampling.NgramFeatures.buckets,
    seed: int = resampling.SampleSettings.seed,
) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank those selected by weighted sampling."""
    docs_df = load(spark, data_dir, "documents")
    target_df = load(spark, data_dir, "benchmark")
    features = resampling.NgramFeatures(1, longest_run, buckets)
    settings = resampling.SampleSettings(Fraction(percent, 100), seed=seed)
    return resampling.rank_documents(docs_df, target_df, features, settings).drop(
        "text_hash"
    )


def build_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members and the tokens saved by sharing it."""
    return conversation_trie.PrefixTrie(load(spark, data_dir, "conversations")).nodes()
