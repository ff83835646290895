"""Classify URLs by host and path rules, falling back to a character language model when no rule matches.

Rules are joined to URLs on host suffixes, so the rule set can be arbitrarily large. For the model, see
:mod:`pixelmill.llm.url_model`. Everything runs as DataFrame operations.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from pixelmill import workspace
from pixelmill.functions.arrays import constant
from pixelmill.functions.draws import uniform
from pixelmill.llm.corpus import null_to_empty
from pixelmill.llm.url_model import FOLDS, MAX_ORDER, score_addresses
from pixelmill.operators.joins import lookup_join
from pixelmill.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharmacy, adult, spam and tracking sites.
SUSPECT_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Bin width of the score histogram used to calibrate the threshold.
_SCORE_STEP = 0.01


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    labels: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    max_order: int = MAX_ORDER,
    max_examples: int | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``threshold`` for each page.

    ``rules`` maps ``host/path`` to allow or block, or is a DataFrame of ``rule`` and ``verdict``. A rule matches
    URLs on its host or any subdomain by path prefix. The longest match takes precedence; ties are broken by name,
    then in favor of blocking. An unmatched URL is blocked if its score is below the threshold. If either class
    has too few examples, the threshold is null and unmatched URLs are allowed.

    ``labels`` is a DataFrame of ``url`` and ``accepted``; conflicting labels resolve to rejected. If it is omitted,
    labels are derived from the rules, and URLs with any of the ``suspect_words`` in their host are labelled rejected.
    The remaining URLs are then used as accepted training examples; otherwise a domain without rules would be
    represented only by its worst sites. The models train on all of these URLs unless ``max_examples`` is set, which
    samples about that many per class. The threshold is calibrated on out-of-fold scores for all labelled URLs,
    with folds grouped by host.

    A null URL, or one without ``://``, has an empty host and path and is scored normally. URLs are never
    truncated. Duplicate URLs count once in training, but every row gets a verdict. Other columns are ignored,
    and empty input returns no rows.
    """
    spark = pages.sparkSession
    if isinstance(rules, Mapping):
        rules = create_small_dataframe(
            spark, list(rules.items()), "rule string, verdict string"
        )

    with workspace.staging(spark) as stage_result:
        page_urls = workspace.stage(pages.select("page_id", *_url_columns()))
        all_urls = page_urls.select(
            "key", "host", "path", lit(None).cast("boolean").alias("accepted")
        )
        if labels is not None:
            all_urls = all_urls.unionByName(
                labels.select(*_url_columns(), col("accepted").cast("boolean"))
            )
        addresses = workspace.stage(
            all_urls.groupBy("key", "host", "path").agg(
                bool_and("accepted").alias("accepted")
            )
        )
        with_rules = lookup_join(
            addresses, workspace.stage(_match_rules(addresses, rules)), ["key"], "left"
        )
        if labels is None:
            is_suspect = arrays_overlap(
                split("host", "[^a-z]+"), constant(list(suspect_words), "array<string>")
            )
            with_rules = with_rules.withColumn(
                "accepted", (col("verdict") == ALLOW) & ~is_suspect
            )
        is_accepted_by_default = isnull("accepted") & (labels is None)
        labelled = workspace.stage(
            with_rules.withColumn("label", is_accepted_by_default | col("accepted"))
        )

        examples = (
            labelled if max_examples is None else _sample_labels(labelled, max_examples)
        )
        scored = workspace.stage(
            score_addresses(_prepare_examples(examples), max_order)
        )
        threshold = lit(
            calibrate_threshold(
                scored.select("accepted", col("held_out_score").alias("score"))
            )
        ).cast("double")
        verdict = coalesce(
            "verdict", when(col("score") < threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict")
        classified = lookup_join(
            page_urls, scored.select("key", "rule", verdict, "score"), ["key"]
        )
        return stage_result(classified.drop("key").withColumn("threshold", threshold))


def calibrate_threshold(scored: DataFrame) -> float | None:
    """Return the threshold with the best balanced accuracy on rows with a ``score`` and a non-null ``accepted``.

    Candidates are the midpoints between consecutive non-empty score bins, and ties go to the lowest. Returns None
    if either class is missing or no candidate beats chance. Scores are bounded, so the histogram has at most a
    few thousand rows.
    """
    histogram = (
        scored.filter(isnotnull("accepted"))
        .groupBy(floor(col("score") / _SCORE_STEP).alias("step"))
        .agg(
            count_if("accepted").alias("good"), count_if(~col("accepted")).alias("bad")
        )
    )
    running_window = Window.orderBy("step")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_cdf, rejected_cdf = (
        try_divide(F.sum(c).over(running_window), F.sum(c).over(full_window))
        for c in ("good", "bad")
    )
    midpoint = (col("step") + 1 + lead("step").over(running_window)) / 2 * _SCORE_STEP
    candidates = histogram.select(
        (rejected_cdf - accepted_cdf).alias("gain"), midpoint.alias("threshold")
    ).filter(col("gain") > 0)
    best = candidates.orderBy(desc("gain"), "threshold").first()
    return best and best.threshold


def _url_columns() -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [
        unhex(sha2(concat(host, path), 224)).alias("key"),
        host.alias("host"),
        path.alias("path"),
    ]


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``key`` that matches a rule.

    A site may have any number of rules. To avoid joining each address to all of them, addresses are truncated
    to the site's distinct rule lengths and the resulting prefixes are used as join keys.
    """
    site = substring_index("rule", "/", 1)
    site_rules = rules.filter(isnotnull("rule")).select(
        site.alias("site"), "rule", "verdict"
    )
    is_valid_verdict = null_to_empty("verdict").isin(ALLOW, BLOCK)
    max_depth, n_invalid = site_rules.agg(
        F.max(_count_host_labels("site")), count_if(~is_valid_verdict)
    ).first()
    if n_invalid:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    depths = explode(
        sequence(lit(1), least(_count_host_labels("host"), lit(max_depth or 1)))
    ).alias("depth")
    host_suffixes = addresses.select("*", depths).withColumn(
        "site", expr("substring_index(host, '.', -depth)")
    )
    rule_lengths = site_rules.select("site", length("rule").alias("length")).distinct()
    candidates = lookup_join(host_suffixes, rule_lengths, ["site"]).filter(
        col("length") <= length("site") + length("path")
    )
    prefixes = candidates.select(
        "key", left(concat("site", "path"), "length").alias("rule")
    )
    matches = lookup_join(
        prefixes, site_rules.select("rule", "verdict").distinct(), ["rule"]
    )
    precedence = struct(-length("rule"), "rule", col("verdict") == ALLOW, "verdict")
    return (
        matches.groupBy("key")
        .agg(F.min(precedence).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _prepare_examples(labelled: DataFrame) -> DataFrame:
    """Build the model input, assigning all addresses with the same host to the same fold."""
    fold = pmod(xxhash64("host"), lit(FOLDS)).cast("int")
    return labelled.withColumns({"address": concat("host", "path"), "fold": fold}).drop(
        "host", "path"
    )


def _sample_labels(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample about ``max_examples`` addresses per class by key, and set all other labels to null."""
    n_accepted, n_rejected = labelled.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    class_size = when(col("label"), n_accepted).otherwise(n_rejected)
    return labelled.withColumn(
        "label", when(uniform(col("key"), 0) * class_size < max_examples, col("label"))
    )


def _count_host_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
