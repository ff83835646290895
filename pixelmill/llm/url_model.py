"""Score URLs by their log-likelihood ratio under Markov models of accepted and rejected URLs.

Witten-Bell smoothing gives a variable-order model: starting from the empty context, each longer context adjusts
the estimate according to its counts, and an unseen context leaves it unchanged. These adjustments are additive
in log space, so both models collapse into one table with a weight per n-gram, and a URL's score is the
sum of its n-gram weights. Everything runs as DataFrame operations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    left,
    lit,
    ln,
    log1p,
    regexp_extract_all,
    right,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    zeroifnull,
    zip_with,
)

from pixelmill import workspace
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import get_shuffle_partitions

MAX_ORDER = 4
FOLDS = 4

_START, _END = "\x02", "\x03"

# Both models back off to a uniform distribution over this many characters.
_ALPHABET = 256

# Fixed-point scale for weights. Integer sums are order-independent, so a task retry cannot change a score.
_UNIT = 1e-9

# One pair of models per held-out fold, plus a final pair trained on all folds.
_MODELS = [(fold, label) for fold in range(FOLDS + 1) for label in (True, False)]
_WEIGHTS = [f"without_{fold}" for fold in range(FOLDS + 1)]


def score_addresses(
    examples: DataFrame, max_order: int = MAX_ORDER, max_grams: int | None = None
) -> DataFrame:
    """Replace each ``address`` with its ``score``, training on the rows with a non-null ``label``.

    The score is the log-likelihood ratio per character, including the end marker.
    ``held_out_score`` comes from models trained without the row's ``fold``, a number below :data:`FOLDS`.
    ``key`` must uniquely identify each row.

    All n-grams are kept by default: the weights use a broadcast join when small and a shuffle join otherwise.
    Set ``max_grams`` to cap the model size; the rarest contexts are then pruned and treated as unseen.
    """
    # URLs are cheap to read but expensive to score, so input file size is a poor guide to the partition count.
    repartitioned = examples.repartition(
        get_shuffle_partitions(examples.sparkSession), "key"
    )
    ngram_stats = workspace.stage(
        _count_ngrams(repartitioned.filter(isnotnull("label")), max_order)
    )
    if max_grams is not None:
        ngram_stats = _keep_most_frequent(ngram_stats, max_grams)
    weights = workspace.stage(_compute_ngram_weights(ngram_stats, max_order))
    base_weights = weights.filter(col("gram") == "").select(_WEIGHTS).first() or [
        0
    ] * len(_WEIGHTS)

    def compute_score(fold: Column) -> Column:
        base_weight = get(
            array(*(lit(weight).cast("bigint") for weight in base_weights)), fold
        )
        return (
            zeroifnull(F.sum(get(array(*_WEIGHTS), fold))) / col("n_characters")
            + base_weight
        ) * _UNIT

    # Pad by one extra position: the window before the first character supplies that character's contexts.
    with_length = repartitioned.withColumn("n_characters", F.length("address") + 1)
    ngrams = _explode_suffixes(
        _explode_ngrams(with_length, max_order, padding=max_order + 1), max_order
    )
    return (
        lookup_join(ngrams, weights, ["gram"], "left")
        .groupBy(with_length.drop("address").columns)
        .agg(
            compute_score(lit(FOLDS)).alias("score"),
            compute_score(col("fold")).alias("held_out_score"),
        )
        .drop("n_characters")
    )


def _explode_ngrams(df: DataFrame, max_order: int, padding: int) -> DataFrame:
    sanitized = translate("address", _START + _END, "\N{REPLACEMENT CHARACTER}" * 2)
    padded = concat(lit(_START * padding), sanitized, lit(_END))
    ngrams = regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    return df.withColumn("gram", explode(ngrams)).drop("address")


def _explode_suffixes(ngrams: DataFrame, max_order: int) -> DataFrame:
    suffixes = (
        substring("gram", 1 + offset, max_order + 1) for offset in range(max_order + 1)
    )
    return ngrams.withColumn("gram", explode(array(*suffixes)))


def _count_ngrams(labelled: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams of every order; ``seen`` holds each model's counts for the n-gram and its ``context``."""
    count_cols = [f"n{model}" for model in range(len(_MODELS))]
    aggs = (
        count_if((col("label") == label) & (col("fold") != fold))
        for fold, label in _MODELS
    )
    longest = (
        _explode_ngrams(labelled, max_order, padding=max_order)
        .groupBy("gram")
        .agg(*aggs)
        .toDF("gram", *count_cols)
    )
    counts = (
        _explode_suffixes(longest, max_order)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    context_window = Window.partitionBy("context")

    def build_stats(name: str) -> Column:
        total = F.sum(name).over(context_window)
        n_distinct = count_if(col(name) > 0).over(context_window)
        return struct(
            col(name).alias("n"), total.alias("total"), n_distinct.alias("variety")
        )

    context_count = F.sum(col(count_cols[-2]) + col(count_cols[-1])).over(
        context_window
    )
    with_context = counts.withColumn("context", left("gram", F.length("gram") - 1))
    return with_context.select(
        "gram",
        "context",
        context_count.alias("context_uses"),
        array(*map(build_stats, count_cols)).alias("seen"),
    )


def _keep_most_frequent(ngram_stats: DataFrame, max_grams: int) -> DataFrame:
    """Prune the rarest contexts. Suffixes of a retained context are at least as frequent, so they are retained too."""
    top_counts = (
        ngram_stats.select("context_uses")
        .orderBy(desc("context_uses"))
        .limit(max_grams + 1)
    )
    n_rows, cutoff = top_counts.agg(count("*"), F.min("context_uses")).first()
    return ngram_stats.filter(
        col("context_uses") > (cutoff if n_rows > max_grams else 0)
    )


def _compute_ngram_weights(ngram_stats: DataFrame, max_order: int) -> DataFrame:
    """Sum each string's log backoff weight as a context and its last character's log-probability gain as an n-gram."""

    def interpolate(stats: Column, lower_prob: Column) -> Column:
        return coalesce(
            try_divide(
                stats["n"] + stats["variety"] * lower_prob,
                stats["total"] + stats["variety"],
            ),
            lower_prob,
        )

    def log_gain(stats: Column, lower_prob: Column) -> Column:
        return zeroifnull(log1p(try_divide(stats["n"], stats["variety"] * lower_prob)))

    def log_backoff(stats: Column) -> Column:
        return zeroifnull(
            ln(try_divide(stats["variety"], stats["total"] + stats["variety"]))
        )

    terms = [
        ngram_stats.select("context", transform("seen", log_backoff))
        .distinct()
        .toDF("gram", "terms")
    ]
    ngrams = ngram_stats.filter(F.length("gram") == 1).withColumn(
        "shorter", lit([1 / _ALPHABET] * len(_MODELS))
    )
    for length in range(1, max_order + 2):
        terms.append(ngrams.select("gram", zip_with("seen", "shorter", log_gain)))
        probs = ngrams.select("gram", zip_with("seen", "shorter", interpolate)).toDF(
            "suffix", "shorter"
        )
        next_order = ngram_stats.filter(F.length("gram") == length + 1).withColumn(
            "suffix", right("gram", lit(length))
        )
        ngrams = next_order.join(probs, "suffix")

    def sum_log_ratios(fold: int) -> Column:
        return F.sum(
            F.round((get("terms", 2 * fold) - get("terms", 2 * fold + 1)) / _UNIT).cast(
                "bigint"
            )
        )

    weight_cols = (
        sum_log_ratios(fold).alias(name) for fold, name in enumerate(_WEIGHTS)
    )
    return reduce(DataFrame.union, terms).groupBy("gram").agg(*weight_cols)
