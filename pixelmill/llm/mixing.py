"""Mix sources to target weights by allocating a token budget across a domain, language and source hierarchy.

The text is scanned once to count tokens and once to select documents, and is never sorted.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.functions.arrays import constant
from pixelmill.functions.draws import DEFAULT_SEED, random_key
from pixelmill.llm.corpus import WORD_PATTERN, null_to_empty
from pixelmill.operators.joins import lookup_join

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"

# Each source belongs to one domain, so these columns uniquely identify a leaf.
_LEAF_COLUMNS = ["lang", "source"]

# Sibling weights are scaled to integers whose sum fits in this many bits, which keeps budget allocation exact.
_WEIGHT_BITS = 58

# A prefix's cutoff is found by progressively refining the search over more bits of the 64-bit sort key.
_KEY_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: relative sibling weights at each level and the total token budget.

    Unlisted names get ``default_weight``, and sources without a domain belong to ``other``.
    A null language or source is treated as an empty string. Only weight ratios matter, and only a weight of
    zero excludes a branch. The budget is ``tokens`` or, if that is None, ``corpus_share`` of all tokens. Each leaf
    is read at most ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        values = (*weights, self.default_weight, self.corpus_share, self.tokens or 0)
        if not all(0 <= value < math.inf for value in values) or self.max_epochs < 1:
            raise ValueError(
                "weights and the budget must be finite and not negative, and max_epochs positive"
            )

    @classmethod
    def from_file(cls, path: str) -> "Recipe":
        """Load a recipe from a JSON file containing any subset of the fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def weights(self, level: str) -> Mapping[str, float]:
        return {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]


class Mixture:
    """A sample of documents selected according to a recipe.

    Each leaf orders its documents by a new seeded random key every epoch, and contributes the shortest prefix of
    that stream that meets its quota. Documents are never split, so a leaf exceeds its quota by less than one document.
    The token count defaults to the word count of the full, untruncated text. Pass ``n_tokens`` to use another count,
    such as :func:`~pixelmill.llm.token_counts.token_count`.

    The sort key is a hash of id and text, so duplicates on both within a leaf are selected or dropped together, and
    null ids need no special handling. Null or empty text has zero tokens and is selected if it falls within a prefix.
    Input with no rows or no tokens yields an empty mixture. Other columns have no effect, regardless of their names.
    """

    def __init__(
        self, docs_df: DataFrame, recipe: Recipe, n_tokens: Column | str | None = None
    ):
        self._docs, self._recipe = docs_df, recipe
        size = (
            regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
            if n_tokens is None
            else zeroifnull(n_tokens)
        )
        self._sizes = workspace.stage(
            docs_df.select(
                "doc_id", *_placement_columns(), size.cast("bigint").alias("n_tokens")
            )
        )
        leaves_df = self._sizes.groupBy(_LEAF_COLUMNS).agg(
            F.sum("n_tokens").alias("available")
        )
        with workspace.staging(docs_df.sparkSession) as keep:
            quotas_df = workspace.stage(
                allocate_quotas(workspace.stage(leaves_df), recipe)
            )
            self.plan = keep(self._with_prefix_ends(quotas_df))

    def selection(self) -> DataFrame:
        """Return one row per selected document and epoch.

        The columns are ``doc_id``, ``epoch``, ``domain``, ``lang``, ``source``, ``n_tokens`` and ``leaf_quota``.
        """
        selected_df = self._uses(self._sizes)
        return selected_df.select(
            "doc_id", "epoch", *LEVELS, "n_tokens", col("quota").alias("leaf_quota")
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every epoch in which it is selected."""
        return self._uses(
            self._docs.select(struct("*").alias("row"), *_placement_columns())
        ).select("row.*")

    def _uses(self, keyed_df: DataFrame) -> DataFrame:
        in_last_epoch = coalesce(self._last_epoch_key() <= col("last_key"), lit(False))
        n_epochs = col("full_epochs") + in_last_epoch.cast("int")
        epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
        return lookup_join(keyed_df, self.plan, _LEAF_COLUMNS).withColumn(
            "epoch", explode(epochs)
        )

    def _last_epoch_key(self) -> Column:
        return random_key(self._recipe.seed, "mixture", "full_epochs", "identity")

    def _with_prefix_ends(self, quotas_df: DataFrame) -> DataFrame:
        """Add each leaf's ``full_epochs`` and the ``last_key`` cutoff of its final partial epoch, if any.

        Token totals per key range identify the range containing the cutoff, and only that range is refined in the
        next pass. Regardless of leaf size, a task processes at most a few thousand totals per leaf.
        """
        plan_df = quotas_df.withColumn(
            "full_epochs", expr("quota div available").cast("int")
        )
        remainder = (col("quota") % col("available")).alias("wanted")
        cutoffs_df = plan_df.select(*_LEAF_COLUMNS, "full_epochs", remainder).filter(
            col("wanted") > 0
        )
        sort_key = self._last_epoch_key()
        in_range = lit(True)
        for shift in _KEY_SHIFTS:
            totals_df = (
                lookup_join(self._sizes, cutoffs_df, _LEAF_COLUMNS)
                .filter(in_range)
                .groupBy(
                    *_LEAF_COLUMNS,
                    "full_epochs",
                    "wanted",
                    shiftright(sort_key, shift).alias("last_key"),
                )
                .agg(F.sum("n_tokens").alias("tokens"))
            )
            prefix_sum = F.sum("tokens").over(
                Window.partitionBy(*_LEAF_COLUMNS).orderBy("last_key")
            ) - col("tokens")
            remaining_df = totals_df.withColumn("wanted", col("wanted") - prefix_sum)
            cutoffs_df = workspace.stage(
                remaining_df.filter(col("wanted").between(1, col("tokens"))).drop(
                    "tokens"
                )
            )
            in_range = shiftright(sort_key, shift) == col("last_key")
        return plan_df.join(
            cutoffs_df.select(*_LEAF_COLUMNS, "last_key"), _LEAF_COLUMNS, "left"
        )


def allocate_quotas(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Assign a ``domain`` and a ``quota`` to each leaf with available tokens and non-zero weights.

    ``leaves_df`` has ``lang``, ``source`` and ``available`` columns. Capacities are aggregated bottom-up and quotas
    are allocated top-down. A leaf's shortfall is therefore redistributed to its siblings first, and only to other
    languages, then other domains, once those are exhausted. The quotas sum exactly to the budget or the total
    capacity, whichever is smaller.
    """
    domain = _lookup_or_default(
        recipe.domain_of_source, "string", "source", OTHER_DOMAIN
    )
    eligible_df = leaves_df.withColumn("domain", domain).filter(
        least("available", *_weights(recipe).values()) > 0
    )
    budget = recipe.tokens
    if budget is None:
        budget = int(
            recipe.corpus_share
            * leaves_df.agg(zeroifnull(F.sum("available"))).first()[0]
        )

    parents_df = None
    for depth, (level, weight) in enumerate(_weights(recipe).items()):
        parent_cols = list(LEVELS[:depth])
        nodes_df = eligible_df.groupBy(*parent_cols, level).agg(
            F.sum("available").alias("available")
        )
        capacity = col("available") * recipe.max_epochs
        nodes_df = nodes_df.withColumns(
            {"capacity": capacity, "weight": _quantize_weight(weight, parent_cols)}
        )
        nodes_df = (
            nodes_df.join(parents_df, parent_cols)
            if parent_cols
            else nodes_df.withColumn("budget", lit(budget))
        )
        allocated_df = _allocate_budget(nodes_df, parent_cols, level)
        parents_df = allocated_df.select(
            *parent_cols, level, col("quota").alias("budget")
        )
    return allocated_df.select(*LEVELS, "available", "quota")


def _allocate_budget(
    nodes_df: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Allocate each parent's ``budget`` to its children in proportion to ``weight``, capped at their ``capacity``.

    Children are ordered by ascending capacity-to-weight ratio. A child is exhausted if its share of the remaining
    budget covers its capacity. The others split the remainder, rounding on running totals so that no tokens are lost.
    """
    capacity, weight, budget, exhausted = map(
        col, ("capacity", "weight", "budget", "exhausted")
    )
    window = Window.partitionBy(*parent_cols).orderBy(capacity / weight, level)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    sibling_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    budget_left = budget - F.sum(capacity).over(running_window) + capacity
    weight_left = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_df = nodes_df.withColumn(
        "exhausted",
        _decimal_product(capacity, weight_left)
        <= _decimal_product(budget_left, weight),
    )

    remainder = budget - F.sum(when(exhausted, capacity).otherwise(0)).over(
        sibling_window
    )
    uncapped_weight = F.sum(when(exhausted, 0).otherwise(weight))

    def prorate(running_weight: Column) -> Column:
        return call_function(
            "div",
            _decimal_product(remainder, running_weight),
            uncapped_weight.over(sibling_window),
        )

    share = prorate(uncapped_weight.over(running_window)) - prorate(
        uncapped_weight.over(running_window) - weight
    )
    return flagged_df.withColumn("quota", when(exhausted, capacity).otherwise(share))


def _placement_columns() -> list[Column]:
    doc_hash = xxhash64("doc_id", null_to_empty("text")).alias("identity")
    return [*(null_to_empty(name).alias(name) for name in _LEAF_COLUMNS), doc_hash]


def _weights(recipe: Recipe) -> dict[str, Column]:
    def build_weight_column(level: str) -> Column:
        configured_weights = {
            name: float(weight) for name, weight in recipe.weights(level).items()
        }
        return _lookup_or_default(
            configured_weights, "double", level, float(recipe.default_weight)
        )

    return {level: build_weight_column(level) for level in LEVELS}


def _quantize_weight(weight: Column, parent_cols: list[str]) -> Column:
    """Quantize weights to integers of at least 1, scaling by powers of two to preserve the ratios between siblings."""
    sibling_window = Window.partitionBy(*parent_cols)
    magnitude = F.pow(
        lit(2), least(floor(log2(F.max(weight).over(sibling_window))), lit(1023))
    )
    scale = F.pow(
        lit(2), _WEIGHT_BITS - 1 - ceil(log2(count("*").over(sibling_window)))
    )
    return greatest(floor(weight / magnitude * scale), lit(1))


def _lookup_or_default(
    table: Mapping, value_type: str, key_col: str, default: str | float
) -> Column:
    return coalesce(
        try_element_at(constant(dict(table), f"map<string,{value_type}>"), key_col),
        lit(default),
    )


def _decimal_product(tokens: Column, weight: Column) -> Column:
    return tokens.cast("decimal(19,0)") * weight.cast("decimal(18,0)")
