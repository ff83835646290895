"""Rule-based quality filtering that removes low-quality lines, then applies document-level checks.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pixelmill.functions.arrays import let
from pixelmill.llm.corpus import WORD_PATTERN, null_to_empty, words

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_NOISY, _SEPARATORS = "#*$%&<>", "|»›•·"
_SYMBOL = r"[#*$%&|<>]"
_NOISE = rf"[{_NOISY}]|[!?]{{2}}"
_MENU_SEPARATOR = f"[{_SEPARATORS}]"
_SENTENCE_END = r"[。！？।؟]|[.!?…:][\"'”’»)\]]*(?:\s|$)"

# A line consisting only of one of these is a menu entry, with or without a full stop.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "share this",
)

# A sentence ending in one of these counts as a notice, along with the preceding sentence, which names the owner.
RIGHTS_FORMULAS = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

# Sentence prefix patterns for legal and technical notices in English, German, French and Spanish.
_LICENCE = r"[^.!?]{0,24}?\b(?:cc|creative commons|mit|apache|gnu|l?gpl|bsd|mozilla)\b"
_PHRASE_END = r"(?=\s*(?:[.!,|]|\z)| (?:and|und|et|y) )"
NOTICE_PREFIXES = (
    r"copyright (?:\(c\) ?)?\d{4}",
    rf"(?:(?:this|the) \w+ is )?(?:licensed|released|distributed) under {_LICENCE}",
    rf"(?:diese[rs]? \w+ (?:ist|steht) )?(?:lizenziert )?unter (?:der|einer) {_LICENCE}[^.!?]{{0,60}}?lizenz",
    rf"(?:ce(?:tte|t)? \S+ est )?(?:publiée? |distribuée? )?sous licence {_LICENCE}",
    rf"(?:est[ae] \S+ está )?(?:publicad[ao] |distribuid[ao] )?bajo (?:una |la )?licencia {_LICENCE}",
    r"(?:this|our) (?:web)?site uses cookies|we use cookies(?! as | in )",
    r"(?:wir|(?:diese|unsere) (?:web)?se?ite) (?:verwende[nt]|(?:be)?nutz(?:en|t)) cookies",
    r"(?:nous utilisons|(?:ce|notre) site(?: web)? utilise) des cookies",
    r"(?:utilizamos|usamos|(?:este|nuestro) sitio(?: web)? (?:utiliza|usa)) cookies",
    r"by (?:using|continuing|clicking)[^.!?]{0,80}? you (?:agree|accept|consent)",
    rf"(?:(?:read|see) our )?(?:(?:privacy|cookie) policy|terms of (?:use|service)){_PHRASE_END}",
    rf"(?:datenschutzerklärung|nutzungsbedingungen|politique de confidentialité|política de privacidad){_PHRASE_END}",
    r"(?:please |you (?:need to|must) )?enable javascript|(?:bitte )?aktivieren sie javascript",
    r"veuillez activer javascript|(?:por favor,? )?activ[ae] javascript",
    r"subscribe to our|abonnieren sie unsere|abonnez-vous à notre|suscríbete a nuestr",
    r"lorem ipsum dolor",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns for line-level and document-level checks."""

    max_noise_per_word: float = 0.5
    max_separators_per_word: float = 0.2
    min_notice_share: float = 0.4
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    rights_formulas: tuple[str, ...] = RIGHTS_FORMULAS
    notice_openings: tuple[str, ...] = NOTICE_PREFIXES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id`` and quality metrics for each input row. Other input columns are ignored.

    Full-text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur more than once) and
    ``base_failed`` (too few words, or too many repeated words).

    Cleaning results: ``n_<rule>_lines`` for each line rule, ``clean_text`` (the text without those lines),
    ``lost_share`` (the fraction of characters removed) and ``kept`` (true unless the base checks failed or too
    much text was removed).

    Blank lines pass every rule. Null text is treated as empty, so it fails the minimum word count. Texts and lines
    are never truncated, duplicate rows are assessed independently, and empty input gives empty output.
    """
    return docs_df.select(
        "doc_id", inline(array(_assess_text(null_to_empty("text"), rules)))
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass, including duplicates, with ``text`` cleaned and all other columns unchanged."""
    # Wrapping the assessment in a generator blocks predicate pushdown, which would evaluate it twice.
    assessment = explode(array(_assess_text(null_to_empty("text"), rules))).alias(
        "assessment"
    )
    passed_df = docs_df.select(struct("*").alias("row"), assessment).filter(
        "assessment.kept"
    )
    return passed_df.select(
        col("row").withField("text", col("assessment.clean_text")).alias("row")
    ).select("row.*")


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in :data:`LINE_RULES` that the line fails, or null if it passes them all.

    ``navigation``: a menu entry, or a list of items joined by separators. ``boilerplate``: notice sentences make up
    at least ``min_notice_share`` of the line, regardless of its length. ``punctuation``: the line has no
    sentence-ending punctuation, or too many symbols and doubled punctuation marks per word.
    """

    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        n_matches = regexp_count(line, lit(pattern))
        return let(
            n_matches,
            lambda n: (n > 0)
            & (n > max_per_word * regexp_count(line, lit(WORD_PATTERN))),
        )

    def meets_notice_threshold(notices: Column) -> Column:
        return (size(notices) > 0) & (
            length(array_join(notices, "")) >= rules.min_notice_share * length(line)
        )

    is_menu_entry = line.rlike(
        rf"(?iu)\A[ \t\r.!…]*+(?:{_any_of(map(re.escape, rules.menu_entries))})[ \t\r.!…]*+\z"
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu_entry, "navigation")
        .when(_is_plain(line, rules), when(~line.rlike(_SENTENCE_END), "punctuation"))
        .when(
            exceeds_density(_MENU_SEPARATOR, rules.max_separators_per_word),
            "navigation",
        )
        .when(
            let(
                regexp_extract_all(line, lit(_notice_pattern(rules)), 0),
                meets_notice_threshold,
            ),
            "boilerplate",
        )
        .when(
            ~line.rlike(_SENTENCE_END)
            | exceeds_density(_NOISE, rules.max_noise_per_word),
            "punctuation",
        )
    )


def _is_plain(line: Column, rules: QualityRules) -> Column:
    """Check that a line has no separators, noise or notice markers. This one-pass fast path covers nearly all prose."""
    rights_pattern = _any_of(map(re.escape, rules.rights_formulas))
    notice_pattern = (
        rf"(?ius:(?<=(?:{rights_pattern}).)|\s++{_notice_prefix_pattern(rules)})"
    )
    has_marker = concat(lit(". "), line).rlike(
        rf"[.!?©{_NOISY}{_SEPARATORS}](?:(?<![.!?])|[!?]|{notice_pattern})"
    )
    suffix = right(line, lit(max(map(len, rules.rights_formulas), default=0)))
    return ~(has_marker | suffix.rlike(rf"(?iu)(?:{rights_pattern})\z"))


def _notice_prefix_pattern(rules: QualityRules) -> str:
    return rf"[^\p{{L}}\d©.!?]*+(?:{_any_of(rules.notice_openings)})"


def _notice_pattern(rules: QualityRules) -> str:
    """Build a regex that matches a notice, starting at the end of the previous sentence.

    Whole sentences are skipped at once, so few match positions are tried.
    """
    rights_pattern = _any_of(map(re.escape, rules.rights_formulas))
    rights_notice_pattern = rf"(?:[^.!?]*+[.!?]++\s*+)??[^.!?]*+(?<={rights_pattern})"
    copyright_pattern = r"[^.!?©]*+©\s*+(?-i:[\d\p{Lu}])"
    prefix_pattern = _notice_prefix_pattern(rules)
    return rf"(?ius)(?:\A|[.!?]\s++)(?:{rights_notice_pattern}|{copyright_pattern}|{prefix_pattern}).*?(?=[.!?]\s|\z)"


def _any_of(patterns: Iterable[str]) -> str:
    return "|".join(patterns) or "(?!)"


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    def compute_metrics(parsed: Column) -> Column:
        lines = parsed["lines"]
        lines_with_words = F.filter(
            lines["text"], lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(parsed["words"]),
            "word_chars": length(array_join(parsed["words"], "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                lines_with_words,
                lambda items: size(items) - size(array_distinct(items)),
            ),
            "n_repeat_words": _count_repeated_words(parsed["words"]),
            **{
                f"n_{rule}_lines": _count_occurrences(lines["rule"], rule)
                for rule in LINE_RULES
            },
        }
        clean_text = array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        )
        return struct(
            *(n.cast("bigint").alias(name) for name, n in counts.items()),
            clean_text.alias("clean_text"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        removed_fraction = (length(text) - length(metrics["clean_text"])) / greatest(
            length(text), lit(1)
        )
        return (
            metrics.withField("base_failed", base_failed)
            .withField("lost_share", removed_fraction)
            .withField(
                "kept", ~base_failed & (removed_fraction <= rules.max_lost_share)
            )
        )

    parsed = struct(
        words(text).alias("words"),
        transform(split(text, "\n"), classify_line).alias("lines"),
    )
    return let(let(parsed, compute_metrics), apply_thresholds)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, so n words take O(n log n)."""
    n_trigrams = greatest(size(tokens) - 2, lit(0))
    shifted = (
        F.slice(tokens, 1 + offset, n_trigrams).alias(f"word{offset}")
        for offset in range(3)
    )
    hashes = transform(arrays_zip(*shifted), lambda trigram: xxhash64(trigram))

    def get_trigram(pos: Column) -> Column:
        trigram = concat_ws(" ", *(get(tokens, pos + offset) for offset in range(3)))
        return struct(trigram.alias("window"), pos.alias("at"))

    # Integers are much cheaper to sort, so prefilter trigrams on keys packing the hash (high bits) and position.
    packed_keys = transform(
        hashes, lambda trigram_hash, pos: shiftleft(trigram_hash, 32) + pos
    )
    candidates = _find_adjacent_duplicates(
        sort_array(packed_keys), lambda key: shiftright(key, 32)
    )
    trigrams = transform(
        candidates, lambda key: get_trigram(key.bitwiseAND(2**32 - 1).cast("int"))
    )
    starts = _find_adjacent_duplicates(
        sort_array(trigrams), lambda trigram: trigram["window"]
    )["at"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _find_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def select_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(get(items, i - 1)), key(get(items, i + 1))
            ),
        )

    return let(sorted_items, select_duplicates)


def _count_occurrences(values: Column, value: str) -> Column:
    return size(F.filter(values, lambda item: item == value))
