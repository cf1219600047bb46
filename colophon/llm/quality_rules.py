"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Each threshold bounds a *measure* of a text: its length, or a ratio of its symbols, stop words,
lines or repeats. Measures are derived from *counts*. Compilation finds the required counts and
builds a single expression that tokenizes the text once, computes them and checks the bounds.
It needs no shuffle or UDF, and runs in O(n log n) time for a text of n words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.columns import let, named, text_or_empty, expand_struct

# Maps each measure to its (numerator, denominator) counts. Plain counts have no denominator.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

# The most common function words of each language.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

_WORD = r"[^\x20\x09-\x0D]+"
_BULLETS = ("- ", "* ", "• ")
_ELLIPSES = ("...", "…")


@dataclass(frozen=True)
class Threshold:
    """A text fails the rule ``name`` if its ``measure`` is below ``low`` or above ``high``.

    Bounds are inclusive. If ``langs`` is set, the rule applies only to those languages.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    langs: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(MEASURES)}"
            )
        if self.low is None and self.high is None:
            raise ValueError(f"the rule {self.name!r} has no bound")


# A text that fails any of these is unsuitable for training, regardless of language or content type.
BASE_THRESHOLDS = (
    Threshold("too_short", "words", low=50),
    Threshold("repeated_words", "repeated_word_share", high=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "mean_word_length", low=2.5, high=12),
    Threshold("symbols", "symbols_per_word", high=0.1),
    Threshold("capitals", "capital_share", high=0.3),
    Threshold("digits", "digit_share", high=0.3),
    Threshold("few_stop_words", "stop_word_share", low=0.05, langs=tuple(STOP_WORDS)),
    Threshold("repeated_lines", "repeated_line_share", high=0.5),
    Threshold("bullet_lines", "bullet_line_share", high=0.9),
    Threshold("ellipsis_lines", "ellipsis_line_share", high=0.3),
    Threshold("short_lines", "words_per_line", low=3),
)


def compile_thresholds(
    thresholds: Sequence[Threshold],
    text: Column,
    lang: Column,
    stop_words: Sequence[str],
) -> Column:
    """Build a struct of the required counts and measures, and the ``failed`` rule names."""
    measures = list(dict.fromkeys(threshold.measure for threshold in thresholds))
    count_names = list(
        dict.fromkeys(
            name for measure in measures for name in MEASURES[measure] if name
        )
    )

    def compute_counts(tokenized: Column) -> Column:
        counts = _counts(text, tokenized["words"], tokenized["lines"], stop_words)
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in count_names)
        )

    def evaluate_rules(counts: Column) -> Column:
        values = {
            measure: _compute_measure(counts, *MEASURES[measure])
            for measure in measures
        }
        violations = (
            F.when(
                _violates_threshold(threshold, values[threshold.measure], lang),
                threshold.name,
            )
            for threshold in thresholds
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        output_fields = (
            {name: counts[name] for name in count_names} | values | {"failed": failed}
        )
        return F.struct(*named(output_fields))

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts),
        evaluate_rules,
    )


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] | None = None,
    text_column: str = "text",
    lang_column: str | None = "lang",
) -> DataFrame:
    """Add each text's counts, measures, ``failed`` rules and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. Stop words default to all
    languages in ``STOP_WORDS`` and are matched case-sensitively as whole words.

    A null text is treated as empty. A ratio with a zero denominator is null and fails no rule.
    Language-specific rules are skipped if the language is null or ``lang_column`` is not set. Each
    row is evaluated independently on its full text, so duplicate rows get the same result. An empty
    input returns no rows.
    """
    if stop_words is None:
        stop_words = sorted(set().union(*STOP_WORDS.values()))
    lang = F.col(lang_column) if lang_column else F.lit(None).cast("string")
    compiled = compile_thresholds(
        thresholds, text_or_empty(text_column), lang, stop_words
    )
    return expand_struct(documents, compiled).withColumn("kept", F.size("failed") == 0)


def count_rejections_per_rule(rule_results: DataFrame) -> DataFrame:
    """Count the ``apply_quality_rules`` rows per failed ``rule``, and those failing only that rule."""
    return (
        rule_results.select(
            F.explode("failed").alias("rule"), (F.size("failed") == 1).alias("is_only")
        )
        .groupBy("rule")
        .agg(
            F.count("*").alias("n_failed"),
            F.count_if("is_only").alias("n_failed_alone"),
        )
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return F.regexp_count(text, F.lit(f"[{char_class}]"))

    def count_lines(
        predicate: Callable[[Column, str], Column], markers: Sequence[str]
    ) -> Column:
        def has_marker(line: Column) -> Column:
            return reduce(or_, (predicate(line, marker) for marker in markers))

        trimmed = F.transform(lines, lambda line: F.trim(F.replace(line, F.lit("\r"))))
        return F.size(F.filter(trimmed, has_marker))

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_lines(
            lambda line, marker: line.startswith(marker), _BULLETS
        ),
        "n_ellipsis_lines": count_lines(
            lambda line, marker: line.endswith(marker), _ELLIPSES
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def build_trigram(position: Column) -> Column:
        trigram = F.array_join(F.slice(words, position + 1, 3), " ")
        return F.struct(trigram.alias("window"), position.alias("place"))

    def get_matching_positions(left: Column, right: Column) -> Column:
        positions = (
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return F.when(left["window"] == right["window"], F.array(*positions))

    def count_covered_words(trigrams: Column) -> Column:
        matches = F.zip_with(
            trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_matching_positions
        )
        return F.size(F.array_distinct(F.flatten(F.array_compact(matches))))

    # Sorting makes equal trigrams adjacent. Prefilter by hash, as numbers sort far faster than text.
    candidates = let(
        F.transform(words, lambda word: F.xxhash64(word)), _find_duplicate_hash_windows
    )
    sorted_trigrams = F.sort_array(F.transform(candidates, build_trigram))
    return F.when(
        F.size(words) > 3, let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _find_duplicate_hash_windows(hashes: Column) -> Column:
    """Return the positions of trigrams with duplicate hashes, given the hash of each word.

    Each sort key packs 32 bits of the trigram hash in its high half and the position in its low half.
    """

    def build_sort_key(third: Column, position: Column) -> Column:
        first = F.get(hashes, position)
        second = F.get(hashes, position + 1)
        trigram_hash = (
            F.shiftleft(first, 2).bitwiseXOR(F.shiftleft(second, 1)).bitwiseXOR(third)
        )
        return F.shiftleft(trigram_hash, 32).bitwiseOR(position)

    def find_duplicates(keys: Column) -> Column:
        def has_duplicate(key: Column, index: Column) -> Column:
            prev_diff, next_diff = (
                key.bitwiseXOR(F.get(keys, index + step)) for step in (-1, 1)
            )
            return (F.shiftright(prev_diff, 32) == 0) | (
                F.shiftright(next_diff, 32) == 0
            )

        positions = F.transform(
            F.filter(keys, has_duplicate), lambda key: key.bitwiseAND(2**32 - 1)
        )
        return positions.cast("array<int>")

    return let(
        F.sort_array(F.transform(F.slice(hashes, 3, F.size(hashes)), build_sort_key)),
        find_duplicates,
    )


def _compute_measure(counts: Column, numerator: str, denominator: str | None) -> Column:
    return (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )


def _violates_threshold(threshold: Threshold, value: Column, lang: Column) -> Column:
    out_of_range = (value < F.lit(threshold.low)) | (value > F.lit(threshold.high))
    return (
        out_of_range
        if threshold.langs is None
        else out_of_range & lang.isin(*threshold.langs)
    )
