"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Words are runs of anything but ASCII white space. Nothing is shuffled and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.wide import evaluate_once
from prodrome.llm.documents import with_struct_fields
from prodrome.llm.texts import sanitized_text

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 5

# Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for on with as was be by at this are from have not".split(),
    *"der die das und den dem des zu mit von ist im nicht ein eine auf für sich als auch".split(),
    *"le la les de et un une du est en que qui dans pour pas sur au par avec ce".split(),
    *"el los las y del se por con no una para es al su lo como".split(),
)


@dataclass(frozen=True)
class Rule:
    """A text of at least ``from_words`` words fails if the measure is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, value: Column, n_words: Column) -> Column:
        is_outside = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return F.coalesce(is_outside & (n_words >= self.from_words), F.lit(False))


DEFAULT_RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.25),
    Rule("exclamations_per_word", most=0.5),
    Rule("stop_word_share", least=0.03, from_words=50),
    Rule("duplicate_line_share", most=0.75),
    Rule("repeated_word_share", most=0.2),
)

# What a rule can measure, besides the counts themselves: one count over another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts and the verdict on it. A null or empty text has only zeros and is not kept.

    - ``n_words``, ``word_chars`` (code points in words), ``n_stop_words``;
    - ``n_symbols`` (characters among ``#*$%&|<>``), ``n_exclamations``;
    - ``n_lines`` that have a word, and of those ``n_dup_lines`` that equal an earlier line;
    - ``n_repeat_words``: words within any five-word window that occurs twice or more;
    - ``base_failed``: there are fewer than ten words, or more than a fifth of them are so repeated;
    - ``failed_rules``: the measures of the broken rules. A ratio over zero breaks none;
    - ``kept``: neither the base test nor any rule failed.
    """
    return with_struct_fields(
        documents,
        evaluate_once(
            _compute_text_counts(stop_words),
            lambda counts: _evaluate_rules(counts, rules),
        ),
    )


def filter_by_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The documents, unchanged, that `apply_rules` marks as kept."""
    return documents.filter(
        evaluate_once(
            _compute_text_counts(stop_words),
            lambda counts: _evaluate_rules(counts, rules)["kept"],
        )
    )


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def measure(name: str) -> Column:
        return (
            F.try_divide(*(counts[count] for count in RATIOS[name]))
            if name in RATIOS
            else counts[name]
        )

    n_words = counts["n_words"]
    base_failed = (n_words < 10) | (100 * counts["n_repeat_words"] > 20 * n_words)
    broken = [
        F.when(rule.is_broken(measure(rule.measure), n_words), rule.measure)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*broken).cast("array<string>"))
    return (
        counts.withField("base_failed", base_failed)
        .withField("failed_rules", failed_rules)
        .withField("kept", ~base_failed & (F.size(failed_rules) == 0))
    )


def _compute_text_counts(stop_words: Sequence[str]) -> Column:
    def of_parts(text: Column, words: Column, lines: Column) -> Column:
        # Listing the usual spellings spares putting every word in lower case.
        spellings = sorted(
            {
                form
                for word in stop_words
                for form in (word, word.capitalize(), word.upper())
            }
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def of_text(text: Column) -> Column:
        words = F.array_remove(F.split(text, f"[{_SPACE}]"), "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        parts = F.struct(words.alias("words"), lines.alias("lines"))
        return evaluate_once(
            parts, lambda split: of_parts(text, split["words"], split["lines"])
        )

    return evaluate_once(sanitized_text(), of_text)


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        evaluate_once(windows, _count_words_in_duplicate_windows),
    ).otherwise(0)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """The number of words in windows that occur more than once. Only a text with such a window is sorted."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                *(F.get(ordered, place + step)["window"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def n_words_from(starts: Column) -> Column:
        # A window adds the words beyond the one before it. `least` passes over the null before the first.
        added = F.transform(
            starts,
            lambda start, nth: F.least(
                start - F.get(starts, nth - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, n_words: total + n_words)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    repeated = evaluate_once(F.sort_array(entries), repeated_starts)
    return F.when(has_repeat, evaluate_once(repeated, n_words_from)).otherwise(0)
