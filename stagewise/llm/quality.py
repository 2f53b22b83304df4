"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on the executors. The work per document grows with its length times the
logarithm of that length, so very long texts are measured whole.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from stagewise.functions.columns import alias_columns
from stagewise.llm.corpus import WHITE_SPACE, clean_text, document_id, split_words

REPEAT_WINDOW = 8

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is it that for was on with as be by this are at from or an not have
    de la le et les des en un du une que est pour qui dans au par pas sur avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los se del las un por con no una su para es al lo
    """.split())

# Each ratio that a rule can name, as the counts above and below the line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The range, both ends included, in which a count or one of ``RATIOS`` must lie. A ratio of nothing passes."""

    measure: str
    least: float = 0
    most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return ~value.between(self.least, self.most)


DEFAULT_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("capital_share", most=0.3),
    QualityRule("stutter_share", most=0.3),
    QualityRule("repeated_word_share", most=0.3),
    QualityRule("duplicate_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("words_per_line", least=2),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts below, the ``broken_rules`` by measure, and ``kept`` if there are none.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_capitals``, the upper-case letters;
    - ``n_stop_words``, the words that are in ``stop_words`` when lower-cased;
    - ``n_stutters``, the words equal to the one before;
    - ``n_lines`` that hold a word, ``n_dup_lines`` of them equal to an earlier one, and ``n_bullet_lines``;
    - ``n_repeat_words``, the words in any window of eight that occurs more than once in the text.

    Rows are judged one by one, so null ids and repeated rows pass through. A null or empty text has all counts 0.
    """
    return docs.select(
        document_id(), inline(array(_build_quality_assessment(rules, stop_words)))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The unchanged rows of ``docs`` that :func:`judge_quality` keeps."""
    return docs.filter(_build_quality_assessment(rules, stop_words)["kept"])


def _build_quality_assessment(
    rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def assess(parts: Column) -> Column:
        counts = _build_quality_counts(
            parts["text"], parts["words"], parts["lines"], stop_words
        )
        return _let(
            struct(*alias_columns(counts)), lambda known: _with_verdict(known, rules)
        )

    def split(text: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        return struct(
            text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
        )

    return _let(_let(clean_text(), split), assess)


def _build_quality_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW,
            _let(_build_word_windows(words), _count_repeated_words),
        ).otherwise(0),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _with_verdict(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = array(*(when(rule.is_broken(counts), rule.measure) for rule in rules)).cast(
        "array<string>"
    )
    broken = array_compact(names)
    return counts.withField("broken_rules", broken).withField("kept", size(broken) == 0)


def _build_word_windows(words: Column) -> Column:
    """The text of every window. Its words are fetched singly, because ``slice`` copies the whole array each time."""

    def joined(spaced: Column) -> Column:
        starts = sequence(lit(0), size(spaced) - REPEAT_WINDOW)
        return transform(
            starts,
            lambda at: concat(
                *(get(spaced, at + step) for step in range(REPEAT_WINDOW))
            ),
        )

    return _let(transform(words, lambda word: concat(word, lit(" "))), joined)


def _count_repeated_words(windows: Column) -> Column:
    """Sorting brings equal windows together; most texts have none and are spared the sort."""
    ordered = sort_array(
        transform(
            windows, lambda words, at: struct(words.alias("words"), at.alias("at"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        _let(_let(ordered, _find_repeated_window_starts), _count_covered_words),
    ).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before, after = (get(ordered, index + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, or all of its own."""
    added = transform(
        starts,
        lambda start, index: F.least(
            get(starts, index + 1) - start, lit(REPEAT_WINDOW)
        ),
    )
    return aggregate(added, lit(0), lambda total, more: total + more)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once. A named column could be inlined into every use, even in loops."""
    return transform(array(value), body)[0]
