"""Text quality metrics (counts and ratios), computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.columns import with_column_no_pushdown
from fitmill.llm.common.expressions import WORD, coalesce_to_empty, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Mean word length at which the word_length ratio reaches 1.
LONG_WORD_CHARS = 25

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = (
    "symbols",
    "non_letters",
    "capitals",
    "word_length",
    "repeated_lines",
    "repeated_words",
)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, and ``shares``, a struct with one ratio for each of ``RULES``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed`` flags texts with fewer
    than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent repeated words. Ratios range from
    0 to 1, and higher is worse. A null or empty text gets zero for every metric and fails the base rules.
    """
    docs = with_column_no_pushdown(
        docs,
        "shares",
        _let(
            split_words("text"),
            lambda words: _compute_text_counts(coalesce_to_empty("text"), words),
        ),
    )
    counts = F.col("shares")

    def capped_ratio(numerator: Column, denominator: Column) -> Column:
        return F.least(numerator / F.greatest(denominator, F.lit(1)), F.lit(1.0))

    ratios = {
        "symbols": capped_ratio(counts.n_symbols, counts.word_chars),
        "non_letters": capped_ratio(counts.n_non_letters, counts.word_chars),
        "capitals": capped_ratio(counts.n_capitals, counts.word_chars),
        "word_length": capped_ratio(
            counts.word_chars, counts.n_words * LONG_WORD_CHARS
        ),
        "repeated_lines": capped_ratio(counts.lines.n_dup_lines, counts.lines.n_lines),
        "repeated_words": capped_ratio(counts.n_repeat_words, counts.n_words),
    }
    is_too_repetitive = (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    return docs.withColumns(
        {
            **{
                name: (counts.lines if name == "n_dup_lines" else counts)[name]
                for name in COUNT_COLUMNS
            },
            "base_failed": (counts.n_words < MIN_WORDS) | is_too_repetitive,
            "shares": F.struct(*(ratios[rule].alias(rule) for rule in RULES)),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``.

    Spark does not eliminate common subexpressions across array functions.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _cast_to_longs(**columns: Column) -> list[Column]:
    return [column.cast("bigint").alias(name) for name, column in columns.items()]


def _compute_text_counts(text: Column, words: Column) -> Column:
    def build_counts(characters: Column) -> Column:
        def count_chars_excluding(pattern: str) -> Column:
            return F.length(F.regexp_replace(characters, pattern, ""))

        return F.struct(
            *_cast_to_longs(
                n_words=F.size(words),
                word_chars=F.length(characters),
                n_symbols=count_chars_excluding(r"[^#*$%&|<>]+"),
                n_non_letters=count_chars_excluding(r"[\p{L}\p{M}]+"),
                n_capitals=count_chars_excluding(r"\P{Lu}+"),
                n_repeat_words=_count_repeated_words(words),
            ),
            _let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                _line_counts,
            ).alias("lines"),
        )

    return _let(F.array_join(words, ""), build_counts)


def _line_counts(lines: Column) -> Column:
    return F.struct(
        *_cast_to_longs(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams to make duplicates adjacent.

    Integers sort much faster than strings, so each trigram's hash and position are first packed into one
    bigint and sorted. Only trigrams with a duplicate hash are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("spelling"),
            start.alias("start"),
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = _filter_duplicate_keys(
        F.transform(starts, pack_trigram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.spelling
    )
    word_positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.array(
                trigram.start, trigram.start + 1, trigram.start + 2
            ),
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(word_positions))
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items' natural ordering must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return _let(F.sort_array(items), keep_adjacent_duplicates)
