"""Per-row text statistics, computed with built-in Spark functions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.corpus import WHITE_SPACE, let, split_on_whitespace

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_LETTER = r"\p{L}\p{M}"
_SENTENCE_END_PATTERN = rf"[.!?](?![^{WHITE_SPACE}])|[。！？।؟]"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text, splitting words on whitespace.

    n_words, n_distinct_words: Total and distinct words.
    word_chars: Code points in words.
    n_symbols, n_capitals, n_non_letters: ``SYMBOLS``, uppercase letters and non-letters in words.
    n_bare_words: Words without a letter or digit.
    n_sentences: Sentence-ending punctuation marks.
    n_lines, n_dup_lines: Non-blank lines, and those that duplicate an earlier line.
    n_repeat_words: Words covered by a trigram that occurs more than once.
    """

    def count_matches(pattern: str, column: Column = text) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        space_prefixed = F.concat_ws(" ", F.lit(""), words)
        fields = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(SYMBOLS),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(f"[^{_LETTER}{WHITE_SPACE}]"),
            "n_bare_words": count_matches(
                rf" [^ {_LETTER}\p{{N}}]++(?![^ ])", space_prefixed
            ),
            "n_sentences": count_matches(_SENTENCE_END_PATTERN),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def text_metrics(stats: Column) -> dict[str, Column]:
    """Return length-normalised ratios of ``text_statistics``, null for a text with no words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(stats[numerator], stats[denominator])

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols": ratio("n_symbols", "n_words"),
        "capitals": ratio("n_capitals", "word_chars"),
        "non_letters": ratio("n_non_letters", "word_chars"),
        "bare_words": ratio("n_bare_words", "n_words"),
        "sentence_ends": ratio("n_sentences", "n_words"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "variety": F.try_divide(
            F.log1p(stats["n_distinct_words"]), F.log1p(stats["n_words"])
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) rather than O(n^2).
    """
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)
    fields = [f"word_{n}" for n in range(REPEAT_WINDOW)]
    shifted = [
        F.slice(words, n + 1, ngram_count).alias(field)
        for n, field in enumerate(fields)
    ]
    # Spark sorts flat structs many times faster than nested ones.
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), ngram_count).alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return reduce(
                and_,
                (
                    sorted_ngrams[i][field] == sorted_ngrams[i - 1][field]
                    for field in fields
                ),
            )

        def get_word_positions(i: Column) -> Column:
            starts = sorted_ngrams[i - 1]["start"], sorted_ngrams[i]["start"]
            return F.array(
                *(start + n for start in starts for n in range(REPEAT_WINDOW))
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), ngram_count - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return F.when(
        ngram_count > 1, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
