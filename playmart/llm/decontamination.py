"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are compared using the tokenization of ``split_normalized_words``. Benchmark texts are split
into word n-grams (windows); a text with fewer than n words forms a single n-gram. One automaton
holds all the n-grams, each document is scanned once without a shuffle, and matches are mapped back
to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.operators.joins import lookup_join
from playmart.operators.sets import unique_column_name
from playmart.storage.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is matched.
WORDS_PER_HIT = 20
# N-gram characters per automaton; each takes about 60 bytes of task memory. A larger benchmark is
# sharded across several automata, at the cost of one extra corpus scan for each.
AUTOMATON_CHARS = 5_000_000

_WORD_PATTERN = re.compile(f"[^{corpus.ASCII_SEPARATORS}]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()

_SPAN_SCHEMA = (
    "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
)
_FINDING_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<{_SPAN_SCHEMA}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return one row per document, with the benchmark passages it contains.

    A null or empty text has no words or matches, and long texts are scanned in full. Duplicate rows
    and null ids are preserved. A benchmark item without words matches nothing, and one without an
    id still matches but is not listed. An n-gram shared by several items lists them all. An empty
    benchmark flags nothing, and an empty corpus produces no rows. Other columns are ignored.

    Args:
        benchmark: ``item_id`` and the ``fields`` columns, such as a question and its answer.
            N-grams never span two fields.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matched n-gram), ``item_ids`` (as
        sorted strings), ``contaminated`` and ``spans``. Each span is a run of matched words, given
        as word offsets ``first_word`` and ``end_word`` and code point offsets ``start`` and
        ``end``. Offsets are zero-based and end-exclusive.
    """
    scanned, finding_col = _with_finding(
        corpus.prepare_texts(docs),
        _extract_benchmark_ngrams(benchmark, fields, ngram_size),
    )
    is_contaminated = _is_contaminated(F.col(finding_col), words_per_hit)
    return scanned.select(
        "doc_id", f"{finding_col}.*", is_contaminated.alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    scanned, finding_col = _with_finding(
        corpus.repartition_small_input(docs),
        _extract_benchmark_ngrams(benchmark, fields, ngram_size),
    )
    return scanned.filter(~_is_contaminated(F.col(finding_col), words_per_hit)).drop(
        finding_col
    )


def _is_contaminated(finding: Column, words_per_hit: int) -> Column:
    return (finding["n_hit"] > 0) & (
        finding["n_hit"] * words_per_hit >= finding["n_words"]
    )


def _extract_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return the distinct n-grams of each ``item_id`` as space-separated words in ``window``."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (ngram_size - 1), F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
        )

    texts = F.explode(F.array(*(F.col(field).cast("string") for field in fields)))
    ngrams = corpus.let(
        corpus.split_normalized_words(corpus.valid_utf8_text()), build_ngrams
    )
    return materialize(
        benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
        .select(F.explode(F.array_distinct(ngrams)).alias("window"), "item_id")
        .filter(F.col("window") != "")
        .distinct()
    )


def _with_finding(docs: DataFrame, ngrams: DataFrame) -> tuple[DataFrame, str]:
    """Add a scan result column to ``docs``; return the DataFrame and the new column's name."""
    corpus.limit_arrow_batch_size(docs.sparkSession)
    finding_col = unique_column_name(docs, "finding")
    total_chars = ngrams.agg(
        F.sum(F.length(F.concat_ws(" ", "window", "item_id")))
    ).first()[0]
    num_shards = math.ceil((total_chars or 1) / AUTOMATON_CHARS)
    shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards))
    *prior_shards, last_shard = (
        ngrams.filter(shard_id == i) for i in range(num_shards)
    )

    if prior_shards:
        digest_col = unique_column_name(docs, "digest")
        prior_findings = _findings_by_digest(docs, prior_shards).toDF(
            digest_col, finding_col
        )
        keyed_docs = docs.withColumn(digest_col, _text_digest())
        docs = lookup_join(keyed_docs, prior_findings, digest_col, "left").drop(
            digest_col
        )
    else:
        docs = docs.withColumn(finding_col, _null_findings())
    return (
        docs.withColumn(finding_col, _scan_text_column(last_shard, F.col(finding_col))),
        finding_col,
    )


def _text_digest() -> Column:
    return F.sha2(corpus.text_or_empty(), 256)


def _null_findings() -> Column:
    return F.lit(None).cast(f"array<{_FINDING_SCHEMA}>")


def _findings_by_digest(docs: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """Collect findings by text digest, one from each benchmark shard that matches the text."""
    all_hits = None
    for shard in parts:
        hits = materialize(
            docs.select(
                _text_digest().alias("digest"),
                _scan_text_column(shard, _null_findings()).alias("finding"),
            )
            .filter("finding.n_hit > 0")
            .dropDuplicates(["digest"])
        )
        all_hits = hits if all_hits is None else all_hits.union(hits)
    return materialize(
        all_hits.groupBy("digest").agg(F.collect_list("finding").alias("findings"))
    )


def _scan_text_column(ngrams: DataFrame, prior_findings: Column) -> Column:
    """Scan the ``text`` column for ``ngrams`` and merge the matches with ``prior_findings``."""
    broadcast_ngrams = ngrams.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in ngrams.collect()]
    )

    @F.arrow_udf(_FINDING_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = None
        for texts, prior_results in batches:
            automaton = automaton or _automaton(broadcast_ngrams.value)
            findings = [
                _scan_text(automaton, text.as_py(), prior.as_py() or [])
                for text, prior in zip(texts, prior_results)
            ]
            yield pa.array(findings, prior_results.type.value_type)

    # Marked nondeterministic only to stop the optimizer from repeating the scan at each use.
    return scan.asNondeterministic()(corpus.valid_utf8_text(), prior_findings)


def _automaton(ngrams: Iterable[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and item ids.

    N-grams are padded with spaces so that they match only whole words.
    """
    item_ids_by_ngram: dict[str, set[str | None]] = {}
    for ngram, item_id in ngrams:
        item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            f" {ngram} ", (ngram.count(" ") + 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: str, prior_findings: list[dict]
) -> dict:
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    normalized = f" {b' '.join(words).decode()} "
    intervals = [
        (span["first_word"], span["end_word"])
        for finding in prior_findings
        for span in finding["spans"]
    ]
    item_id_sets = {frozenset(finding["item_ids"]) for finding in prior_findings}

    end_word = prev_offset = 0
    for offset, (ngram_size, item_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        end_word += normalized.count(" ", prev_offset, offset)
        prev_offset = offset
        intervals.append((end_word - ngram_size, end_word))
        item_id_sets.add(item_ids)

    intervals = _merge_intervals(intervals)
    word_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if intervals else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in intervals),
        "item_ids": sorted(set().union(*item_id_sets)),
        "spans": [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in intervals
        ],
    }


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
