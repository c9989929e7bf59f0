"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is joined on its hash to its positions in the templates. An
occurrence of a template produces many hits on one diagonal (document position minus template
position). Insertions and deletions shift later hits to a nearby diagonal, so nearby diagonals are
merged. The merged span is then verified by counting the words that match in order.

Only the hits are shuffled, once, and no group is larger than one document's hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.license_texts import BASE_PHRASES, EXTRA_PHRASES, NOTICES
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

NGRAM_SIZE = 3
MIN_NOTICE_SCORE = 0.7

# These columns uniquely identify an input row, even among duplicates.
_DOC_COLUMNS = ("doc_id", "origin", "row", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "size", "min_score")


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``template``, ``label``, ``text`` and ``min_score``.

    Phrases use their own text as the template name.
    """
    phrases = [(text, label, text, 1.0) for label, text in BASE_PHRASES + EXTRA_PHRASES]
    notices = [
        (f"{label} notice", label, text, MIN_NOTICE_SCORE) for label, text in NOTICES
    ]
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in phrases + notices))
    templates = spark.range(1, numPartitions=1).select(F.inline(rows))
    return templates.toDF("template", "label", "text", "min_score")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``matches`` sorted by position.

    Texts are tokenized with ``split_normalized_words``. Null or empty texts have no matches, and
    long texts are not truncated. Duplicate rows and rows with null ids are preserved, other columns
    are ignored, and empty input produces empty output.

    Args:
        templates: Uniquely named templates with the schema of ``build_default_templates`` (the
            default). With a ``min_score`` of 1, every exact occurrence is a match. Among
            overlapping fuzzy matches only the best is kept, with ties broken by template name.
            Templates with fewer than ``ngram_size`` words or a null field never match.

    Returns:
        For each match: ``first_word`` and ``last_word`` (zero-based), ``template``, ``label`` and
        ``score``, the matched word count divided by the longer of the template and span lengths.
    """
    templates = (
        build_default_templates(docs.sparkSession) if templates is None else templates
    )
    hits = _match_ngrams(
        corpus.prepare_texts(docs),
        _build_template_ngrams(templates, ngram_size),
        ngram_size,
    )
    spans = _verify_spans(_merge_adjacent_bands(_group_by_diagonal(hits, ngram_size)))
    match = F.struct("first_word", "last_word", "template", "label", "score")
    return (
        _flag_best_matches(spans)
        .groupBy(*_DOC_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("wins"), match))).alias("matches")
        )
        .select("doc_id", "n_words", "matches")
    )


def _explode_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``text`` into one row per n-gram with ``n_words``, ``place``, ``gram`` and ``hash``.

    A text with no n-grams keeps one row with a null position (``place``).
    """
    words = F.col("words")
    num_ngrams = F.greatest(F.size(words) - (ngram_size - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, n + 1, num_ngrams).alias(f"w{n}") for n in range(ngram_size))
    )
    return (
        df.withColumn("words", corpus.split_normalized_words(corpus.text_or_empty()))
        .withColumn("n_words", F.size(words).cast("long"))
        .select("*", F.posexplode_outer(ngrams).alias("place", "gram"))
        .withColumn("hash", F.xxhash64("gram"))
        .drop("text", "words")
    )


def _build_template_ngrams(templates: DataFrame, ngram_size: int) -> DataFrame:
    distinct_templates = (
        templates.select("template", "label", "text", "min_score").dropna().distinct()
    )
    return materialize(
        _explode_ngrams(distinct_templates, ngram_size)
        .filter("place IS NOT NULL")
        .withColumnsRenamed({"n_words": "size", "place": "at", "gram": "wording"})
    )


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each n-gram's template positions, plus a null-template placeholder row per document.

    The placeholder preserves the document through later steps, avoiding a join back to the input.
    """
    keyed_docs = docs.withColumns(
        {"origin": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )
    is_first = F.nvl("place", F.lit(0)) == 0
    is_hit = F.col("gram") == F.col("wording")
    hit = F.when(is_hit, F.struct(*_TEMPLATE_COLUMNS, "place", "at"))
    entries = F.when(is_first, F.array(hit, F.lit(None))).otherwise(F.array(hit))
    return (
        lookup_join(
            _explode_ngrams(keyed_docs, ngram_size), template_ngrams, "hash", "left"
        )
        .filter(is_first | is_hit)
        .select(*_DOC_COLUMNS, F.inline(entries))
        # Don't partition by ``row``: a retried task may assign its values in a different order.
        .repartition("doc_id", "origin")
    )


def _group_by_diagonal(hits: DataFrame, ngram_size: int) -> DataFrame:
    """Group consecutive hits into ``runs`` on each ``diagonal``.

    A diagonal with a single hit is dropped as noise unless the hit covers the whole template. Each
    run holds its length (``words``) and the position of its last word in the document (``place``)
    and the template (``at``).
    """

    def build_run(start: Column, end: Column) -> Column:
        doc_pos = end + (ngram_size - 1)
        template_pos = doc_pos - F.col("diagonal")
        num_words = doc_pos - start + 1
        return F.struct(
            doc_pos.alias("place"), template_pos.alias("at"), num_words.alias("words")
        )

    positions = F.col("places")
    starts = F.sort_array(
        F.array_except(positions, F.transform(positions, lambda pos: pos + 1))
    )
    ends = F.sort_array(
        F.array_except(positions, F.transform(positions, lambda pos: pos - 1))
    )
    return (
        hits.groupBy(
            *_DOC_COLUMNS,
            *_TEMPLATE_COLUMNS,
            (F.col("place") - F.col("at")).alias("diagonal"),
        )
        .agg(F.collect_list("place").alias("places"))
        .filter(
            F.col("template").isNull()
            | (F.size(positions) > 1)
            | (F.col("size") == ngram_size)
        )
        .select(
            *_DOC_COLUMNS,
            *_TEMPLATE_COLUMNS,
            "diagonal",
            F.zip_with(starts, ends, build_run).alias("runs"),
        )
    )


def _merge_adjacent_bands(diagonals: DataFrame) -> DataFrame:
    """Collect each band's runs as ``starts``, and merge in both neighbours' as sorted ``runs``.

    A span longer than size / min_score words cannot match, and deletions cost more than insertions.
    This bounds a match's diagonal drift. Bands are wider than that bound, so a match always stays
    within its starting band and the two adjacent ones.
    """
    size = F.col("size")
    min_score = F.col("min_score")
    max_insertions = F.when(min_score > 0, F.ceil(size / min_score) - size)
    max_drift = F.greatest(
        F.coalesce(max_insertions, F.col("n_words") + size), F.lit(0)
    )
    band_offsets = F.when(max_drift > 0, F.lit([-1, 0, 1])).otherwise(F.lit([0]))
    band = F.floor(F.col("diagonal") / (max_drift + 1)) + F.col("side")
    return (
        diagonals.withColumn("side", F.explode_outer(band_offsets))
        .groupBy(*_DOC_COLUMNS, *_TEMPLATE_COLUMNS, band.alias("band"))
        .agg(
            F.flatten(F.collect_list(F.when(F.col("side") == 0, F.col("runs")))).alias(
                "starts"
            ),
            F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs"),
        )
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Chain runs that advance in both texts and keep the spans that reach ``min_score``.

    The best chain is chosen for each start, so a spurious template fragment inside or next to a
    match cannot misalign it.
    """

    def extend_chains(chains: Column, run: Column) -> Column:
        def count_matched_words(chain: Column) -> Column:
            new_words = F.least(
                run["place"] - chain["place"], run["at"] - chain["at"], run["words"]
            )
            return F.when(new_words > 0, chain["words"] + new_words)

        def append_chain(num_words: Column) -> Column:
            updated_chains = F.array_append(chains, run.withField("words", num_words))
            return F.when(num_words.isNotNull(), updated_chains).otherwise(chains)

        return corpus.let(
            F.array_max(F.transform(chains, count_matched_words)), append_chain
        )

    def score_chain(chain: Column) -> Column:
        span = chain["place"] - start["place"] + start["words"]
        score = chain["words"] / F.greatest("size", span)
        return F.struct(
            score.alias("score"), chain["words"].alias("words"), span.alias("span")
        )

    start = F.col("start")
    best_chain = F.array_max(
        F.transform(F.aggregate("runs", F.array(start), extend_chains), score_chain)
    )
    return (
        bands.withColumn("start", F.explode_outer("starts"))
        .withColumn("chain", corpus.optimization_barrier(best_chain))
        .withColumn("first_word", (start["place"] - start["words"] + 1).cast("long"))
        .withColumn("last_word", F.col("first_word") + F.col("chain.span") - 1)
        .withColumn("score", F.col("chain.score"))
        .filter("template IS NULL OR score >= min_score")
        .drop("starts", "start", "runs")
    )


def _flag_best_matches(spans: DataFrame) -> DataFrame:
    """Set ``wins`` for all exact-template matches and for the best fuzzy match in each passage.

    Similar licenses can match the same passage, so overlapping fuzzy matches are ranked.
    """
    doc_window = Window.partitionBy(*_DOC_COLUMNS, "exact").orderBy(
        "first_word", "template"
    )
    prev_max_end = F.max("last_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    net_matched_words = F.col("chain.words") * (2 - 1 / F.col("score"))
    passage_window = Window.partitionBy(*_DOC_COLUMNS, "exact", "passage").orderBy(
        net_matched_words.desc(), "template", "first_word"
    )
    is_best = F.col("exact") | (F.row_number().over(passage_window) == 1)
    return (
        spans.withColumn("exact", F.col("min_score") >= 1)
        .withColumn("apart", F.col("first_word") > prev_max_end)
        .withColumn("passage", F.count_if("apart").over(doc_window))
        .withColumn("wins", F.col("template").isNotNull() & is_best)
    )
