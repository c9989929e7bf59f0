"""Queries that run each corpus operator on a folder's tables and return comparable reports.

The folder contains ``documents.parquet`` and, where needed, ``benchmark.parquet`` and
``labels.parquet``. Large values, such as a document's token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.chat_layouts import normalize_turns
from playmart.llm.chat_template import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from playmart.llm.corpus import read_table, vocabulary_path, text_or_empty
from playmart.llm.decontamination import find_contamination
from playmart.llm.license_texts import BASE_PHRASES
from playmart.llm.licenses import scan_licenses
from playmart.llm.quality_classifier import (
    profile_documents,
    score_quality,
    train_quality,
)
from playmart.llm.quality_rules import evaluate_quality
from playmart.llm.sentence_pieces import encode_pieces
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import find_near_duplicate_groups
from playmart.llm.token_store import read_token_store, write_token_store
from playmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from playmart.storage.scratch import create_temporary_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 40


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and number of matching spans."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("spans").cast("long").alias("n_spans"),
    )


def stored_token_ids(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the corpus to a token store (temporary by default) and summarize its contents."""
    output_path = output_path or create_temporary_folder(spark)
    docs = read_table(spark, folder, "documents")
    write_token_store(docs, output_path, vocabulary_path(BYTE_TOKENIZER), END_ID)
    tokens = read_token_store(spark, output_path, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report digests of each document's SentencePiece ids and decoded text."""
    return encoded_and_decoded(read_table(spark, folder, "documents")).drop("ids")


def encoded_and_decoded(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, digests and whether the round trip is lossless."""
    model_path = vocabulary_path(PIECE_MODEL)
    return encode_pieces(
        docs.select("doc_id", "text"), model_path, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("lossless"),
        "ids",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fingerprint and its near-duplicate group's minimum id and size."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def even_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder, "documents"), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity; ``held_out`` marks rows excluded from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the folder's labels, holding out a third for testing."""
    labels = read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, rule-based verdict and probability of being good."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format chat records, then hash each conversation's re-parsed turns and loss-span text.

    Per-part digests cannot be combined into a conversation digest, so this check, unlike
    formatting, requires each conversation to fit in a single row.
    """
    text, turns = F.col("text"), F.col("turns")
    lines = F.transform(
        turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    parts = (
        format_conversations(normalize_turns(records))
        .withColumn("turns", parse_turns(text))
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.size(turns).cast("long").alias("n_turns"),
            F.length(text).cast("long").alias("formatted_chars"),
            F.array_join(lines, "").alias("said"),
            extract_loss_text(text, F.col("loss_spans")).alias("learned"),
        )
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "learned")))
    merged = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(
                F.array_join(sorted_parts[name], "").alias(name)
                for name in ("said", "learned")
            ),
        )
    )
    return merged.union(parts.filter("n_parts = 1").select(*merged.columns)).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license labels and top score, counting base phrases separately."""

    def concat_labels(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(f"{column}.label"))), ","
        )

    phrases = [phrase for _, phrase in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, folder, "documents"))
        .withColumn(
            "base", F.filter("matches", lambda match: match["template"].isin(phrases))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and apply the quality classifier; ``held_out`` marks rows excluded from training."""
    held_out = _fold_id(4) == 2
    profiles = profile_documents(read_table(spark, folder, "documents"))
    model = train_quality(
        profiles, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(profiles, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _is_toxicity_holdout() -> Column:
    return _fold_id(3) == 1


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
