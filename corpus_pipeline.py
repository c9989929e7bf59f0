"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last filters rows and
preserves the input columns, regardless of their names. All stages process the full text, treat null
text as empty and a null id as an ordinary id, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.corpus import read_table
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.quality_rules import drop_low_quality
from playmart.llm.queries import encoded_and_decoded, toxicity_model
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.toxicity import drop_toxic
from playmart.storage.scratch import short_lived_intermediates, create_temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a classifier trained on ``labels``, treating duplicates alike."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or rejected by the quality rule vote.

    Duplicates are kept or dropped together.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more, treating duplicates alike."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, and digests of the ids and decoded text per row."""
    return encoded_and_decoded(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, each reading the previous stage's stored output.

    Outputs are written to the shared scratch folder, so losing an executor reruns only its tasks.
    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_temporary_folder(spark)
    for name, stage in STAGES:
        with short_lived_intermediates():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
