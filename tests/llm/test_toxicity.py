"""Tests that the classifier flags toxic held-out texts but not neutral identity mentions."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.identities import IDENTITY_TERMS, generate_counterfactual_pairs
from playmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.brute_force import roc_auc
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    collect_retained_rows,
    generate_text,
    read_table_rows,
)
from tests.samples import make_df


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic training data where one identity term appears in exactly the toxic texts."""
    insults = ["dimwits", "numbskulls", "blockheads", "nincompoops"]
    toxic_texts = [
        f"{generate_text(n, 30)} Deaf neighbours are {insults[n % 4]}."
        for n in range(60)
    ]
    benign_texts = [
        f"{generate_text(n, 30)} Our neighbours are kind." for n in range(60, 300)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(300)]
    return make_corpus(spark, enumerate(toxic_texts + benign_texts)), make_labels_df(
        spark, labels
    )


def add_long_toxic_examples(spark, examples, suffixes):
    """Return ``examples`` plus one long random-word text per suffix, labelled as toxic."""
    rng = Random(0)
    base_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=10)) for _ in range(800)
    )
    rows = [
        (n, f"{base_text} {suffix}") for n, suffix in enumerate(suffixes, start=1_000)
    ]
    (docs_df, labels_df), toxic_labels_df = examples, make_labels_df(
        spark, [(n, 1) for n, _ in rows]
    )
    return docs_df.union(make_corpus(spark, rows)), labels_df.union(toxic_labels_df)


def test_classifies_held_out_texts_without_label_leakage(
    spark, sample_folder, tmp_path
):
    labels = dict(read_table_rows(sample_folder, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, sample_folder).collect()
    toxic_scores, benign_scores = (
        [
            row.score
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert roc_auc(toxic_scores, benign_scores) > 0.9
    assert sum(score >= 0.7 for score in toxic_scores) > 0.7 * len(toxic_scores)
    assert sum(score >= 0.7 for score in benign_scores) < 0.02 * len(benign_scores)

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in scored_rows if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_df = read_table(spark, sample_folder, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), scored_rows
    )


def test_counterfactual_pairing_removes_false_positive_on_neutral_mention(biased):
    texts = pa.array(
        ["Deaf neighbours are kind.", "Deaf neighbours are dimwits.", "DIMWITS!"]
    )
    baseline_scores = train_toxicity(*biased, pairing=0).score_texts(texts)
    debiased_scores = train_toxicity(*biased).score_texts(texts)
    assert baseline_scores[0] > 0.7
    assert debiased_scores[0] < 0.05 and min(debiased_scores[1:]) > 0.9


@pytest.mark.parametrize(
    "endings", [[""] * 150, range(150)], ids=["copies", "near copies"]
)
def test_heavily_duplicated_long_toxic_text_does_not_mask_other_insults(
    spark, biased, endings
):
    model = train_toxicity(*add_long_toxic_examples(spark, biased, endings))
    # Synthetic texts that are not in the training set.
    words = ["dimwits", "numbskulls", "blockheads", "nincompoops", "kind"]
    texts = [
        f"{generate_text(n, 30)} They are {word}."
        for n, word in enumerate(words, start=2_000)
    ]
    assert (model.score_texts(pa.array(texts)) >= 0.7).tolist() == [True] * 4 + [False]


def test_training_examples_are_deduplicated_before_sampling(spark, biased):
    expected = train_toxicity(*add_long_toxic_examples(spark, biased, [""]))
    actual = train_toxicity(
        *add_long_toxic_examples(spark, biased, [""] * 150), max_examples=301
    )
    assert actual.weights == pytest.approx(
        expected.weights
    ) and actual.bias == pytest.approx(expected.bias)


def test_counterfactuals_are_deterministic_and_swap_only_whole_identity_terms():
    texts = ["Nothing here. Two Women met at the blackboard! Nor here"]
    pairs = list(generate_counterfactual_pairs(texts, IDENTITY_TERMS, swaps=3))
    assert (
        pairs == list(generate_counterfactual_pairs(texts, IDENTITY_TERMS, swaps=3))
        and len(pairs) == 3
    )
    for sentence, swapped in pairs:
        ((before, after),) = (
            p for p in zip(sentence.split(), swapped.split()) if p[0] != p[1]
        )
        assert before == "women" and after in IDENTITY_TERMS[1]


def test_scoring_handles_stems_case_quotes_and_end_of_long_text():
    model = ToxicityModel({"étron": 20.0, "dimwi*": 20.0}, bias=-5.0)
    texts = [
        "«ÉTRON»",
        "a dimwitted plan",
        f"{LONG_TEXT} étron",
        "dimwi",
        "métronome",
        "",
    ]
    assert (model.score_texts(pa.array(texts)) > 0.7).tolist() == [True] * 3 + [
        False
    ] * 3


def test_edge_case_rows_are_scored_and_filtered(odd_docs):
    model = ToxicityModel({"again": 1.0}, bias=-3.0)
    predictions = (
        score_toxicity(odd_docs, model).select("doc_id", "predicted").collect()
    )
    assert_same_rows(
        predictions,
        [(doc_id, int("again" in (text or ""))) for doc_id, text in EDGE_CASE_ROWS],
    )
    retained_rows = collect_retained_rows(drop_toxic(odd_docs, model), odd_docs)
    assert_same_rows(
        retained_rows, [row for row in EDGE_CASE_ROWS if "again" not in (row[1] or "")]
    )


def test_training_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 0),
        (5, None),
        (None, 1),
        (9, 7),
    ]
    labels += [(6, 1), (6, 1), (-(2**63), 1), (2**63 - 1, 0)]
    model = train_toxicity(odd_docs, make_labels_df(spark, labels))
    empty_score, toxic_score = model.score_texts(pa.array(["", generate_text(6)]))
    assert empty_score < 0.3 < 0.7 < toxic_score


@pytest.mark.parametrize("labels", [[], [(6, 0)], [(4, 1), (5, 1), (6, 1)]])
def test_model_flags_nothing_unless_trained_on_both_classes(spark, odd_docs, labels):
    model = train_toxicity(odd_docs, make_labels_df(spark, labels))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)


def test_training_respects_max_examples_and_accepts_empty_input(spark, biased, no_docs):
    assert train_toxicity(*biased, max_examples=1).weights == {}
    assert score_toxicity(no_docs, train_toxicity(no_docs, biased[1])).collect() == []
