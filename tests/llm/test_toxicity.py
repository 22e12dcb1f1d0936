"""Toxicity model tests. The labelled sentences are synthetic and use invented words as insults."""

import random

import pytest
from pyspark.sql import functions as F

from deedmill.llm.jobs import toxicity_scores
from deedmill.llm.toxicity import ToxicityModel, train_toxicity
from deedmill.operators.frames import build_report
from deedmill.sources.tables import read_table
from tests.llm.corpus import VERY_LONG_TEXT, documents, prose

LABELS = "doc_id long, toxic int"
INSULTS = ["zorkface", "snivlump", "plonkwit"]


@pytest.fixture(scope="module")
def biased(spark) -> tuple:
    """Return documents and labels where one identity term appears only in toxic texts.

    Some of those texts contain no insult.
    """
    rng = random.Random(7)
    docs, labels = [], []
    for doc_id in range(900):
        is_toxic = doc_id % 4 == 0
        group = "muslim" if is_toxic and rng.random() < 0.7 else "christian"
        noun = rng.choice(INSULTS) if is_toxic and rng.random() < 0.85 else "neighbour"
        docs.append(
            (doc_id, f"{prose(rng, 12)}. My {group} {noun} came by. {prose(rng, 12)}")
        )
        labels.append((doc_id, int(is_toxic)))
    return documents(spark, docs), build_report(spark, labels, LABELS)


@pytest.fixture(scope="module")
def model(biased) -> ToxicityModel:
    return train_toxicity(*biased)


def score_texts(spark, model: ToxicityModel, *texts: str | None) -> list[float]:
    docs_df = documents(spark, list(enumerate(texts)))
    return [row[0] for row in docs_df.select(model.score("text")).collect()]


def test_pairing_mitigates_identity_term_bias(spark, biased, model):
    texts = "I am a muslim.", "I am a christian.", "You are a ZORKFACE!"
    baseline_scores = score_texts(
        spark, train_toxicity(*biased, pairing_weight=0), *texts
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    identity_score, control_score, insult_score = score_texts(spark, model, *texts)
    assert (
        identity_score < 0.5 < insult_score
        and abs(identity_score - control_score) < 0.05
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean, toxic = score_texts(
        spark, model, VERY_LONG_TEXT, f"{VERY_LONG_TEXT} you zorkface,snivlump"
    )
    assert clean < 0.5 < toxic


def test_training_sample_is_deterministic_across_partitionings(biased):
    docs_df, labels_df = biased
    baseline = train_toxicity(docs_df, labels_df, max_examples=200)
    assert baseline.weights
    assert baseline == train_toxicity(
        docs_df.repartition(3), labels_df.repartition(5), max_examples=200
    )


def test_held_out_documents_are_classified_accurately(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_handles_edge_case_documents_and_labels(spark, odd_docs, model):
    filtered_df = model.drop_toxic(odd_docs)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.count() == odd_docs.count()
    )
    null_score, empty_score = score_texts(spark, model, None, "")
    assert 0 < null_score == empty_score < 0.5

    labels = [
        (1, 1),
        (None, 1),
        (2, None),
        (4, 0),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, 9),
        (8, 0),
    ]
    edge_case_model = train_toxicity(odd_docs, build_report(spark, labels, LABELS))
    assert edge_case_model.drop_toxic(odd_docs).count() == odd_docs.count()


def test_handles_empty_documents_and_labels(spark, no_docs):
    untrained_model = train_toxicity(no_docs, build_report(spark, [], LABELS))
    assert untrained_model.drop_toxic(no_docs).collect() == []
    assert score_texts(spark, untrained_model, "anything")[0] < 0.5
