"""Tests for the toxicity classifier. All slurs and group names here are invented words."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.factorization import FactorizationMachine, sigmoid
from farehouse.llm.ragged import Ragged
from farehouse.llm.toxicity import ToxicityModel, TrainingConfig
from farehouse.operators.frames import create_local_df
from tests.comparing import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id long, toxic int")


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    bias, weights, factors = model = FactorizationMachine(
        -1.0, rng.normal(size=6), rng.normal(size=(6, 3))
    )
    features = Ragged(np.array([4, 0, 2, 5, 1, 3]), np.array([0, 0, 1, 4, 6]))
    interactions = [
        sum(factors[i] @ factors[j] for i, j in combinations(features[row], 2))
        for row in range(4)
    ]
    logits = np.array(
        [bias + weights[features[row]].sum() + interactions[row] for row in range(4)]
    )
    assert model.probabilities(features) == pytest.approx(sigmoid(logits))


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each word is toxic when paired with one group and non-toxic with the other.
    phrase_labels = {"grok zibs": 1, "snarf quons": 1, "grok quons": 0, "snarf zibs": 0}
    rng = random.Random(0)
    phrases = [rng.choice([*phrase_labels, "", "", "", ""]) for _ in range(1_200)]
    texts = [
        phrase.replace(" ", f" {generate_text(n, 20)} ") or generate_text(n, 20)
        for n, phrase in enumerate(phrases)
    ]
    corpus = documents(spark, texts)
    labels_df = make_labels_df(
        spark,
        [(n, phrase_labels.get(phrase, 0)) for n, phrase in enumerate(phrases[:900])],
    )

    def compute_held_out_accuracy(config):
        scores = rows(ToxicityModel.train(corpus, labels_df, config).score(corpus))[
            900:
        ]
        return sum(
            (score >= 0.5) == phrase_labels.get(phrases[n], 0) for n, score in scores
        ) / len(scores)

    assert compute_held_out_accuracy(TrainingConfig(max_rows=700)) > 0.98
    assert compute_held_out_accuracy(TrainingConfig(rank=0)) < 0.9


def test_flags_multiple_unseen_stem_variants_but_not_a_single_variant(spark):
    variant_counts = [n % 4 for n in range(600)]
    texts = [
        " ".join([generate_text(n, 20), *(f"zib{n}q{k}" for k in range(count))])
        for n, count in enumerate(variant_counts)
    ]
    corpus = documents(spark, texts)
    labels = [int(count > 1) for count in variant_counts]
    scores = rows(
        ToxicityModel.train(
            corpus, make_labels_df(spark, enumerate(labels[:400]))
        ).score(corpus)
    )
    assert [int(score >= 0.5) for _, score in scores[400:]] == labels[400:]


def test_query_meets_recall_and_precision_thresholds_on_held_out_documents(spark, data):
    data_dir = str(data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(rows(scores_df.where("held_out"), "toxic", "predicted"))
    true_positives = confusion[1, 1]
    assert (
        true_positives / (true_positives + confusion[1, 0]) > 0.8
        and true_positives / (true_positives + confusion[0, 1]) > 0.95
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1)], [(3, 1), (3, 0), (4, None), (None, 1), (7, 0), (7, 0), (1_000, 1)]],
)
def test_scores_every_row_with_edge_case_texts_and_labels(spark, labels):
    corpus = documents(
        spark, EDGE_CASE_TEXTS, [(None, "one", None, None), (3, "one", None, None)]
    )
    model = ToxicityModel.train(corpus, make_labels_df(spark, labels))
    scores = values(model.score(corpus), "score")
    assert len(scores) == corpus.count() and all(
        0 <= score <= (1 if labels else 0.49) for score in scores
    )
    assert model.score(documents(spark)).isEmpty()
