import math
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.llm import kneser_ney, queries
from farehouse.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from farehouse.llm.perplexity_filter import score_quality
from farehouse.llm.sharded_counts import Counts, pack, unpack
from farehouse.llm.words import hash_words
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

START, END = object(), object()


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(
                ngram for text in texts if words(text) for ngram in self.grams(text)
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length, ngram_counts in counts.items():
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(
                    *(count_of_counts[count] for count in (1, 2, 3, 4))
                ),
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, text):
        padded = [START] * (self.order - 1) + words(text) + [END]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return backoff_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


TRAINING_TEXTS = [
    *(generate_text(n, 3 * n, 150) for n in range(40)),
    "one",
    "one",
    None,
    "a b a b a",
]


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    model = ReferenceModel(TRAINING_TEXTS, 3)
    assert model.discounts[3][1:] != FALLBACK_DISCOUNTS
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    for context in (
        (START, START),
        ("w1x", "w2x"),
        ("never", "w1x"),
        ("never", "seen"),
    ):
        total = sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SHARD_TEXT_BYTES", 60_000)
    monkeypatch.setattr(kneser_ney, "WAVE_TEXT_BYTES", 150_000)
    monkeypatch.setattr(kneser_ney, "SCORED_BYTES_PER_TASK", 300_000)
    texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[::5], generate_text("new", 300, 200)]
    reference = ReferenceModel(TRAINING_TEXTS, order)
    scores_df = LanguageModel.train(
        documents(spark, TRAINING_TEXTS), order
    ).perplexities(documents(spark, texts))
    expected = [
        pytest.approx(reference.perplexity(text), rel=1e-9) if words(text) else None
        for text in texts
    ]
    assert rows(scores_df) == [
        (n, len(words(text)), expected[n]) for n, text in enumerate(texts)
    ]


def test_word_hashes_are_consistent_and_collision_free():
    similar_words = " ".join(
        f"{'a' * n} {'a' * n}\0 {'a' * n}b b{'a' * n}" for n in range(1, 50)
    )
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        similar_words,
        "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa",
    ]
    hashes = hash_words(pa.array(["skipped", *texts]).slice(1))
    word_lists = [words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, word_lists))
    pairs = set(zip(hashes.values.tolist(), chain.from_iterable(word_lists)))
    assert (
        len(pairs)
        == len(set(hashes.values.tolist()))
        == len(set(chain.from_iterable(word_lists)))
    )


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(2**62, size=500) >> rng.integers(62, size=500))
    counts = Counts(
        keys, rng.integers(2**62, size=(500, 2)) >> rng.integers(63, size=(500, 2))
    )
    packets = pack(counts, np.arange(500) // 7, kind=0, sender=9)
    unpacked, senders = unpack(packets.slice(1))
    assert np.array_equal(unpacked.keys, keys[7:]) and np.array_equal(
        unpacked.values, counts.values[7:]
    )
    assert (
        set(senders) == {9} and len(pack(counts.take(keys[:0]), keys[:0], kind=0)) == 0
    )


def test_perplexity_threshold_is_per_language(spark):
    def generate_language_text(seed, lang):
        return (
            generate_text(seed, 150, 20)
            if lang == "plain"
            else generate_text(seed, 150, 400).replace("w", "r")
        )

    langs = ["plain", None] * 60
    trusted = [
        (n, generate_language_text(n, lang), lang, None) for n, lang in enumerate(langs)
    ]
    # Synthetic outliers: large-vocabulary text mislabelled as "plain", and out-of-vocabulary (OOV) words.
    oov_text = " ".join(f"zz{n}" for n in range(150))
    candidates = [
        generate_language_text(200, "plain"),
        generate_language_text(201, None),
        generate_language_text(202, None),
        oov_text,
        None,
    ]
    candidates = [
        (200 + n, text, lang, None)
        for n, (text, lang) in enumerate(zip(candidates, langs))
    ]
    duplicates = [(-n, *trusted[n % 4][1:]) for n in range(1, 400)]
    corpus = documents(
        spark,
        more=[
            *trusted,
            *duplicates,
            *candidates,
            candidates[0],
            (None, oov_text, "plain", None),
        ],
    )
    scored_df = score_quality(corpus, corpus.where("doc_id < 200"))
    assert rows(scored_df.where("NOT kept"), "doc_id") == [
        (None,),
        (202,),
        (203,),
        (204,),
    ]
    assert scored_df.count() == corpus.count()


def test_empty_trusted_corpus_keeps_all_documents_with_words(spark):
    scored_df = score_quality(documents(spark, ["", "some words"]), documents(spark))
    assert rows(scored_df, "doc_id", "perplexity", "kept") == [
        (0, None, False),
        (1, None, True),
    ]


def test_perplexity_filter_retention_rates_by_quality_label(spark, typical):
    labelled_df = queries.perplexity_filter_results(spark, typical).join(
        queries.read_table(spark, typical, "labels"), "doc_id"
    )
    retention_rates = dict(
        rows(labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.75
