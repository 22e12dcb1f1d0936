import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deedmill.llm.jobs import quality_ratings
from deedmill.llm.ngram_model import FALLBACK_DISCOUNTS, NgramModel, discounts
from deedmill.llm.quality import rate_quality
from deedmill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, unordered


class ReferenceKneserNey:
    """Recursive, in-memory reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for (*context, word), count in counts.items():
                self.followers[tuple(context)][word] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *discounts(*(counts_of_counts[count] for count in (1, 2, 3, 4))),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str) -> list[tuple]:
        words = ["<s>"] * (self.order - 1) + text.split() + ["</s>"]
        return list(zip(*(words[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_word_counts[ngram[-1]]
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / next_word_counts.total()

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_estimates_discounts_from_counts_of_counts():
    assert discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert discounts(100, 0, 0, 0) == discounts(10, 1, 50, 1) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_perplexities_match_reference_model(spark, order):
    rng = random.Random(order)
    vocab_sizes = {"en": 300, "de": 30, None: 8}
    rows = [
        (n, prose(rng, rng.randrange(1, 80), vocab_size), lang, "a")
        for n, (lang, vocab_size) in enumerate(list(vocab_sizes.items()) * 60)
    ]
    train_rows, eval_rows = rows[:150], rows[140:]
    reference_models = {
        lang: ReferenceKneserNey(
            [row[1] for row in train_rows if row[2] == lang], order
        )
        for lang in vocab_sizes
    }
    context = reference_models["de"].ngrams(train_rows[1][1])[-1][:-1]
    vocabulary = [*reference_models["de"].followers[()], "unseen"]
    assert sum(
        reference_models["de"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = NgramModel.train(documents(spark, train_rows), order)
    actual = model.perplexities(documents(spark, eval_rows)).collect()
    expected = {
        doc_id: reference_models[lang].perplexity(text)
        for doc_id, text, lang, _ in eval_rows
    }
    assert {row.doc_id: row.perplexity for row in actual} == pytest.approx(expected)


def test_normalizes_case_digits_and_punctuation(spark):
    model = NgramModel.train(
        documents(spark, [(1, "in 1999 we met"), (2, "we met again")])
    )
    eval_df = documents(
        spark, [(1, "in 1999 we met"), (2, "In 2024, we (met)."), (3, "x", "fr")]
    )
    original, variant, unseen_language = (
        model.perplexities(eval_df).orderBy("doc_id").collect()
    )
    assert (
        original.perplexity == variant.perplexity and unseen_language.perplexity is None
    )


def test_per_language_quantile_threshold_filters_low_quality_documents(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    ratings_df = quality_ratings(spark, data_dir)
    retention_by_lang = (
        ratings_df.groupBy("lang", "threshold")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert (
        len({row.threshold for row in retention_by_lang}) == len(retention_by_lang) == 4
    )
    assert [row[2] for row in retention_by_lang] == pytest.approx([0.9] * 4, abs=0.03)
    assert ratings_df.filter(
        F.col("kept") != (F.col("perplexity") <= F.col("threshold"))
    ).isEmpty()

    labelled_df = ratings_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    retention_by_quality = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_quality[1] > 0.97 and retention_by_quality[0] < 0.45


def test_handles_edge_case_rows_regardless_of_pass_count(odd_docs, no_broadcasts):
    ratings = rate_quality(odd_docs, odd_docs.filter("lang = 'en'"), passes=1).collect()
    assert len(ratings) == len(EDGE_CASE_DOCUMENTS)
    assert {(row.perplexity, row.kept) for row in ratings if not row.n_words} == {
        (None, False)
    }
    assert [(row.perplexity, row.kept) for row in ratings if row.lang == "de"] == [
        (None, True)
    ]
    assert [row.n_words for row in ratings if row.doc_id == 8 and row.perplexity] == [
        120_000
    ]
    two_pass_df = rate_quality(odd_docs, odd_docs.filter("lang = 'en'"), passes=2)
    assert unordered(two_pass_df) == unordered(ratings)


def test_handles_empty_input_and_empty_training_corpus(spark, no_docs):
    assert rate_quality(no_docs, no_docs, passes=1).collect() == []
    (row,) = rate_quality(
        documents(spark, [(1, "some words")]), no_docs, passes=1
    ).collect()
    assert (row.perplexity, row.kept) == (None, True)
