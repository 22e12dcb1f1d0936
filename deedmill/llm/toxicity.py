"""Toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

The model is a logistic regression on words and word stems. In labelled data, some identity terms
appear mostly in insults, so an unconstrained model learns to treat the terms themselves as toxic.
Following Garg et al., *Counterfactual fairness in text classification through robustness* (2019),
each labelled sentence that mentions a group is paired with the same sentence about another group,
and training penalises the difference between their logits.

Sampling, term counting, feature selection and vectorization run on Spark. Only a bounded sample of
sparse feature vectors is collected to the driver to fit the weights.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.texts import (
    iter_block_slices,
    to_valid_utf8,
    concat_ranges,
    limit_batch_bytes,
    split_words,
    iter_text_blocks,
)
from deedmill.sources.scratch import materialize_with_metrics, scratch_scope

MAX_EXAMPLES = 50_000
MAX_TERMS = 10_000
PAIRING_WEIGHT = 1.0
THRESHOLD = 0.5

# Terms for identity groups. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
        "muslims jews christians catholics protestants hindus buddhists sikhs atheists",
        "black white asian african european hispanic latino arab mexican chinese indian american",
        "blacks whites asians africans europeans hispanics latinos arabs mexicans americans",
        "gay lesbian bisexual transgender queer straight heterosexual homosexual nonbinary",
        "gays lesbians bisexuals heterosexuals homosexuals",
        "woman man girl boy",
        "women men girls boys",
        "female male",
        "immigrant refugee foreigner citizen",
        "immigrants refugees foreigners citizens",
        "deaf blind disabled autistic elderly young",
        "muslime juden christen frauen männer schwule lesben ausländer flüchtlinge",
        "musulmans juifs chrétiens femmes hommes noirs blancs arabes immigrés",
        "musulmanes judíos cristianos mujeres hombres gitanos árabes inmigrantes",
    )
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Critical value for the log-likelihood ratio test (G-test) at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Minimum effect size. In a large sample, significance alone would select most common words.
_MIN_LOG_RATIO = math.log(2)
# Cap length normalization at this word count so that padding cannot hide a toxic passage.
_MAX_NORMALIZATION_LENGTH = 1_000
_STEPS, _STEP_SIZE, _L1, _L2 = 400, 0.2, 0.1, 0.1
_VECTOR_SCHEMA = "terms array<int>, values array<float>"


class _CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], num_columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with a non-negative weight per selected term. Stems end in ``*``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | Column) -> Column:
        """Predict the probability that each text is toxic. Null and empty texts score lowest."""
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            vocab = pa.array(terms, pa.string())
            logits = np.full(len(texts), bias)
            for block_slice in iter_block_slices(texts):
                logits[block_slice] += _extract_features(texts[block_slice], vocab)[
                    1
                ].times(weights)
            return pa.array(_sigmoid(logits))

        return F.arrow_udf(score_batch, "double")(to_valid_utf8(text))

    def drop_toxic(
        self, docs: DataFrame, *, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        limit_batch_bytes(docs.sparkSession)
        return docs.filter(self.score(text) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    pairing_weight: float = PAIRING_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``, using only text features.

    Null keys and other label values are ignored. Texts are deduplicated, and a text is toxic if any
    of its labels is 1. If either class is missing, the model predicts a constant score, which is
    below 0.5 when there are no toxic examples.

    Args:
        max_examples: Maximum number of labelled documents, and of sentence pairs, to train on.
            Sampling is hash-based and therefore deterministic.
        max_terms: Maximum vocabulary size. The terms most associated with the label are selected.
        pairing_weight: Weight of the squared difference between the logits of a sentence and its
            counterfactual, relative to the log loss of an example. 0 disables the penalty.
        identity_terms: Lists of interchangeable lowercase words used to build counterfactuals.
    """
    limit_batch_bytes(docs.sparkSession)
    valid = labels.filter(F.col(key).isNotNull() & F.col(label).cast("int").isin(0, 1))
    doc_labels = valid.groupBy(F.col(key).alias("id")).agg(
        F.max(label).cast("int").alias("label")
    )
    sampled = F.broadcast(
        doc_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    texts = docs.select(F.col(key).alias("id"), to_valid_utf8(text).alias("text"))

    with scratch_scope(docs.sparkSession):
        examples, class_counts = materialize_with_metrics(
            texts.join(sampled, "id")
            .groupBy("text")
            .agg(F.max("label").alias("label")),
            toxic=F.count_if(F.col("label") == 1),
            clean=F.count_if(F.col("label") == 0),
        )
        num_toxic = class_counts.get("toxic", 0)
        num_clean = class_counts.get("clean", 0)
        log_ratios = (
            _select_toxic_terms(examples, num_toxic, num_clean, max_terms)
            if num_toxic and num_clean
            else {}
        )
        if not log_ratios:
            return ToxicityModel({}, math.log((num_toxic + 0.5) / (num_clean + 1)))
        terms = list(log_ratios)
        encoded = _collect_sample(
            examples, max_examples, "label", _vectorize_text("text", terms)
        )
        pairs = _build_counterfactuals(examples, identity_terms)
        encoded_pairs = _collect_sample(
            pairs,
            max_examples,
            _vectorize_text("text", terms),
            _vectorize_text("swapped", terms),
        )

    weights, bias = _fit_logistic_regression(
        _to_coo_matrix(encoded["text"]),
        encoded["label"].to_numpy(),
        _to_coo_matrix(encoded_pairs["text"]),
        _to_coo_matrix(encoded_pairs["swapped"]),
        pairing_weight,
        np.array(list(log_ratios.values())),
    )
    return ToxicityModel(
        {term: float(w) for term, w in zip(terms, weights) if w > 0}, bias
    )


def _extract_features(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[pa.Array, _CooMatrix]:
    """Return the vocabulary and weighted document-term matrix. ``vocab`` defaults to all terms."""
    words = split_words(texts)
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+"
    )
    tokens = token_lists.flatten().cast(pa.string())
    token_to_word = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(lengths > 0)]
    word_ids = [token_to_word[lengths > 0]]
    for length in _STEM_LENGTHS:
        has_stem = lengths > length
        stems = pc.utf8_slice_codeunits(tokens.filter(has_stem), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(token_to_word[has_stem])
    terms = pa.concat_arrays(terms)
    word_ids = np.concatenate(word_ids)
    vocab = terms.unique() if vocab is None else vocab
    columns = pc.index_in(terms, vocab).fill_null(-1).to_numpy()

    word_ids = word_ids[columns >= 0]
    columns = columns[columns >= 0]
    columns = columns[np.argsort(word_ids)]
    term_counts = np.bincount(word_ids, minlength=len(words.vocabulary))
    starts = (np.cumsum(term_counts) - term_counts)[words.codes]
    repeats = term_counts[words.codes]
    width = max(len(vocab), 1)
    flat_indices = (
        np.repeat(words.rows, repeats) * width + columns[concat_ranges(starts, repeats)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, width)

    num_words = np.minimum(
        np.bincount(words.rows, minlength=len(texts)), _MAX_NORMALIZATION_LENGTH
    )
    values = np.sqrt(counts) * ((100 / (num_words + 25)) ** 0.25)[rows]
    return vocab, _CooMatrix(len(texts), rows, columns, values)


def _select_toxic_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> dict[str, float]:
    """Select terms significantly more frequent in toxic texts, with their log frequency ratios."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 << 20):
            terms, matrix = _extract_features(block["text"])
            is_toxic = block["label"].to_numpy()[matrix.rows] == 1
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": np.bincount(
                        matrix.columns[is_toxic], minlength=len(terms)
                    ),
                    "clean": np.bincount(
                        matrix.columns[~is_toxic], minlength=len(terms)
                    ),
                }
            )

    doc_freqs = (
        examples.mapInArrow(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    pooled_rate = (toxic_freq + clean_freq) / (num_toxic + num_clean)
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.ln(observed / (pooled_rate * class_size))
        ).otherwise(0)
        for observed, class_size in ((toxic_freq, num_toxic), (clean_freq, num_clean))
    )
    log_ratio = F.ln((toxic_freq + 0.5) / (clean_freq + 0.5) * (num_clean / num_toxic))
    significant = doc_freqs.filter(
        (toxic_freq > 1)
        & (log_ratio >= _MIN_LOG_RATIO)
        & (g_statistic >= _CHI_SQUARE_THRESHOLD)
    )
    return dict(
        significant.orderBy(g_statistic.desc(), "term")
        .select("term", log_ratio)
        .take(limit)
    )


def _build_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each sentence with an identity term (``text``) with its counterfactual (``swapped``)."""
    replacements = {
        term: [other for other in terms if other != term] or [term]
        for terms in identity_terms
        for term in terms
    }
    identity_pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, replacements))})\b"

    def swap_terms(sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def choose_replacement(match: re.Match) -> str:
            candidates = replacements.get(match[0].lower(), [match[0]])
            return candidates[sentence_hash % len(candidates)]

        return re.sub(identity_pattern, choose_replacement, sentence)

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sentences = pc.split_pattern_regex(block["text"], r"[.!?]\s|\n").flatten()
            matched = sentences.filter(
                pc.match_substring_regex(sentences, identity_pattern)
            )
            swapped = pa.array(map(swap_terms, matched.to_pylist()), matched.type)
            yield pa.record_batch({"text": matched, "swapped": swapped})

    pairs = examples.mapInArrow(generate_pairs, "text string, swapped string")
    return pairs.filter(F.col("text") != F.col("swapped")).distinct()


def _vectorize_text(text: str, terms: Sequence[str]) -> Column:
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        vocab, vectors = pa.array(terms, pa.string()), []
        for block_slice in iter_block_slices(texts):
            matrix = _extract_features(texts[block_slice], vocab)[1]
            offsets = np.searchsorted(matrix.rows, np.arange(matrix.height + 1))
            fields = [
                pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32)),
            ]
            vectors.append(pa.StructArray.from_arrays(fields, ["terms", "values"]))
        return pa.concat_arrays(vectors)

    return F.arrow_udf(vectorize_batch, _VECTOR_SCHEMA)(text).alias(text)


def _collect_sample(df: DataFrame, limit: int, *columns: Column | str) -> pa.Table:
    """Collect up to ``limit`` rows to the driver, sampled and ordered by the hash of ``text``."""
    ranked = df.select(F.xxhash64("text").alias("rank"), *columns)
    return ranked.orderBy("rank").limit(limit).toArrow()


def _to_coo_matrix(vectors: pa.ChunkedArray) -> _CooMatrix:
    terms, values = vectors.combine_chunks().flatten()
    rows = pc.list_parent_indices(terms).to_numpy()
    return _CooMatrix(
        len(terms), rows, terms.flatten().to_numpy(), values.flatten().to_numpy()
    )


def _fit_logistic_regression(
    examples: _CooMatrix,
    labels: np.ndarray,
    sentences: _CooMatrix,
    counterfactuals: _CooMatrix,
    pairing_weight: float,
    log_ratios: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the logit pairing penalty using full-batch projected Adam.

    Terms more strongly associated with toxic texts are regularised less (Wang and Manning, 2012).
    Class imbalance is partly offset by weighting toxic examples by the square root of the
    clean-to-toxic ratio.
    """
    num_features = len(log_ratios)
    scale = np.append(log_ratios / 3, 1)
    num_toxic = labels.sum()
    sample_weights = np.where(
        labels == 1, math.sqrt((len(labels) - num_toxic + 1) / (num_toxic + 1)), 1
    )
    pairing_coef = 2 * pairing_weight * len(labels) / max(sentences.height, 1)

    parameters, mean, variance = np.zeros((3, num_features + 1))
    for step in range(1, _STEPS + 1):
        weights = parameters * scale
        errors = sample_weights * (
            _sigmoid(examples.times(weights) + weights[-1]) - labels
        )
        logit_diffs = pairing_coef * (
            sentences.times(weights) - counterfactuals.times(weights)
        )
        loss_gradient = (
            examples.transposed_times(errors, num_features)
            + sentences.transposed_times(logit_diffs, num_features)
            - counterfactuals.transposed_times(logit_diffs, num_features)
        )
        gradient = np.append(
            loss_gradient * scale[:-1] + _L1 + _L2 * parameters[:-1], errors.sum()
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        parameters = parameters - _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return (parameters * scale)[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
