"""Perplexity-based document quality scoring, using per-language models trained on trusted text.

Based on Wenzek et al., *CCNet* (2020): text with high perplexity under a model of good prose is
likely low quality. Perplexities are not comparable across languages, so each language gets its own
quantile thresholds.

Scoring a model's own training data would favor trusted documents and their duplicates over equally
good ones. To avoid this leakage, texts are split into two folds by hash, and each fold is scored by
a model trained on the trusted texts in the other.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.llm.joins import materialize_lookup
from deedmill.llm.ngram_model import NgramModel
from deedmill.sources.scratch import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Quantiles are computed over all documents, on log perplexity rounded up to this many steps per
# unit. This bounds the distinct values a task must hold and shifts a threshold by at most 0.1%.
_LOG_STEPS = 1_000


def rate_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    *,
    order: int = 3,
    keep_quantile: float = 0.9,
    passes: int = 3,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Score every document with models trained on the documents whose ``key`` is in ``trusted_df``.

    Returns one row per input row: ``key``, ``lang``, ``n_words``, ``perplexity``, ``threshold``
    (the language's ``keep_quantile``), ``bucket`` (``head``, ``middle`` or ``tail`` tercile) and
    ``kept`` (at or below the threshold, so ties get the same result); other columns are ignored.

    A null or empty text has a null perplexity and is not kept. A text whose language has no trusted
    text in the other fold also has a null perplexity, but is kept as there is no evidence of low
    quality. Null is treated as its own language, null keys are never trusted, and rows are not
    deduplicated.

    Each fold is scored sequentially in ``passes`` slices. More passes use less scratch disk at the
    cost of more input scans, and give the same result.
    """
    if passes < 1 or not 0 <= keep_quantile <= 1:
        raise ValueError("there must be a pass, and a quantile lies between 0 and 1")
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    trusted_ids = materialize_lookup(
        trusted_df.select(F.col(key).alias("id")).distinct()
    )
    text_slice = F.pmod(F.xxhash64("text"), F.lit(2 * passes))

    path = scratch_path(spark)
    with _eager_shuffle_cleanup(spark):
        for fold in (0, 1):
            with scratch_scope(spark):
                training_df = texts_df.join(trusted_ids, "id", "semi").filter(
                    text_slice % 2 != fold
                )
                model = NgramModel.train(training_df, order)
                for slice_id in range(fold, 2 * passes, 2):
                    scored_df = model.perplexities(
                        texts_df.filter(text_slice == slice_id), key="id"
                    )
                    scored_df.write.mode("append").parquet(path)
    rated_df = _apply_quality_thresholds(
        spark.read.schema(scored_df.schema).parquet(path), keep_quantile
    )
    return rated_df.withColumnsRenamed({"id": key, "lang": lang})


def _apply_quality_thresholds(scored_df: DataFrame, keep_quantile: float) -> DataFrame:
    log_bin = F.ceil(F.ln("perplexity") * _LOG_STEPS)
    cutoffs_df = scored_df.groupBy(F.col("lang").alias("language")).agg(
        F.percentile(log_bin, [1 / 3, 2 / 3, float(keep_quantile)]).alias("cuts")
    )
    head_cutoff, middle_cutoff, keep_cutoff = (
        F.col("cuts")[index] for index in range(3)
    )
    bucket = (
        F.when(log_bin <= head_cutoff, "head")
        .when(log_bin <= middle_cutoff, "middle")
        .when(log_bin > middle_cutoff, "tail")
    )
    return scored_df.join(
        materialize(cutoffs_df), F.col("lang").eqNullSafe(F.col("language"))
    ).select(
        *scored_df.columns,
        F.exp(F.floor(keep_cutoff) / _LOG_STEPS).alias("threshold"),
        bucket.alias("bucket"),
        F.coalesce(log_bin <= keep_cutoff, F.col("n_words") > 0).alias("kept"),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
