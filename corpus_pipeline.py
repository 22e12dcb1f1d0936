"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact duplicates, remove near-duplicates, resample the
remaining documents to the source weights and pack them. Each stage takes a SparkSession, the
previous stage's output and the data directory. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.llm.exact_dedup import drop_exact_duplicates
from deedmill.llm.jobs import (
    MAX_BIT_DISTANCE,
    MIXTURE,
    SHINGLE_WORDS,
    pack,
    build_toxicity_model,
)
from deedmill.llm.mixing import mix
from deedmill.llm.simhash import drop_near_copies
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return build_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_copies(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, truncating at the budget limit."""
    return mix(docs, MIXTURE).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning chunks with their token ids and sequence positions."""
    return pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
