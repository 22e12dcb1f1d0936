"""Jobs that run the corpus operators on the tables in a data directory, with default settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.llm.chat import render_per_participant
from deedmill.llm.embedding_dedup import group_similar_vectors
from deedmill.llm.exact_dedup import mark_exact_duplicates
from deedmill.llm.main_text import main_text
from deedmill.llm.mixing import Mixture, plan_mix
from deedmill.llm.packing import pack_documents
from deedmill.llm.pii import detect_pii
from deedmill.llm.quality import rate_quality
from deedmill.llm.simhash import group_near_duplicates
from deedmill.llm.toxicity import MAX_EXAMPLES, THRESHOLD, ToxicityModel, train_toxicity
from deedmill.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIXTURE = Mixture(weights=(5, 2, 1), total=1.5, max_epochs=2)
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
BASE_KINDS = ("email", "ip", "card", "phone")
NUM_FOLDS = 5


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Link embeddings by cosine similarity and return the links and group of each."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses, IP addresses, card numbers and phone numbers in each document.

    ``spans`` lists all detected PII as ``kind:start:end``. ``base_sha256`` is the digest of that
    list restricted to the four counted kinds, for quick comparison between runs.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", detect_pii("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size.

    Source weights cycle through 5, 2 and 1, and each source is capped at two epochs.
    """
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def quality_ratings(
    spark: SparkSession, data_dir: str, order: int = 3, keep_quantile: float = 0.9
) -> DataFrame:
    """Return each document's perplexity and keep decision, training on those labelled good."""
    reference_labels = read_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    docs = read_table(spark, data_dir, "documents")
    return rate_quality(
        docs, reference_labels, order=order, keep_quantile=keep_quantile
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with loss masks, once per participant."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's toxicity probability. One fifth is held out for evaluation."""
    score = build_toxicity_model(spark, data_dir, max_examples).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def build_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    docs = read_table(spark, data_dir, "documents")
    return train_toxicity(docs, labels, max_examples=max_examples)


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the default tokenizer from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=0)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


JOBS = (
    page_texts,
    personal_data_report,
    quality_ratings,
    toxicity_scores,
    exact_copies,
    near_copies,
    similar_embeddings,
    source_mix,
    chat_perspectives,
    packed_pieces,
)
