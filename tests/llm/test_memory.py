"""Check that worker memory does not grow with partition size or task count."""

import mmap
import os
import random
import string
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedmill.llm.jobs import pack
from deedmill.llm.simhash import drop_near_copies
from deedmill.llm.tokenizing import BatchEncoder, is_plain_byte_level_bpe
from deedmill.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.corpus import documents

OPERATORS = {
    "training": lambda docs_df: train_toxicity(
        docs_df, docs_df.withColumn("toxic", F.lit(0))
    ),
    "filtering": ToxicityModel({}, -1.0).drop_toxic,
    "fingerprinting": drop_near_copies,
    "packing": pack,
}


def resident_bytes_after_each_task(tokenizer_name: str, tasks: int) -> list[int]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], tokenizer_name).read_text()
    encode_per_word = is_plain_byte_level_bpe(tokenizer_json)
    rng = random.Random(3)
    words = ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(10_000)]
    texts = pa.array([" ".join(words[offset::100]) for offset in range(100)])
    rss_bytes = []
    for _ in range(tasks):
        list(BatchEncoder(tokenizer_json, encode_per_word).encode(texts))
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    return rss_bytes


@pytest.mark.parametrize("tokenizer_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_do_not_leak_memory_across_tasks(tokenizer_name):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_bytes = pool.submit(
            resident_bytes_after_each_task, tokenizer_name, 12
        ).result()
    assert min(rss_bytes[-3:]) - max(rss_bytes[:3]) < 20 << 20


@pytest.mark.parametrize("operator", OPERATORS)
def test_large_partition_is_split_into_small_arrow_batches(spark, operator):
    session = spark.newSession()
    OPERATORS[operator](documents(session, [(1, "a short text")]))

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts_df = session.range(0, 3_000, 1, 1).select(
        F.repeat(F.lit("word "), 2_000).alias("text")
    )
    batch_sizes = texts_df.mapInArrow(
        measure_batches, "rows long, bytes long"
    ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 3_000
    assert max(batch.bytes for batch in batch_sizes) < 9 << 20


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    pack(documents(session, []))
    assert session.conf.get(config_key) == "32m"
