"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.operators.frames import build_report

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"
VERY_LONG_TEXT = " ".join(f"w{number % 5_003}" for number in range(120_000))

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "One", "en", "b"),
    (5, "two  Words", "de", "b"),
    (6, "a repeated row of some words", "en", "a"),
    (6, "a repeated row of some words", "en", "a"),
    (6, "the same id with another text", "en", "é"),
    (None, "no id at all here", "en", None),
    (None, None, None, None),
    (7, "Ünïcode 😀 and a \x00 byte <|endoftext|>", "fr", "B"),
    (8, VERY_LONG_TEXT, "en", "a"),
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """id row word digest cells position size order range taken target weight identity
    component fingerprint bucket kept score start length shard block part node vector a.b""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID and text, with optional language and source."""
    return build_report(
        spark, [(*row, "en", "a")[:4] for row in rows], DOCUMENT_COLUMNS
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES))


def prose(rng: random.Random, num_words: int, vocab_size: int = 2_000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(chr(ord("a") + int(digit)) for digit in str(rank)) for rank in ranks
    )


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def unordered(rows: DataFrame | list) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(executed_df: DataFrame) -> int:
    """Count the shuffle records written by a DataFrame that has already been collected."""
    total = 0
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += map(node.children().apply, range(node.children().size()))
    return total
