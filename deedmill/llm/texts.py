"""Utilities for Spark text columns and the Arrow string arrays processed inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


class DictionaryEncodedWords(NamedTuple):
    """The words in a batch of texts, with each distinct word stored once."""

    vocabulary: pa.Array
    codes: np.ndarray
    """Index into ``vocabulary`` for each word occurrence, in input order."""
    rows: np.ndarray
    """Row index of the source text for each word occurrence."""


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def to_valid_utf8(column: str | Column) -> Column:
    """Sanitize text for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, and each task holds several copies off-heap.
    The setting is not restored afterwards because Spark only reads it when an action runs.
    """
    if not spark.conf.get(_BATCH_BYTES_CONF, None):
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` to bound task memory, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds at most roughly ``max_bytes``."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], max_bytes):
            yield batch[block_slice]


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on whitespace and dictionary-encode, so each distinct word can be processed once."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_nonempty = pc.binary_length(words.dictionary).to_numpy()[codes] > 0
    rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
    return DictionaryEncodedWords(
        words.dictionary, codes[is_nonempty], rows[is_nonempty]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions
