"""Harmonic bin packing of tokenized documents into fixed-capacity sequences.

Based on Lee and Lee, *A simple on-line bin-packing algorithm* (1985). A piece is in size class
``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1`` do not, and a sequence of that
class is full at ``k`` pieces. The shortest pieces share a final class that is packed next-fit. Each
task keeps one open sequence per class and runs independently of the others, so documents are
tokenized and packed within their input partition, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, count
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from deedmill.llm.texts import to_valid_utf8, limit_batch_bytes, iter_text_blocks
from deedmill.llm.tokenizing import BatchEncoder, is_plain_byte_level_bpe

NUM_CLASSES = 16
MAX_SLACK = 32

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 19


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    key: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = MAX_SLACK,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack all token ids into sequences.

    Returns one row per piece: ``key``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (token offset in
    the sequence, from 0 without gaps); other columns are ignored. Sequence ids are unique but not
    consecutive. A null or empty text produces only the end id. Duplicate rows and null keys are
    packed like any other row.

    Args:
        tokenizer_file: Path to a ``tokenizers`` definition. Only needs to exist on the driver.
        max_slack: Maximum padding a single piece may cause. A piece that would leave more of its
            slot empty is split so that its first part fills a slot of the next size class. Set to
            ``capacity`` to split only documents that are longer than a sequence.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "the capacity must be positive and the slack must not be negative"
        )
    limit_batch_bytes(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode_by_word = is_plain_byte_level_bpe(tokenizer_json)
    schema = StructType(
        [
            StructField(key, docs.schema[key].dataType),
            *StructType.fromDDL(_PIECE_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = BatchEncoder(tokenizer_json, encode_by_word)
        for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
            for doc_id, text_ids in zip(
                block["id"].to_pylist(), encoder.encode(block["text"])
            ):
                ids = np.append(text_ids, np.uint32(end_id)).astype("<u4", copy=False)
                for start, end in iter_piece_bounds(len(ids), capacity, max_slack):
                    yield Piece(
                        doc_id, start, end - start, len(ids), ids[start:end].tobytes()
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequence_ids = count(first_batch["partition"][0].as_py() << 32)
        packed_rows = _assign_offsets(
            pack_sequences(tokenize_and_split(chain([first_batch], batches)), capacity),
            sequence_ids,
        )
        for rows in batched(
            packed_rows, max(1, _TOKENS_PER_BATCH // max(capacity, 256))
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    # The first sort makes row order deterministic, so a retried task builds the same sequences. The
    # second reorders rows pseudo-randomly, so that duplicate documents do not share a sequence.
    texts_df = (
        docs.select(F.col(key).alias("id"), to_valid_utf8(text).alias("text"))
        .sortWithinPartitions("id", "text")
        .withColumn("place", F.xxhash64(F.monotonically_increasing_id()))
        .sortWithinPartitions("place")
        .select("id", "text", F.spark_partition_id().alias("partition"))
    )
    return texts_df.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces_df: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and ``piece_lengths`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def iter_piece_bounds(
    num_tokens: int, capacity: int, max_slack: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each piece of a document with ``num_tokens`` tokens."""
    start = 0
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        size_class = capacity // length
        if size_class < NUM_CLASSES and capacity // size_class - length > max_slack:
            length = capacity // (size_class + 1)
        yield start, start + length
        start += length


def pack_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into sequences by size class, then repack the sequences still open at the end."""
    open_sequences: dict[int, list[Piece]] = {}
    short_pieces: list[Piece] = []
    remaining_capacity = capacity
    for piece in pieces:
        size_class = capacity // piece.length
        if size_class < NUM_CLASSES:
            open_sequences.setdefault(size_class, []).append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
            continue
        if piece.length > remaining_capacity:
            yield short_pieces
            short_pieces, remaining_capacity = [], capacity
        short_pieces.append(piece)
        remaining_capacity -= piece.length
    remaining_pieces = [
        piece for sequence in open_sequences.values() for piece in sequence
    ]
    yield from _first_fit_decreasing(remaining_pieces + short_pieces, capacity)


def _first_fit_decreasing(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    pending = sorted(pieces, key=lambda piece: -piece.length)
    while pending:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for piece in pending:
            if piece.length <= remaining_capacity:
                sequence.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred.append(piece)
        yield sequence
        pending = deferred


def _assign_offsets(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
