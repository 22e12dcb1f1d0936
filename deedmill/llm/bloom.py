"""Size-bounded blocked Bloom filters, implemented with DataFrame functions only.

Each value maps to three bits of a single 64-bit word, one in each 21-bit lane. The filter is built
as a table of the words that can produce a match, then folded with bitwise OR into eight-word lines
(one per table row) to fit the broadcast limit. Folding never clears a bit, so it introduces no
false negatives, and broadcasting avoids shuffling the probe side.

The false positive rate is about 1% at 40 values per line and 6% at 80.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.sources.scratch import materialize, materialize_with_count

_LANE_BITS = 21
_LANE_OFFSETS = (0, 21, 42)
_LANE_MASK = (1 << _LANE_BITS) - 1
_WORDS_PER_LINE = 8


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that may return false positives but never false negatives."""

    table: DataFrame
    words: int
    """The number of words before folding."""
    lines: int
    """The maximum number of rows in ``table``."""

    @classmethod
    def build(
        cls,
        df: DataFrame,
        value: Column,
        expected_rows: int,
        max_lines: int,
        min_hits: int = 1,
    ) -> Self:
        """Build a filter of the values that occur at least ``min_hits`` times in ``df``.

        Hits are counted per bit, with map-side aggregation. ``expected_rows`` sizes the filter; an
        underestimate only raises the false positive rate. The filter has at least one line.
        """
        num_words = max(expected_rows, 1)
        hits_df = _hashed(df, value, num_words).select(
            "word", F.explode(F.array(*_bit_positions())).alias("bit")
        )
        set_bits_df = (
            hits_df.groupBy("word", "bit").count().filter(F.col("count") >= min_hits)
        )
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), "bit")
        lane_checks = [
            F.col("cells").bitwiseAND(_LANE_MASK << offset) != 0
            for offset in _LANE_OFFSETS
        ]
        words_df, count = materialize_with_count(
            set_bits_df.groupBy("word")
            .agg(F.bit_or(bit_mask).alias("cells"))
            .filter(reduce(operator.and_, lane_checks))
        )

        num_lines = max(min(count, max_lines), 1)
        line, slot = _folded_position(num_lines)
        slots = (
            F.bit_or(F.when(slot == slot_index, F.col("cells")).otherwise(0))
            for slot_index in range(_WORDS_PER_LINE)
        )
        filter_df = words_df.groupBy(line.alias("line")).agg(
            F.array(*slots).alias("slots")
        )
        return cls(materialize(filter_df), num_words, num_lines)

    def split(self, df: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches, without a shuffle.

        ``value`` must have the same data type as the column used to build the filter.
        """
        line, slot = _folded_position(self.lines)
        probe_df = _hashed(df, value, self.words).withColumn("line", line)
        joined_df = probe_df.join(F.broadcast(self.table), "line", "left")
        bits = F.coalesce(F.get("slots", slot), F.lit(0))
        is_match = reduce(
            operator.and_, [F.getbit(bits, bit) == 1 for bit in _bit_positions()]
        )
        return joined_df.filter(~is_match).select("probed.*"), joined_df.filter(
            is_match
        ).select("probed.*")


def _hashed(df: DataFrame, value: Column, num_words: int) -> DataFrame:
    """Wrap each row in a ``probed`` struct and add its ``word`` index and a bit-selection hash."""
    return df.select(
        F.struct("*").alias("probed"), F.xxhash64(value).alias("digest")
    ).select(
        "probed",
        F.pmod("digest", F.lit(num_words)).alias("word"),
        F.xxhash64("digest").alias("lanes"),
    )


def _bit_positions() -> list[Column]:
    return [
        (
            F.shiftright("lanes", offset).bitwiseAND(_LANE_MASK) % _LANE_BITS + offset
        ).cast("int")
        for offset in _LANE_OFFSETS
    ]


def _folded_position(num_lines: int) -> tuple[Column, Column]:
    """Return the line and slot index of a word after folding."""
    quotient = F.call_function("div", "word", F.lit(num_lines))
    return F.col("word") % num_lines, (quotient % _WORDS_PER_LINE).cast("int")
