"""Sharded, interpolated modified Kneser-Ney language models, one per language.

Based on Chen and Goodman, *An empirical study of smoothing techniques for language modeling*
(1998). Training counts the highest-order n-grams and derives the continuation counts of each lower
order from the order above, without pruning. The model is a table, sharded by n-gram hash, that
stores each n-gram's count and the counts of the words that follow it.

Scoring joins texts to that table. Each block of documents sends its distinct n-grams to the shards
as lookup requests, then interpolates word probabilities from the responses. No task holds more than
one block or shard, and deduplicating n-grams within each block avoids hot keys. The shard count
equals the number of shuffle partitions, or is higher for large training sets.

Words are identified by a 32-bit hash, and n-grams by a 40-bit hash within their shard. With a
million entries in a shard, about one unseen n-gram in a million collides with a seen one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedmill.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    serialize_by_shard,
    dense_ranks,
    sort_with_indices,
    sum_by_rank,
    deserialize_columns,
    deserialize_all,
    deserialize_runs,
    serialize_columns,
    serialize_runs,
)
from deedmill.llm.texts import (
    iter_block_slices,
    to_valid_utf8,
    find_run_starts,
    split_words,
    iter_text_blocks,
)
from deedmill.operators.frames import union_all
from deedmill.operators.skew import get_shuffle_partitions
from deedmill.sources.scratch import materialize, scratch_path, scratch_scope

MAX_LANGUAGES = 10_000
# Discounts for counts 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BLOCK_BYTES = 2 << 20
_LOOKUP_REQUEST_BYTES = 1 << 20
_TEXT_BYTES_PER_SHARD = 16 << 20
_EDGE_PUNCTUATION = ".,;:!?\"'()«»„“”‘’¿¡"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_BEGIN, _END = 0, 1
_WORD_BITS, _KEY_BITS = 32, 40
_WORD_MASK = np.uint64((1 << _WORD_BITS) - 1)
_KEY_MASK = np.uint64((1 << _KEY_BITS) - 1)
# Values stored per n-gram: its count, the total count of the words that follow it, and the number
# of those words with a count of 1, 2 and 3+.
_LOOKUP_RESULT_WIDTH = 5
# Messages at level k refer to (k + 1)-grams. These reserved levels carry a block's encoded text.
_CODES, _VOCABULARY = -2, -1


@dataclass(frozen=True)
class NgramModel:
    """A trained model, valid only for the lifetime of the scratch scope it was trained in."""

    counts: DataFrame
    languages: tuple[str | None, ...]
    spectrum: np.ndarray
    """Counts of counts by order and language: the total count, then n1, n2, n3, n4 and n5+."""
    shards: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, *, text: str = "text", lang: str = "lang"
    ) -> Self:
        """Train a model on all n-grams in ``docs``. Null is treated as its own language.

        Words are split on whitespace, lowercased and stripped of surrounding punctuation, and all
        digits are normalized to 0. Each text is padded with begin tokens and gets one end token.
        """
        if order < 1:
            raise ValueError("the order of a model is at least 1")
        spark = docs.sparkSession
        texts_df = docs.select(*_language_and_text(lang, text))
        sizes_df = docs.groupBy(F.col(lang).cast("string")).agg(
            F.sum(F.octet_length(text))
        )
        language_bytes = dict(sizes_df.take(MAX_LANGUAGES + 1))
        languages = tuple(language_bytes)
        total_bytes = sum(filter(None, language_bytes.values()))
        num_shards = max(
            get_shuffle_partitions(docs), total_bytes // _TEXT_BYTES_PER_SHARD
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"column {lang} has over {MAX_LANGUAGES} values; is it the language?"
            )

        def count_highest_order(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                vocabulary, codes, _ = _encode_words(block, languages, order)
                ids, positions = vocabulary.take(codes), _non_padding_positions(
                    vocabulary, codes
                )
                yield _count_ngrams(
                    [ids[positions - lag] for lag in reversed(range(order))], num_shards
                )

        def count_continuations(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _count_ngrams(words[1:], num_shards)
                for words, _ in _iter_ngram_counts(batches)
            )

        def build_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for words, counts in _iter_ngram_counts(batches):
                yield from _build_model_entries(words, counts, num_shards)

        path = scratch_path(spark)
        with scratch_scope(spark):
            count_dfs = [
                materialize(
                    _merged(
                        texts_df.mapInArrow(count_highest_order, PAYLOAD_SCHEMA),
                        _sum_by_words,
                    )
                )
            ]
            while len(count_dfs) < order:
                continuations_df = count_dfs[-1].mapInArrow(
                    count_continuations, PAYLOAD_SCHEMA
                )
                count_dfs.append(materialize(_merged(continuations_df, _sum_by_words)))
            ngrams_df = union_all(count_dfs)
            counts_of_counts = _counts_of_counts(ngrams_df, order, len(languages))
            _merged(
                ngrams_df.mapInArrow(build_entries, PAYLOAD_SCHEMA), _sum_by_key
            ).write.parquet(path)
        return cls(
            spark.read.schema(PAYLOAD_SCHEMA).parquet(path),
            languages,
            counts_of_counts,
            num_shards,
        )

    def perplexities(
        self,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        lang: str = "lang",
    ) -> DataFrame:
        """Return ``key``, ``lang``, ``n_words`` and ``perplexity`` for every row.

        Perplexity is computed over all words plus the end token. It is null for texts without words
        and for languages not seen in training.
        """
        languages = self.languages
        counts_of_counts = self.spectrum
        num_shards = self.shards
        order = len(counts_of_counts)
        doc_schema = (
            f"id {docs.schema[key].dataType.simpleString()}, lang string, n_words long"
        )
        message_schema = StructType.fromDDL(
            f"{PAYLOAD_SCHEMA}, level long, block long, docs array<struct<{doc_schema}>>"
        )
        arrow_schema = to_arrow_schema(message_schema)

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, block in enumerate(
                iter_text_blocks(batches, _BLOCK_BYTES), first_block_id
            ):
                vocabulary, codes, n_words = _encode_words(block, languages, order)
                # Pass the block's own data through the join under a unique negative shard id.
                doc_metadata = block.drop_columns("text").append_column(
                    "n_words", pa.array(n_words)
                )
                header = {"shard": ~block_id, "block": block_id}
                messages = [
                    header
                    | {"level": _VOCABULARY, "parcel": serialize_columns([vocabulary])},
                    header
                    | {
                        "level": _CODES,
                        "parcel": serialize_columns([codes]),
                        "docs": doc_metadata.to_pylist(),
                    },
                ]
                for level, keys in enumerate(
                    _iter_keys_by_order(vocabulary, codes, order, num_shards)
                ):
                    keys.sort()
                    keys = keys.take(find_run_starts(keys))
                    requests = serialize_by_shard([keys], keys >> _KEY_BITS).to_pylist()
                    messages += [
                        request | {"level": level, "block": block_id}
                        for request in requests
                    ]
                yield pa.RecordBatch.from_pylist(messages, arrow_schema)

        # Sort so that a retried task produces the same blocks.
        texts_df = docs.select(F.col(key).alias("id"), *_language_and_text(lang, text))
        requests_df = texts_df.sortWithinPartitions("id", "lang", "text").mapInArrow(
            build_requests, message_schema
        )
        cogrouped = requests_df.groupBy("shard").cogroup(self.counts.groupBy("shard"))
        responses_df = cogrouped.applyInArrow(
            lambda requests, shard: _lookup_in_shard(requests, shard, order),
            message_schema,
        )
        scored_df = responses_df.groupBy("block").applyInArrow(
            lambda block: _compute_perplexities(block, counts_of_counts, num_shards),
            f"{doc_schema}, perplexity double",
        )
        return scored_df.toDF(key, lang, "n_words", "perplexity")


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _language_and_text(lang: str, text: str) -> list[Column]:
    return [F.col(lang).cast("string").alias("lang"), to_valid_utf8(text).alias("text")]


def _encode_words(
    block: pa.RecordBatch, languages: Sequence[str | None], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a vocabulary of ids, the padded texts as flat indices into it, and words per text.

    An id has the language index in its high bits and the word hash in its low bits. Unknown
    languages get index ``len(languages)``.
    """
    words = split_words(block["text"])
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(normalized)], normalized.cast("string")), " "
    )
    word_bytes = (
        joined[0].as_buffer().to_pybytes().translate(_DIGITS_TO_ZERO).split(b" ")
    )
    hashes = map(xxhash.xxh32_intdigest, word_bytes)
    word_ids = np.maximum(np.fromiter(hashes, np.uint64, len(word_bytes)), _END + 1)
    word_ids = np.concatenate([np.array([_BEGIN, _END], np.uint64), word_ids])

    n_words = np.bincount(words.rows, minlength=len(block))
    codes = np.full(len(words.codes) + order * len(block), _BEGIN)
    codes[np.arange(len(words.codes)) + order * words.rows + order - 1] = (
        words.codes + (_END + 1)
    )
    codes[np.cumsum(n_words + order) - 1] = _END

    known_langs = pa.array(languages, block["lang"].type)
    lang_ids = (
        pc.index_in(block["lang"], known_langs).fill_null(len(known_langs)).to_numpy()
    )
    lang_ids = np.repeat(lang_ids, n_words + order)
    # Assign each vocabulary entry to one language that uses it, and append entries for the others.
    entry_lang_ids = np.zeros(len(word_ids), lang_ids.dtype)
    entry_lang_ids[codes] = lang_ids
    conflicts = np.flatnonzero(entry_lang_ids.take(codes) != lang_ids)
    extra_ids = lang_ids.take(conflicts).astype(
        np.uint64
    ) << _WORD_BITS | word_ids.take(codes[conflicts])
    extra_ids = pa.array(extra_ids).dictionary_encode()
    codes[conflicts] = len(word_ids) + extra_ids.indices.to_numpy()
    word_ids |= entry_lang_ids.astype(np.uint64) << _WORD_BITS
    return np.concatenate([word_ids, extra_ids.dictionary.to_numpy()]), codes, n_words


def _non_padding_positions(vocabulary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the positions of non-padding tokens. Each language has its own padding entry."""
    return np.flatnonzero((vocabulary & _WORD_MASK != _BEGIN).take(codes))


def _extend_hashes(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word id, using the SplitMix64 mixing function."""
    mixed = hashes + ids
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def _to_shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Build keys that sort by shard: shard id in the high bits, n-gram hash in the low bits."""
    keys = hashes >> _KEY_BITS
    keys *= num_shards
    keys >>= 64 - _KEY_BITS
    keys <<= _KEY_BITS
    keys |= hashes & _KEY_MASK
    return keys


def _ngram_keys(words: Columns, num_shards: int) -> np.ndarray:
    return _to_shard_keys(reduce(_extend_hashes, words, np.uint64(0)), num_shards)


def _iter_keys_by_order(
    vocabulary: np.ndarray, codes: np.ndarray, order: int, num_shards: int
) -> Iterator[np.ndarray]:
    """Yield the vocabulary's unigram keys, then keys of the 2-, 3-, ... grams ending at each position."""
    hashes = _extend_hashes(np.uint64(0), vocabulary)
    yield _to_shard_keys(hashes, num_shards)
    ids = vocabulary.take(codes)
    hashes = hashes.take(codes)
    for _ in range(1, order):
        hashes = _extend_hashes(np.roll(hashes, 1), ids)
        yield _to_shard_keys(hashes, num_shards)


def _iter_ngram_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Columns, np.ndarray]]:
    """Yield the word columns and counts from each payload of n-gram counts."""
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        *words, counts = deserialize_columns(payload.as_py())
        yield [column.astype(np.uint64, copy=False) for column in words], counts


def _count_ngrams(words: Columns, num_shards: int) -> pa.RecordBatch:
    """Count n-grams, given as one column per word position, and partition the counts by shard."""
    # A single sort by shard, first word and partial hash groups nearly all identical n-grams.
    # The few remaining duplicates are summed when the shard is merged.
    keys = _ngram_keys(words, num_shards)
    word_bits = int(words[0].max()).bit_length()
    hash_bits = max(0, 64 - num_shards.bit_length() - word_bits)
    sort_prefixes = keys >> _KEY_BITS << word_bits | words[0]
    _, sort_indices = sort_with_indices(
        sort_prefixes << hash_bits | keys & ((1 << hash_bits) - 1)
    )
    keys = keys.take(sort_indices)
    starts = find_run_starts(keys)
    first_indices = sort_indices.take(starts)
    counts = np.diff(starts, append=len(sort_indices)).view(np.uint64)
    ngrams = [column.take(first_indices) for column in words]
    return serialize_by_shard([*ngrams, counts], keys.take(starts) >> _KEY_BITS)


def _merged(payloads_df: DataFrame, merge: Callable[[Columns], Columns]) -> DataFrame:
    """Combine each shard's payloads into one by applying ``merge`` to all their rows."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        payload = serialize_columns(
            merge(deserialize_all(shard["parcel"])), is_sorted=True
        )
        return pa.table({"shard": shard["shard"][:1], "parcel": [payload]})

    return payloads_df.groupBy("shard").applyInArrow(merge_shard, PAYLOAD_SCHEMA)


def _sum_by_words(ngrams: Columns) -> Columns:
    *words, counts = ngrams
    first_word_ranks = dense_ranks(words[0]).astype(np.uint64)
    hash_bits = 64 - len(first_word_ranks).bit_length()
    hashes = reduce(_extend_hashes, words, np.uint64(0)) >> (64 - hash_bits)
    return sum_by_rank(first_word_ranks << hash_bits | hashes, words, [counts])[1:]


def _sum_by_key(entries: Columns) -> Columns:
    return sum_by_rank(entries[0], [], entries[1:])


def _build_model_entries(
    words: Columns, counts: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield model entries for the n-gram counts and for the statistics of their contexts."""
    keys, sort_indices = sort_with_indices(_ngram_keys(words, num_shards))
    yield serialize_by_shard(
        [keys, counts[sort_indices], *np.zeros((4, len(keys)), np.uint8)],
        keys >> _KEY_BITS,
    )
    if len(words) > 1:
        context_keys = _ngram_keys(words[:-1], num_shards)
        keys, *context_stats = _sum_by_key(
            [context_keys, counts, counts == 1, counts == 2, counts > 2]
        )
        yield serialize_by_shard(
            [keys, np.zeros(len(keys), np.uint8), *context_stats], keys >> _KEY_BITS
        )


def _counts_of_counts(ngrams: DataFrame, order: int, num_languages: int) -> np.ndarray:
    shape = (order, num_languages + 1, 6)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, np.int64)
        for words, counts in _iter_ngram_counts(batches):
            lang_ids = (words[0] >> _WORD_BITS).astype(int)
            histogram = partial[len(words) - 1].ravel()
            np.add.at(histogram, 6 * lang_ids, counts.astype(int))
            np.add.at(histogram, 6 * lang_ids + np.minimum(counts, 5).astype(int), 1)
        cells = np.flatnonzero(partial)
        yield pa.record_batch({"cell": cells, "count": partial.ravel()[cells]})

    counts_of_counts = np.zeros(shape, np.int64)
    partials_df = ngrams.mapInArrow(count_partition, "cell long, count long")
    for cell, total in partials_df.groupBy("cell").sum("count").collect():
        counts_of_counts.flat[cell] = total
    return counts_of_counts


def _build_key_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps query keys to indices in a shard's sorted keys, or -1 if missing.

    Hashes are uniformly distributed, so a bucket index on their leading bits locates nearly all
    keys within two probes. Only the rest need a binary search, which stalls on memory at each step.
    """
    shift = _KEY_BITS - len(keys).bit_length()

    def to_buckets(values: np.ndarray) -> np.ndarray:
        return ((values & _KEY_MASK) >> shift).view(np.int64)

    bucket_sizes = np.bincount(to_buckets(keys), minlength=1 << (_KEY_BITS - shift))
    starts = np.cumulative_sum(
        bucket_sizes, dtype=np.min_scalar_type(len(keys)), include_initial=True
    )
    padded_keys = np.append(keys, ~np.uint64(0))

    def lookup(query_keys: np.ndarray) -> np.ndarray:
        indices = starts.take(to_buckets(query_keys)).astype(np.int64)
        for _ in range(2):
            indices += padded_keys.take(indices) < query_keys
        unresolved = np.flatnonzero(padded_keys.take(indices) < query_keys)
        indices[unresolved] = np.searchsorted(padded_keys, query_keys[unresolved])
        return np.where(padded_keys.take(indices) == query_keys, indices, -1)

    return lookup


def _lookup_in_shard(requests: pa.Table, shard: pa.Table, order: int) -> pa.Table:
    """Replace each payload of keys with the shard's values for them, or zeros for missing keys.

    Highest-order n-grams are never used as a context, so only their count is returned.
    """
    if not len(requests) or requests["shard"][0].as_py() < 0:
        return requests
    keys, *values = deserialize_all(shard["parcel"]) or np.zeros(
        (1 + _LOOKUP_RESULT_WIDTH, 0), np.uint64
    )
    # Append a row of zeros so that missing keys (index -1) resolve to zero.
    lookup, values = _build_key_lookup(keys), [
        np.pad(column, (0, 1)) for column in values
    ]
    responses = []
    for level in range(order):
        level_requests = requests.filter(pc.equal(requests["level"], level))
        payloads = []
        columns = values if level < order - 1 else values[:1]
        for block_slice in iter_block_slices(
            level_requests["parcel"], _LOOKUP_REQUEST_BYTES
        ):
            (query_keys,), starts = deserialize_runs(
                level_requests["parcel"][block_slice].to_pylist()
            )
            indices = lookup(query_keys)
            payloads += serialize_runs(
                [column.take(indices) for column in columns], starts
            )
        responses.append(
            level_requests.set_column(
                1, "parcel", pa.array(payloads, level_requests["parcel"].type)
            )
        )
    return pa.concat_tables(responses)


def _compute_perplexities(
    messages: pa.Table, counts_of_counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Compute each document's perplexity from a block's encoded text and its lookup responses."""
    messages = messages.sort_by([("level", "ascending"), ("shard", "ascending")])
    docs = pa.Table.from_struct_array(messages["docs"][0].values)

    def read_level(level: int) -> Columns:
        return deserialize_all(
            messages["parcel"].filter(pc.equal(messages["level"], level))
        )

    vocabulary = read_level(_VOCABULARY)[0].astype(np.uint64)
    codes = read_level(_CODES)[0].astype(int)
    indices_by_level = map(
        dense_ranks,
        _iter_keys_by_order(vocabulary, codes, len(counts_of_counts), num_shards),
    )
    # Indexed by order, then count (0, 1, 2, 3+), then language.
    discount_table = np.array(
        [
            [(0, *discounts(*row[1:5])) for row in level]
            for level in counts_of_counts.tolist()
        ]
    ).swapaxes(1, 2)

    def apply_discount(
        level: int, counts: np.ndarray, lang_ids: np.ndarray
    ) -> np.ndarray:
        return counts - discount_table[level].T.take(
            4 * lang_ids + np.minimum(counts, 3).astype(np.int8)
        )

    # Interpolate unigrams with a uniform distribution over the vocabulary plus one unknown word.
    total, n1, n2, *n3_plus = counts_of_counts[0].T
    backoff_mass = (discount_table[0, 1:] * [n1, n2, sum(n3_plus)]).sum(axis=0) / (
        n1 + n2 + sum(n3_plus) + 1
    )
    response_indices, (counts, *context_stats) = next(indices_by_level), read_level(0)
    lang_ids = (vocabulary >> _WORD_BITS).astype(int)
    probability = apply_discount(
        0, counts.take(response_indices), lang_ids
    ) + backoff_mass.take(lang_ids)
    probability /= np.where(total > 0, total, np.nan).take(lang_ids)

    # Expand from one value per vocabulary entry to one value per token position.
    positions = _non_padding_positions(vocabulary, codes)
    word_codes = codes.take(positions)
    response_indices = response_indices.take(codes)
    lang_ids, probability = lang_ids.take(word_codes), probability.take(word_codes)
    for level in range(1, len(counts_of_counts)):
        contexts = response_indices.take(positions - 1).astype(int)
        matched = np.flatnonzero((context_stats[0] > 0).take(contexts))
        contexts, matched_lang_ids = contexts.take(matched), lang_ids.take(matched)
        total, *type_counts = (column.take(contexts) for column in context_stats)
        backoff_mass = sum(
            discount_table[level, k].take(matched_lang_ids) * n_k
            for k, n_k in enumerate(type_counts, 1)
        )
        response_indices, (counts, *context_stats) = next(indices_by_level), read_level(
            level
        )
        discounted = apply_discount(
            level,
            counts.take(response_indices.take(positions.take(matched))),
            matched_lang_ids,
        )
        probability[matched] = (
            discounted + backoff_mass * probability.take(matched)
        ) / total

    n_tokens = docs["n_words"].to_numpy() + 1
    perplexity = np.exp(
        -np.add.reduceat(np.log(probability), np.cumsum(n_tokens) - n_tokens) / n_tokens
    )
    return docs.append_column(
        "perplexity", pa.array(perplexity, mask=(n_tokens == 1) | np.isnan(perplexity))
    )
