"""Token ids for a batch of texts, with each distinct word encoded only once."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedmill.llm.texts import concat_ranges

_SPACE_BYTE = 0x20
# In UTF-8, all white space begins with an ASCII control character, the space or one of these.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
_SEPARATORS = b" \n"
_TRAILING_PUNCTUATION = b".,;:!?"
_REMEMBERED_BYTES = 32 << 20


def is_plain_byte_level_bpe(definition: str) -> bool:
    """Whether a tokenizer is a plain byte-level BPE, whose tokens never reach across words."""
    settings = json.loads(definition)
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        settings.get("normalizer") is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in settings.get("added_tokens", ())
        )
    )


class BatchEncoder:
    """Gives the ids that a ``tokenizers`` tokenizer gives, without special tokens added.

    A byte-level BPE always starts a new token at a space or line feed that is followed by anything
    but white space, and at a punctuation mark behind a letter. Texts are cut at those places, and
    only the pieces not seen before, a small share of running text, go through the tokenizer. Any
    other kind of tokenizer is given the whole texts.
    """

    def __init__(self, definition: str, word_by_word: bool) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A model's own word cache belongs to the thread and outlives the tokenizer, so a reused
        # worker would keep one for every task that it has run.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._word_by_word = word_by_word

        # A byte-level vocabulary spells each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        added = self._tokenizer.get_added_tokens_decoder().values()
        added_leads = [token.content.encode()[0] for token in added]
        self._begins_word = np.arange(256) > _SPACE_BYTE
        self._begins_word[[*_WHITESPACE_LEAD_BYTES, *added_leads]] = False

        in_added = set("".join(token.content for token in added).encode())
        self._separators = set(_SEPARATORS) - in_added
        self._is_mark = np.isin(
            np.arange(256), list(set(_TRAILING_PUNCTUATION) - in_added)
        )
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, none of which may be null, as unsigned 32-bit integers."""
        if not self._word_by_word:
            return (np.array(ids, np.uint32) for ids in self._ids(texts))
        data, text_offsets = _strings_to_buffers(texts)
        cuts = self._word_starts(data, text_offsets)
        cuts[self._closing_marks(data)] = True
        cuts[text_offsets] = True
        word_offsets = np.flatnonzero(cuts)
        words = _buffers_to_strings(data, word_offsets).dictionary_encode()

        codes = self._remember(words.dictionary)[words.indices.to_numpy()]
        known_ids, bounds = self._known_ids, self._bounds
        lengths = np.diff(bounds)
        return (
            known_ids[
                concat_ranges(bounds[codes[first:end]], lengths[codes[first:end]])
            ]
            for first, end in pairwise(np.searchsorted(word_offsets, text_offsets))
        )

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among the known ones, to which the new ones are added."""
        held = self._known_words, self._known_ids, self._bounds
        if sum(part.nbytes for part in held) > _REMEMBERED_BYTES:
            self._forget()
        found = pc.index_in(self._known_words, words)
        places = np.full(len(words), -1, np.int32)
        places[found.drop_null().to_numpy()] = pc.indices_nonzero(
            found.is_valid()
        ).to_numpy()
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self._known_words) + np.arange(len(new))
            new_words = words.take(new)
            ids, bounds = self._encode_distinct(new_words)
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._bounds = np.append(self._bounds, len(self._known_ids) + bounds[1:])
            self._known_ids = np.append(self._known_ids, ids)
        return places

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and where each word's begin. Words share calls where they can."""
        data, offsets = _strings_to_buffers(words)
        own_call = ~self._word_starts(data, offsets)[offsets]
        own_call[::_WORDS_PER_CALL] = True
        calls = _buffers_to_strings(data, offsets[own_call])
        ids = np.fromiter(chain.from_iterable(self._ids(calls)), np.uint32)
        token_offsets = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        if token_offsets[-1] != len(data):
            raise ValueError("the tokenizer's vocabulary does not cover all bytes")
        return ids, np.searchsorted(token_offsets, offsets)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each position, and the end: whether a separator with a word behind it is there."""
        starts = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            places = np.flatnonzero(data[:-1] == separator)
            starts[places] = self._begins_word[data[1:][places]]
        starts[offsets - 1] = False
        return starts

    def _closing_marks(self, data: np.ndarray) -> np.ndarray:
        """The positions of the punctuation marks that end a word."""
        places = np.flatnonzero(data[2:] <= _SPACE_BYTE)
        return (
            places[self._is_letter[data[places]] & self._is_mark[data[1:][places]]] + 1
        )

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return (
            encode([text.as_py()], add_special_tokens=False)[0].ids for text in texts
        )


def _strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
