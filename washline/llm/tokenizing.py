"""Batch tokenization and sentence boundary detection using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from washline.llm.words import WordIndex, hash_ranges, concat_ranges

_SENTENCE_END = re.compile(r"[.!?](?=[\x20\x09-\x0D])|[^\x20\x09-\x0D](?=[\r\n])")

# Synthetic text used to check whether a tokenizer's ids depend on case, whitespace or adjacent words.
_PROBE_TEXT = "The cat's HAT,  a\tnew\nline.\r\n\x0b\x0cNew York 1,024. x2, (é) e\u0301 \u0301a 東京 ... it 's e.g. a-b, .a ,"


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with the exclusive end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class TextEncoder:
    """Encodes each text as a whole. Sentences end at a word ending in ``.``, ``!`` or ``?``, or at a line end."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> Tokens:
        ids, text_ends, sentence_ends = [], [], []
        for text in map(bytes.decode, texts):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_char_ends = [
                match.end() for match in _SENTENCE_END.finditer(text + "\n")
            ]
            sentence_ends.extend(
                len(ids)
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], sentence_char_ends
                )
            )
            ids.extend(encoding.ids)
            text_ends.append(len(ids))
        return Tokens(
            np.array(ids, np.uint32),
            np.array(text_ends, np.int64),
            np.array(sentence_ends, np.int64),
        )


class WordEncoder:
    """Equivalent to :class:`TextEncoder` but several times faster, for case- and whitespace-insensitive tokenizers.

    These tokenizers encode a word the same way in any context, so ids are cached per word and only cache misses are
    tokenized. The cache is a fixed-size table, keyed by 64-bit word hash, whose entries point into a pool of token ids.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 21) -> None:
        self._tokenizer = tokenizer
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._pool = np.empty(2 << slot_bits, np.uint32)
        self._used = 0

    def encode(self, texts: Sequence[bytes]) -> Tokens:
        words = WordIndex([self._folded(text) for text in texts])
        last_bytes = words.octets[words.ends - 1]
        next_bytes = words.octets[words.ends]
        # A period or comma after a letter is a separate token; splitting it off leaves far fewer distinct cache keys.
        should_split = _build_membership_table(b".,")[last_bytes] & (
            words.octets[words.ends - 2] - np.uint8(ord("a")) < 26
        )
        pretoken_bounds = np.concatenate([[0], np.cumsum(should_split + 1)])
        starts = np.repeat(words.starts, should_split + 1)
        ends = np.repeat(words.ends, should_split + 1)
        split_indices = pretoken_bounds[:-1][should_split]
        ends[split_indices] -= 1
        starts[split_indices + 1] = ends[split_indices]

        entries = self._look_up(words.data, starts, ends)
        counts = entries["count"].astype(np.int64)
        token_offsets = np.concatenate([[0], np.cumsum(counts)])[pretoken_bounds]
        is_sentence_end = (
            _build_membership_table(b".!?")[last_bytes]
            | _build_membership_table(b"\r\n")[next_bytes]
        )
        ids = self._pool[concat_ranges(entries["start"], counts)]
        return Tokens(
            ids, token_offsets[words.first[1:]], token_offsets[1:][is_sentence_end]
        )

    def _folded(self, text: bytes) -> bytes:
        """Lowercase the text, unless that could create or break a match for an added token, which is case-sensitive."""
        lowered = text.lower()
        return text if any(token in lowered for token in self._added) else lowered

    def _look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self._used > 1.75 * len(self._slots):
            self._slots[:], self._used = 0, 0
        hashes = hash_ranges(data, starts, ends)
        slots = (hashes >> self._shift).astype(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        unique_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = np.empty(len(unique_misses), self._slots.dtype)
        new_entries["hash"] = unique_hashes
        new_entries["start"], new_entries["count"] = self._learn(
            [
                data[start:end].decode()
                for start, end in zip(
                    starts[unique_misses].tolist(), ends[unique_misses].tolist()
                )
            ]
        )
        entries[misses], self._slots[slots[unique_misses]] = (
            new_entries[inverse],
            new_entries,
        )
        return entries

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words``, append their ids to the pool, and return each word's pool offset and token count."""
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        start, self._used = self._used, self._used + int(counts.sum())
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = np.fromiter(
            chain.from_iterable(ids), np.uint32, self._used - start
        )
        return start + np.cumsum(counts) - counts, counts


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder | WordEncoder:
    """Return the fastest encoder compatible with a JSON tokenizer definition. Cached per worker across tasks."""
    # Each task has one core. By default the tokenizer starts a thread, each with its own cache, per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    word_encoder = WordEncoder(tokenizer)
    probe = [_PROBE_TEXT.encode()]
    return (
        word_encoder
        if np.array_equal(
            text_encoder.encode(probe).ids, word_encoder.encode(probe).ids
        )
        else text_encoder
    )


def _build_membership_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table
