"""Batch tokenization that caches token ids so that each distinct word is encoded only once."""

import json
import os
import re
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsloom.llm.words import as_lists, texts_from_bytes, counts_to_offsets, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum number of words in each encoder's cache (about 40 MB).
REMEMBERED_WORDS = 1_000_000

# Exponential decay applied to the usage counts of cached words on every batch.
DECAY_FACTOR = 0.97

# Number of uncached words concatenated into a single tokenizer input.
WORDS_PER_CALL = 64

# Character class by UTF-8 lead byte. C2, E1, E2 and E3 stay unknown because they can start multi-byte whitespace.
_UNKNOWN, _LETTER, _SPACE, _BREAK, _OTHER_ASCII, _OTHER_WIDE = range(6)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[0x21:0x7F], _BYTE_CLASSES[0xC3:0xE1], _BYTE_CLASSES[0xE4:] = (
    _OTHER_ASCII,
    _OTHER_WIDE,
    _OTHER_WIDE,
)
(
    _BYTE_CLASSES[list(ascii_letters.encode())],
    _BYTE_CLASSES[0x20],
    _BYTE_CLASSES[0x09:0x0E],
) = (_LETTER, _SPACE, _BREAK)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``path``, or from the default file in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class TokenEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``definition`` is the content of a tokenizer file. Plain byte-level BPE never merges across word boundaries, so
    texts are split into words, most of which are cache hits. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts that contain a special token are not split into words."""
        if not self._can_cut:
            return self._encode_whole(texts)
        data, offsets = utf8_bytes(texts)
        byte_classes = _BYTE_CLASSES.take(data)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for text_idx in np.flatnonzero(
                pc.match_substring_regex(texts, re.escape(token.content))
            ):
                byte_classes[offsets[text_idx] : offsets[text_idx + 1]] = _UNKNOWN
        boundaries = _find_word_boundaries(byte_classes, offsets)
        words = texts_from_bytes(data, boundaries).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return as_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        slots = np.full(len(words), -1)
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_miss = slots < 0
        has_space = pc.match_substring_regex(
            words.filter(is_miss), r"^ [!-~\p{L}]"
        ).to_numpy(zero_copy_only=False)
        space_prefixed = np.flatnonzero(is_miss)[has_space]
        unprefixed = np.flatnonzero(is_miss)[~has_space]
        misses = np.concatenate([space_prefixed, unprefixed])
        slots[misses] = len(self._known_words) + np.arange(len(misses))

        new_ids = self._encode_joined(words.take(space_prefixed)), self._encode_whole(
            words.take(unprefixed)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays([self._known_words, words.take(misses)])
        self._uses = np.concatenate(
            [self._uses * DECAY_FACTOR + (matches >= 0), np.ones(len(misses))]
        )
        ids = self._known_ids.take(slots)
        while (
            len(self._known_words) > REMEMBERED_WORDS
            or self._known_ids.nbytes > 40 * REMEMBERED_WORDS
        ):
            self._forget_least_used()
        return ids

    def _forget_least_used(self) -> None:
        """Evict the least frequently used quarter of the cache to make room for a new language or source."""
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._known_words, self._known_ids = self._known_words.take(
            retained
        ), self._known_ids.take(retained)
        self._uses = self._uses[retained]

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in concatenated chunks, then split the ids per word by byte offset."""
        data, offsets = utf8_bytes(words)
        ids = self._encode_whole(
            texts_from_bytes(data, np.append(offsets[:-1:WORDS_PER_CALL], len(data)))
        ).values
        return as_lists(
            ids,
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text])[0].ids for text in texts.to_pylist()]
        return as_lists(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            counts_to_offsets([len(row) for row in ids]),
        )


def _find_word_boundaries(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split without changing their tokenization.

    Boundaries fall between texts, after a word's final letter, and before the last whitespace preceding a visible
    character. A space stays attached to what follows, while a line break or tab becomes a separate token.
    """
    next_classes = np.roll(classes, -1)
    next_classes[offsets[offsets > 0] - 1] = _UNKNOWN
    next_is_visible = (next_classes == _LETTER) | (next_classes >= _OTHER_ASCII)
    is_break_token = (classes == _BREAK) & next_is_visible
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[:-1] = is_break_token | (classes == _SPACE) & next_is_visible
    is_boundary[1:] |= is_break_token | (classes == _LETTER) & (
        next_classes >= _SPACE
    ) & (next_classes <= _OTHER_ASCII)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["model"]["type"] == "BPE"
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and all(map(_stays_within_words, definition["added_tokens"]))
    )


def _stays_within_words(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"].isascii()
        and " " not in token["content"]
        and not is_context_sensitive
    )
