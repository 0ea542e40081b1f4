"""Byte-level BPE encoding with the `tokenizers` library, caching token ids per distinct word."""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricelake.llm.arrays import (
    from_list_array,
    from_string_array,
    lengths_to_offsets,
    to_list_array,
    to_string_array,
)
from pricelake.llm.texts import SPACE

_WORDS_PER_CALL = 128
_MAX_REMEMBERED_BYTES = 24 << 20

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# Punctuation that never merges into one token with a preceding letter or digit.
_TRAILING_PUNCTUATION = b".,;:!?%*&#$"

_OTHER, _BLANK, _ALPHANUMERIC, _MARK, _SPACE = range(5)


def _classify_byte(byte: int) -> int:
    if byte <= SPACE:
        return _SPACE if byte == SPACE else _BLANK
    if byte in _TRAILING_PUNCTUATION:
        return _MARK
    return _ALPHANUMERIC if bytes([byte]).isalnum() else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WordCachingEncoder:
    """Caching encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer pre-tokenizes with a fixed regex before applying merges, so text can be
    split at the same boundaries and cached per word. Other tokenizers encode whole texts uncached.
    """

    def __init__(self, tokenizer_json: str):
        """Load the tokenizer from the contents of its JSON file."""
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, returning flat token ids and per-text offsets."""
        if self._sizes is None:
            encoded = [self._ask(text) for text in texts.to_pylist()]
            return from_list_array(pa.array(encoded, pa.list_(pa.int32())))
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = from_string_array(texts)
        boundaries = _find_token_boundaries(data, text_offsets)
        words = to_string_array(data, boundaries).dictionary_encode()

        # Look up the cached words in the batch's dictionary, which is much smaller than the cache.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids, offsets = from_list_array(
            self._ids.take(cache_indices[:-1]).take(words.indices)
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _learn(self, words: pa.StringArray) -> None:
        """Encode and cache words, concatenating them wherever a token boundary is guaranteed."""
        data, offsets = from_string_array(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_token_boundaries(data, offsets[:0])] = True
        needs_split = ~is_boundary[offsets]
        needs_split[::_WORDS_PER_CALL] = needs_split[-1] = True
        raw_bytes = data.tobytes()
        chunks = (
            raw_bytes[start:stop].decode()
            for start, stop in pairwise(offsets[needs_split].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ask, chunks)), np.int32)
        ids_per_word = to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids_per_word])


def _find_token_boundaries(
    data: np.ndarray, forced_boundaries: np.ndarray
) -> np.ndarray:
    """Find guaranteed token starts: a space after non-whitespace, or punctuation after a word."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (classes[1:] >= _MARK)
        & (classes[:-1] >= _ALPHANUMERIC)
        & (classes[:-1] < classes[1:])
    )
    candidates = 1 + np.flatnonzero((classes[1:] == _SPACE) & (classes[:-1] == _OTHER))
    may_follow_space = (data[candidates - 1] >= 0x80) & np.isin(
        data[candidates - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[candidates[~may_follow_space]] = True
    is_boundary[forced_boundaries] = True
    return np.flatnonzero(is_boundary)


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None if incompatible with `_find_token_boundaries`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_bytes = [
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    ]
    is_cacheable = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            len(_find_token_boundaries(content, content[:0])) for content in added_bytes
        )
    )
    if not is_cacheable:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(content) for token, content in zip(added_tokens, added_bytes)
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
