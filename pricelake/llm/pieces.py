"""Vectorised SentencePiece BPE encoding and decoding on flat arrays.

All distinct words in a batch are processed together. Each pass merges the best-ranked pair in every
word (leftmost on ties), then compacts the arrays and drops the finished words.
"""

import heapq
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    from_list_array,
    from_string_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    to_string_array,
)
from pricelake.llm.texts import SPACE, map_texts

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
# The `surrogateescape` handler decodes each invalid UTF-8 byte as one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

_NO_MERGE = (1 << 30) - 1
_LOW_32_MASK = (1 << 32) - 1
# Each merge costs one pass, so words longer than this use an equivalent heap-based algorithm.
_MAX_PASSES = 256
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that produces the same ids and text as SentencePiece.

    `pairs` holds the mergeable id pairs. `merges` packs each pair's rank and merged id into one
    integer and ends with a sentinel for pairs that cannot merge. `characters` maps code points to
    ids. `surfaces` maps ids to bytes: mid-text forms first, then start-of-text forms.
    """

    characters: np.ndarray
    pairs: pd.Index
    merges: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file, rejecting models that would alter or drop text."""
        model = _parse_protobuf_fields(Path(path).read_bytes())
        pieces = [_parse_protobuf_fields(piece) for piece in model[_PIECES]]
        texts = [piece[_TEXT][0].decode().replace(_SPACE_MARK, " ") for piece in pieces]
        scores = [
            struct.unpack("<f", _get_last_value(piece, _SCORE, bytes(4)))[0]
            for piece in pieces
        ]
        kinds = [_get_last_value(piece, _TYPE, _NORMAL) for piece in pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        _check_supported(model, kinds, vocab)

        char_ids = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        characters = np.full(max(char_ids) + 2, -1, np.int32)
        characters[list(char_ids)] = list(char_ids.values())
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        merges = {
            vocab[text[:split]] << 32
            | vocab[text[split:]]: ranks[piece_id] << 32
            | piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        mid_text = [_piece_to_bytes(text, kind) for text, kind in zip(texts, kinds)]
        leading = [
            s.removeprefix(b" ") if kind == _NORMAL else s
            for s, kind in zip(mid_text, kinds)
        ]
        return cls(
            characters,
            pd.Index(list(merges), "int64"),
            np.array([*merges.values(), _NO_MERGE << 32]),
            np.array([texts.index(f"<0x{byte:02X}>") for byte in range(256)]),
            pa.array(mid_text + leading, pa.binary()),
        )

    def encode(self, documents: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Encode (`doc_id`, `text`) rows as (`doc_id`, `ids`), without BOS or EOS tokens.

        Null and empty texts have no ids. `with_decoded` adds the round-tripped text as `decoded`.
        """

        def encode_batch(texts: pa.StringArray) -> list:
            ids = self.encode_texts(texts)
            return [ids, self.decode_ids(ids)] if with_decoded else [ids]

        schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
        return map_texts(documents, encode_batch, schema, _SLICE_BYTES)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode (`doc_id`, `ids`) rows to (`doc_id`, `text`). Null lists become empty strings."""

        @F.arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return self.decode_ids(ids)

        return encoded.select(
            "doc_id", decode_udf(F.array_compact("ids")).alias("text")
        )

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        prefixed = pc.binary_join_element_wise("", texts, " ")
        prefixed = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_starts = from_string_array(
            pc.replace_substring(prefixed, _SPACE_MARK, " ")
        )

        # No piece has a space after a non-space character, so merges never cross word boundaries.
        is_start = np.append(data == SPACE, True)
        is_start[1:-1] &= data[:-1] != SPACE
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)
        words = to_string_array(data, word_starts).dictionary_encode()
        ids, offsets = from_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, offsets[np.searchsorted(word_starts, text_starts)])

    def decode_ids(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        (ids, offsets), vocab_size = from_list_array(id_lists), len(self.surfaces) // 2
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
        is_nonempty = pc.binary_length(self.surfaces).to_numpy() > 0
        nonempty_indices = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids = ids.copy()
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        texts = pc.binary_join(
            to_list_array(self.surfaces.take(ids), offsets), b""
        ).to_pylist()
        return pa.array(map(_decode_utf8, texts), pa.string(), size=len(texts))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, storing unknown characters as `~code_point` until byte fallback."""
        text = from_string_array(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        symbols = self.characters.take(code_points, mode="clip").astype(np.int64)
        symbols = np.where(symbols < 0, ~code_points, symbols)
        symbols, lengths = self._merge_words(symbols, pc.utf8_length(words).to_numpy())

        oov_indices = np.flatnonzero(symbols < 0)
        code_points = ~symbols[oov_indices]
        oov_bytes = code_points.astype(np.int32).tobytes().decode("utf-32-le").encode()
        counts = np.ones(len(symbols), np.int64)
        counts[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids < 0] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return to_list_array(
            ids, lengths_to_offsets(counts)[lengths_to_offsets(lengths)]
        )

    def _merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply BPE merges until none remain, and return the symbols and new word lengths."""
        starts = lengths_to_offsets(lengths)[:-1]
        result = symbols.copy()
        new_lengths = lengths.copy()
        for word_id in np.flatnonzero(lengths > _MAX_PASSES):
            merged = self._merge_long_word(
                symbols[starts[word_id] :][: lengths[word_id]]
            )
            result[starts[word_id] :][: len(merged)], new_lengths[word_id] = (
                merged,
                len(merged),
            )

        active = np.flatnonzero(lengths <= _MAX_PASSES)
        symbols = symbols[concat_ranges(starts[active], lengths[active])]
        lengths = lengths[active]
        merges = self._merges_of(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_MERGE << 32
            best = np.minimum.reduceat(
                merges & ~_LOW_32_MASK | np.arange(len(merges)), offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished = active[~can_merge]
            new_lengths[finished] = lengths[~can_merge]
            result[concat_ranges(starts[finished], new_lengths[finished])] = symbols[
                ~keep_mask
            ]

            # Pairs that cross a word boundary are masked at the start of the next pass.
            pos = best[can_merge] & _LOW_32_MASK
            symbols[pos] = merges[pos] & _LOW_32_MASK
            merges[pos - 1] = self._merges_of(symbols[pos - 1], symbols[pos])
            merges[pos] = self._merges_of(
                symbols[pos], symbols.take(pos + 2, mode="clip")
            )
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        return result[concat_ranges(starts, new_lengths)], new_lengths

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merges[self.pairs.get_indexer(left << 32 | right)]

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        symbols = [*word.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (pair := symbols[left] << 32 | symbols[right]) in self.pairs:
                rank, merged = divmod(
                    int(self.merges[self.pairs.get_loc(pair)]), 1 << 32
                )
                heapq.heappush(heap, (rank, left, pair, merged))

        for left in range(len(word) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            right = next_pos[left]
            if (
                symbols[left] is not None
                and symbols[left] << 32 | symbols[right] == pair
            ):
                symbols[left], symbols[right] = merged, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols[:-1] if symbol is not None]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_TEXT, _CONTROL: ""}[kind].encode()


def _check_supported(model: dict, kinds: list[int], vocab: dict[str, int]) -> None:
    trainer, normaliser = (
        _parse_protobuf_fields(_get_last_value(model, field, b""))
        for field in (_TRAINER, _NORMALISER)
    )
    requirements = {
        "be of type BPE": _get_last_value(trainer, _MODEL_TYPE, 1) == _BPE,
        "fall back on bytes": _get_last_value(trainer, _BYTE_FALLBACK, 0),
        "not normalise characters": not _get_last_value(
            normaliser, _CHARACTER_MAP, b""
        ),
        "keep all spaces": not _get_last_value(normaliser, _SQUEEZE_SPACES, 1),
        "add a leading space": _get_last_value(normaliser, _DUMMY_PREFIX, 1),
        "mark spaces": _get_last_value(normaliser, _ESCAPE_SPACES, 1),
        "put spaces before words": not _get_last_value(trainer, _SPACE_AS_SUFFIX, 0),
        "have no pieces that span words": not any(
            " " in text.lstrip(" ") for text in vocab
        ),
        "have a piece for each of its characters": set("".join(vocab)) <= vocab.keys(),
        "have no user-defined or unused pieces": set(kinds)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _get_last_value(fields: dict, field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[position] >= 0x80:
        value |= (message[position] & 0x7F) << shift
        shift, position = shift + 7, position + 1
    return value | message[position] << shift, position + 1
