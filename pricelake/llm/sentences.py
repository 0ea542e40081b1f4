"""Sentence splitting and word normalisation, including reversal of common obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from pricelake.llm.texts import NON_SPACE, Words

_SENTENCE_TERMINATORS = b".!?"
_MIN_SPELLED_OUT_LETTERS = 3
_MAX_WORD_LENGTH = 32


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    `words` holds indices into `vocabulary`, `offsets` holds the sentence boundaries in `words`,
    and `by_text` holds the text boundaries in `offsets`.
    """

    vocabulary: pa.StringArray
    words: np.ndarray
    offsets: np.ndarray
    by_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Sentences":
        """Split texts into sentences at line breaks and after tokens ending in `.`, `!` or `?`.

        Each whitespace-delimited token is lower-cased and stripped of non-letters. Runs of single
        letters are also joined into a word. Very long words are split into overlapping chunks.
        """
        tokens = Words.of(texts, NON_SPACE)
        encoded_tokens = tokens.strings().dictionary_encode()
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
        )
        normalised = normalised.dictionary_encode()
        word_ids = normalised.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
        vocabulary = _join_spelled_out(normalised.dictionary, word_ids, tokens.offsets)

        is_boundary = np.append(
            True, np.isin(tokens.raw[tokens.ends - 1], list(_SENTENCE_TERMINATORS))
        )
        is_boundary[
            np.searchsorted(tokens.starts, np.flatnonzero(tokens.raw == ord("\n")))
        ] = True
        offsets = np.flatnonzero(is_boundary)
        sentences = cls(
            vocabulary, word_ids, offsets, np.searchsorted(offsets, tokens.offsets)
        )
        return _split_long_words(sentences)


def _join_spelled_out(
    vocabulary: pa.StringArray, word_ids: np.ndarray, text_offsets: np.ndarray
) -> pa.StringArray:
    """Join runs of single letters into words and return the extended vocabulary.

    Modifies `word_ids` in place, replacing the first letter of each run with the joined word.
    """
    is_single_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    is_run_start = flag_run_starts(is_single_letter)
    is_run_start[text_offsets[text_offsets < len(word_ids)]] = True
    runs = run_offsets(is_run_start)
    is_spelled_out = is_single_letter[runs[:-1]] & (
        np.diff(runs) >= _MIN_SPELLED_OUT_LETTERS
    )
    starts = runs[:-1][is_spelled_out]
    lengths = np.diff(runs)[is_spelled_out]
    letters = to_list_array(
        vocabulary.take(word_ids[concat_ranges(starts, lengths)]),
        lengths_to_offsets(lengths),
    )
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, pc.binary_join(letters, "")])


def _split_long_words(sentences: Sentences) -> Sentences:
    lengths = pc.utf8_length(sentences.vocabulary).to_numpy()
    stride = _MAX_WORD_LENGTH // 2
    is_long = lengths > _MAX_WORD_LENGTH
    chunks = [
        word[start : start + _MAX_WORD_LENGTH]
        for word in sentences.vocabulary.filter(is_long).to_pylist()
        for start in range(0, len(word) - stride, stride)
    ]
    chunk_counts = np.where(is_long, (lengths - 1) // stride, 1)
    first_chunk_ids = np.cumsum(~is_long) - 1
    first_chunk_ids[is_long] = (
        np.sum(~is_long) + lengths_to_offsets(chunk_counts[is_long])[:-1]
    )
    return Sentences(
        pa.concat_arrays(
            [sentences.vocabulary.filter(~is_long), pa.array(chunks, pa.string())]
        ),
        concat_ranges(first_chunk_ids[sentences.words], chunk_counts[sentences.words]),
        lengths_to_offsets(chunk_counts[sentences.words])[sentences.offsets],
        sentences.by_text,
    )
