"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and
binary-searches it for every benchmark suffix. The corpus is never shuffled, and a passage repeated
across many documents just maps to a wider range of the array.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    matches,
    offsets_to_row_ids,
    concat_ranges,
    to_list_array,
)
from pricelake.llm.joins import anti_join_ids
from pricelake.llm.suffix_array import SENTINEL, SuffixArray
from pricelake.llm.texts import ALPHANUMERIC, Words, map_texts, sanitise_text
from pricelake.storage.scratch import materialize

_SPAN_SCHEMA = "struct<start: long, stop: long>"
_SHARD_BYTES = 4 << 20


def benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Compute n-gram overlap of documents (`doc_id`, `text`) with a benchmark (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter.
    The result contains `doc_id`, `n_words` and:

    - `spans`: the zero-based word ranges covered by matching n-grams;
    - `n_hit`: the number of words in those spans;
    - `item_ids`: the distinct ids of the matched benchmark items, as sorted strings;
    - `longest_match`: the word count of the longest exact match containing an n-gram, or 0.

    The benchmark is sent to the tasks in blocks of about `block_bytes`, one corpus scan per block.

    Null texts have no words, and items without words match nothing. Items with a null id count
    towards matches but are omitted from `item_ids`. Each `doc_id` must identify a single text;
    duplicate rows produce one output row. Documents with a null id are keyed by a hash of the text.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    schema = f"n_words long, spans array<{_SPAN_SCHEMA}>, item_ids array<string>, longest_match long"
    surrogate_key = F.when(F.isnull("doc_id"), F.xxhash64("text")).alias("stand_in")
    block_results = [
        materialize(
            map_texts(documents_df, block.search, schema, _SHARD_BYTES, [surrogate_key])
        )
        for block in _iter_benchmark_blocks(benchmark_df, ngram_size, block_bytes)
    ]
    # collect_set keeps at most one entry per block, regardless of duplicate input rows.
    overlap_df = reduce(DataFrame.union, block_results).groupBy("doc_id", "stand_in")
    overlap_df = overlap_df.agg(
        F.max("n_words").alias("n_words"),
        _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.max("longest_match").alias("longest_match"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return overlap_df.withColumn("n_hit", n_hit).drop("stand_in")


def decontaminate(
    documents_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram or have a null id, preserving all columns."""
    contaminated_df = benchmark_overlap(documents_df, benchmark_df, ngram_size).filter(
        F.col("n_hit") > 0
    )
    return anti_join_ids(documents_df, contaminated_df.select("doc_id"))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("stop", F.greatest(last.stop, span.stop))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start <= last.stop, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"array<{_SPAN_SCHEMA}>"), merge_span
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator["_Block"]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitise_text("text").alias("text")
    )
    items_df = materialize(items_df.distinct())
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield _Block.of(block_df.toArrow(), ngram_size)


def _append_sentinels(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a `SENTINEL` to each text and adjust the offsets."""
    return np.insert(symbols, offsets[1:], SENTINEL), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items encoded as one sequence of word ids.

    `needed` holds the minimum number of words each suffix must match to count as an n-gram hit.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    item_of: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Block":
        ids, texts = (
            column.cast(pa.string()).combine_chunks() for column in items.columns
        )
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        symbols, offsets = _append_sentinels(
            encoded.indices.to_numpy() + 1, words.offsets
        )
        item_indices = offsets_to_row_ids(offsets)
        min_match_lengths = np.minimum(np.diff(words.offsets), ngram_size)[item_indices]
        return cls(ids, encoded.dictionary, symbols, item_indices, min_match_lengths)

    def search(self, texts: pa.StringArray) -> list:
        """Index a shard and return each text's word count, spans, item ids and longest match."""
        words = Words.of(texts, ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        symbols, offsets = _append_sentinels(word_ids, words.offsets)
        suffix_array = SuffixArray(symbols)
        row_ids = offsets_to_row_ids(offsets)
        n_items = len(self.item_ids) or 1

        match_lengths = np.zeros(len(symbols), np.int64)
        text_item_keys = [np.zeros(0, np.int64)]
        for length, suffixes, low, high in self._matches(suffix_array):
            # Identical n-grams share a range, so each position is visited at most once per length.
            range_starts, first_indices = np.unique(low, return_index=True)
            range_sizes = high[first_indices] - range_starts
            positions = suffix_array.positions[concat_ranges(range_starts, range_sizes)]
            match_lengths[positions] = length
            if (is_ngram := self.needed[suffixes] == length).any():
                range_text_keys = np.unique(
                    np.repeat(range_starts, range_sizes) * len(texts)
                    + row_ids[positions]
                )
                range_item_keys = np.unique(
                    low[is_ngram] * n_items + self.item_of[suffixes[is_ngram]]
                )
                item_key_idx, text_key_idx = matches(
                    range_text_keys // len(texts), range_item_keys // n_items
                )
                text_item_keys.append(
                    range_text_keys[text_key_idx] % len(texts) * n_items
                    + range_item_keys[item_key_idx] % n_items
                )

        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_keys)), n_items
        )
        has_item_id = self.item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
        item_offsets = np.searchsorted(text_idx[has_item_id], np.arange(len(texts) + 1))
        return [
            np.diff(words.offsets),
            _find_matched_spans(match_lengths, offsets, row_ids),
            to_list_array(self.item_ids.take(item_idx[has_item_id]), item_offsets),
            np.maximum.reduceat(match_lengths, offsets[:-1]),
        ]

    def _matches(self, suffix_array: SuffixArray) -> Iterator[tuple]:
        """Extend matches word by word, yielding each length's n-gram hits and their ranges.

        Once a suffix has matched a full n-gram, it is pruned if the preceding suffix covers all of
        its occurrences, since that suffix produces longer matches.
        """
        suffixes = np.flatnonzero(self.symbols != SENTINEL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(suffix_array.positions))
        length = 0
        while len(suffixes):
            prev_counts = high - low
            low, high = suffix_array.narrow(
                low, high, length, self.symbols[suffixes + length]
            )
            length += 1
            is_hit = (high > low) & (length >= self.needed[suffixes])
            if is_hit.any():
                yield length, suffixes[is_hit], low[is_hit], high[is_hit]
            is_covered = np.append(
                False, (np.diff(suffixes) == 1) & ((high - low)[:-1] == prev_counts[1:])
            )
            is_active = (
                (high > low)
                & ~(is_covered & is_hit)
                & (self.symbols[suffixes + length] != SENTINEL)
            )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]


def _find_matched_spans(
    match_lengths: np.ndarray, offsets: np.ndarray, row_ids: np.ndarray
) -> pa.ListArray:
    """Return each text's matched word spans, given the longest match starting at each word."""
    positions = np.arange(len(match_lengths))
    is_covered = np.maximum.accumulate(positions + match_lengths) > positions
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    local_boundaries = boundaries - offsets[row_ids[boundaries]]
    spans = pa.StructArray.from_arrays(
        [local_boundaries[0::2], local_boundaries[1::2]], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(boundaries[0::2], offsets))
