"""Arrow batch processing for text DataFrames, and vectorised word tokenisation."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.llm.arrays import (
    GOLDEN_GAMMA,
    from_string_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 2 << 20

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lower-cases A-Z and maps non-word bytes to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(byte.lower() if is_word_byte(byte) else b" " for byte in all_bytes)


# Words are delimited by ASCII whitespace.
NON_SPACE = _build_translation_table(lambda byte: not byte.isspace())
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


def sanitise_text(column: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitised, non-null `text` column."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `max_bytes` of `column`. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def get_text_array(batch: pa.RecordBatch, column: str = "text") -> pa.StringArray:
    """Return a text column with 32-bit offsets, even if the session sends `large_string`."""
    return batch[column].cast(pa.string())


def map_texts(
    documents: DataFrame,
    map_fn: Callable[[pa.StringArray], Sequence],
    fields_ddl: str,
    max_bytes: int = SLICE_BYTES,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Apply `map_fn` to batches of texts, returning one row per document without a shuffle.

    The output columns are `doc_id`, any `extra_columns` (expressions over `doc_id` and `text`),
    and then the results of `map_fn`, as declared in `fields_ddl`.
    """
    input_df = select_id_and_text(documents).select("*", *extra_columns)
    schema = StructType.fromDDL(
        f"{input_df.drop('text').schema.toNullable().toDDL()}, {fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=max_bytes):
            passthrough = batch.drop_columns("text").columns
            yield pa.record_batch(
                [*passthrough, *map_fn(get_text_array(batch))], arrow_schema
            )

    return input_df.mapInArrow(map_partition, schema)


def filter_texts(
    documents: DataFrame,
    predicate: Callable[[pa.StringArray], np.ndarray],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, with all columns and without a shuffle."""

    @F.arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], max_bytes=max_bytes)
        return pa.array(
            np.concatenate([predicate(get_text_array(batch)) for batch in batches])
        )

    return documents.where(apply_predicate(sanitise_text("text")))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    `raw` holds the concatenated bytes; each text starts at its entry in `text_starts` and is
    followed by a newline. `folded` is `raw` with the translation table applied. Word i is
    `folded[starts[i]:ends[i]]`, and text t contains the words from `offsets[t]` to `offsets[t + 1]`.
    """

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, translation_table: bytes) -> "Words":
        """Tokenise texts using `NON_SPACE` or `ALPHANUMERIC`. The texts must not be null."""
        raw, text_starts = from_string_array(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        folded = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            raw, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the case-folded words, and their offsets."""
        return self.folded[self.folded != SPACE], lengths_to_offsets(
            self.ends - self.starts
        )

    def strings(self) -> pa.StringArray:
        """Return the case-folded words as a string array."""
        return to_string_array(*self.letters())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each case-folded word, covering all of its bytes."""
        chunks = sliding_uint64(self.folded)
        lengths = self.ends - self.starts
        hashes = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = chunks[np.repeat(self.starts[long_idx], tail_counts) + byte_offsets]
        tails &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_idx], tail_counts) - byte_offsets, 8)
        ]
        tails = mix64(mix64(tails) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tails, lengths_to_offsets(tail_counts)[:-1])
        )
        return hashes
