"""Store a corpus as one stream of token ids, in grammar-compressed shards with random access.

A store is a folder. Each file under `data` holds consecutive shards of whole documents, and the
Parquet manifest `shards` records each shard's location and token range. The shard layout is
little-endian:

    header    "RPG1", then uint32: bytes per symbol, terminals, documents, rules, symbols
    doc_ids   int64 per document
    n_tokens  uint32 per document
    lengths   uint32 per rule, the number of token ids it expands to
    rules     two symbols per rule
    sequence  the symbols that expand to the documents' token ids

Each task attempt writes its own file, and only files listed in `shards` belong to the store. A
failed or retried task therefore leaves at most an orphaned file.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.arrays import lengths_to_offsets, to_list_array
from pricelake.llm.byte_bpe import WordCachingEncoder
from pricelake.llm.grammar import Grammar
from pricelake.llm.task_files import resolve_filesystem
from pricelake.llm.texts import select_id_and_text, slice_batches, get_text_array
from pricelake.storage.files import Folder
from pricelake.storage.scratch import materialize

_MAGIC = b"RPG1"
_HEADER_FORMAT = "<4s5I"
_SLICE_BYTES = 4 << 20
_SHARDS_PER_READER = 64


class Shard(NamedTuple):
    """A block of consecutive documents and their grammar-compressed token ids."""

    doc_ids: np.ndarray
    n_tokens: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialise to the layout in the module docstring, using two-byte symbols if they fit."""
        terminals, rules, lengths, sequence = vars(self.grammar).values()
        width = 2 if terminals + len(rules) <= 1 << 16 else 4
        counts = (len(self.doc_ids), len(rules), len(sequence))
        arrays = (self.doc_ids, self.n_tokens, lengths, rules, sequence)
        sections = zip(arrays, _shard_layout(width, *counts))
        body = (array.astype(dtype).tobytes() for array, (dtype, _) in sections)
        return b"".join(
            [struct.pack(_HEADER_FORMAT, _MAGIC, width, terminals, *counts), *body]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialise a shard written by `to_bytes`."""
        magic, width, terminals, *counts = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("not a shard of a token store")
        offset = struct.calcsize(_HEADER_FORMAT)
        arrays = []
        for dtype, count in _shard_layout(width, *counts):
            arrays.append(np.frombuffer(data, dtype, count, offset))
            offset += arrays[-1].nbytes
        doc_ids, n_tokens, lengths, rules, sequence = arrays
        return cls(
            doc_ids,
            n_tokens,
            Grammar(terminals, rules.reshape(-1, 2), lengths, sequence),
        )


def _shard_layout(
    width: int, n_documents: int, n_rules: int, n_symbols: int
) -> list[tuple[str, int]]:
    symbol_dtype = f"<u{width}"
    per_document = [("<i8", n_documents), ("<u4", n_documents)]
    return [
        *per_document,
        ("<u4", n_rules),
        (symbol_dtype, 2 * n_rules),
        (symbol_dtype, n_symbols),
    ]


class TokenStore:
    """Reads and writes a token store in a folder on cluster storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 18,
        file_documents: int = 50_000,
        file_bytes: int = 256 << 20,
    ) -> None:
        """Tokenise and store (`doc_id`, `text`) rows in `doc_id` order, appending `end_id` to each.

        Each shard holds about `shard_tokens` tokens. Each file is written by one task and holds up
        to about `file_documents` documents and `file_bytes` of text, even when long texts are
        clustered by id.

        A null or empty text is stored as just `end_id`. Rows with duplicate ids are all stored,
        ordered by text. Rows with a null id cannot be ordered and are dropped. The folder must not
        already exist.
        """
        if self.folder.exists():
            raise FileExistsError(self.folder.path)
        documents = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
        sorted_df = _range_partition_by_size(documents, file_documents, file_bytes)
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        write_partition = partial(
            _write_file, self.folder.path, definition, end_id, shard_tokens
        )
        schema = "file string, offset long, length long, first_doc long, start long, n_tokens long"
        shards_df = materialize(sorted_df.mapInArrow(write_partition, schema))

        # Collect one row per task to convert file-relative token offsets to global stream offsets.
        file_stats = (
            shards_df.groupBy("file")
            .agg(F.min("first_doc"), F.sum("n_tokens"))
            .collect()
        )
        file_stats.sort(key=lambda row: row[1])
        base_offsets = list(
            accumulate((n_tokens for _, _, n_tokens in file_stats), initial=0)
        )[:-1]
        file_names = pa.array([name for name, _, _ in file_stats], pa.string())
        base_offsets = pa.table(
            {"file": file_names, "base": pa.array(base_offsets, pa.int64())}
        )
        manifest_df = shards_df.join(self.spark.createDataFrame(base_offsets), "file")
        manifest_df = manifest_df.withColumn(
            "start", F.col("start") + F.col("base")
        ).drop("base")
        manifest_df.write.parquet(f"{self.folder.path}/shards")

    def shards(self) -> DataFrame:
        """Return the manifest, with one row per shard.

        Columns: `file`, `offset` and `length` (both in bytes), `first_doc`, `start`, `n_tokens`.
        """
        return self.spark.read.parquet(f"{self.folder.path}/shards")

    def read(self, with_ids: bool = True) -> DataFrame:
        """Return `doc_id`, `start` (stream offset), `n_tokens` and `ids_crc32` for each document.

        Includes `ids` if `with_ids` is true. The checksum is computed over the decoded token ids
        as little-endian unsigned 32-bit integers.
        """
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        schema += ", ids array<int>" if with_ids else ""
        read_partition = partial(_read_documents, self.folder.path, with_ids)
        return _repartition_shards(self.shards()).mapInArrow(read_partition, schema)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token range [`start`, `stop`) as a (`start`, `ids`) row per overlapping shard."""
        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        read_partition = partial(_read_range, self.folder.path, start, stop)
        return _repartition_shards(self.shards().filter(overlaps)).mapInArrow(
            read_partition, "start long, ids array<int>"
        )


def _range_partition_by_size(
    documents: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Range-partition and sort documents by id, balancing the partitions by size.

    Spark balances ranges by row count, so long texts are weighted with null-text padding rows.
    """
    weight = F.greatest(
        F.lit(1), F.ceil(F.octet_length("text") / max_bytes * max_documents)
    )
    (total_weight,) = documents.agg(F.sum(weight)).first()
    padding = F.array_repeat(F.lit(None).cast("string"), (weight - 1).cast("int"))
    padded_df = documents.select(
        "doc_id", F.explode(F.concat(F.array("text"), padding)).alias("text")
    )
    partitioned_df = padded_df.repartitionByRange(
        math.ceil((total_weight or 1) / max_documents), "doc_id"
    )
    return partitioned_df.sortWithinPartitions("doc_id", "text")


def _repartition_shards(shards_df: DataFrame) -> DataFrame:
    return shards_df.repartition(
        max(1, math.ceil(shards_df.count() / _SHARDS_PER_READER))
    )


def _encode_shards(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    encoder = WordCachingEncoder(definition)
    for batch in slice_batches(
        (batch.drop_null() for batch in batches), max_bytes=_SLICE_BYTES
    ):
        ids, offsets = encoder.encode(get_text_array(batch))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        split_points = np.linspace(0, len(ids), math.ceil(len(ids) / shard_tokens) + 1)
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield Shard(
                batch["doc_id"][start:stop].to_numpy(),
                np.diff(offsets[start : stop + 1]),
                Grammar.of(ids[offsets[start] : offsets[stop]]),
            )


def _write_file(
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_name = f"{uuid.uuid4().hex}.rpg"
    rows = []
    start = 0
    filesystem, data_dir = resolve_filesystem(f"{folder}/data")
    filesystem.create_dir(data_dir)
    with filesystem.open_output_stream(f"{data_dir}/{file_name}") as file:
        for shard in _encode_shards(batches, definition, end_id, shard_tokens):
            location = {
                "file": file_name,
                "offset": file.tell(),
                "length": file.write(shard.to_bytes()),
            }
            n_tokens = int(shard.n_tokens.sum())
            rows.append(
                dict(
                    location, first_doc=shard.doc_ids[0], start=start, n_tokens=n_tokens
                )
            )
            start += n_tokens
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _load_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    filesystem, data_dir = resolve_filesystem(f"{folder}/data")
    for row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{data_dir}/{row['file']}") as file:
            yield row["start"], Shard.from_bytes(
                file.read_at(row["length"], row["offset"])
            )


def _read_documents(
    folder: str, with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_start, shard in _load_shards(folder, batches):
        ids, offsets = shard.grammar.expand().astype(
            "<u4", copy=False
        ), lengths_to_offsets(shard.n_tokens)
        columns = {
            "doc_id": shard.doc_ids.astype(np.int64),
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = to_list_array(ids.astype(np.int32), offsets)
        yield pa.record_batch(columns)


def _read_range(
    folder: str, start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_start, shard in _load_shards(folder, batches):
        ids = shard.grammar.expand(
            max(start - shard_start, 0), stop - shard_start
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "start": [max(start, shard_start)],
                "ids": to_list_array(ids, [0, len(ids)]),
            }
        )
