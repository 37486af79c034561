"""Store token ids in blocks that are transposed into byte or bit planes and compressed per plane.

The high bits of token ids are far more predictable than the low bits, so each plane gets its own
zstandard frame. A token dataset is a directory of two Parquet tables, which Spark can write safely to
any storage backend:

- `chunks`: one row per block, with its `planes`, a checksum, and its documents' ids and lengths.
  Keyed by its first document (`first_doc_id`) and its token offset within that document (`skipped`).
- `index`: one row per block, with its sequence number (`chunk`), its global offset in the token
  stream (`start`), its `file` and its plane sizes. This table is written last.

The stream is sorted by ascending `doc_id`. Each task packs one range partition, and only its last
block may be partially filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from tapewick.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    to_binary_array,
)
from tapewick.llm.encoding import BATCH_BYTES, broadcast_encoder
from tapewick.llm.frames import texts_by_id
from tapewick.llm.staging import write_table
from tapewick.operators.ordered import with_running_aggregates, total

_CHUNK_SCHEMA = pa.schema(
    {
        "first_doc_id": pa.int64(),
        "skipped": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "crc32": pa.int64(),
        "plane_bits": pa.int32(),
        "plane_sizes": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)
_CHUNK_KEY = ["first_doc_id", "skipped"]

EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split ids into compressed byte or bit planes, least significant first, up to the largest id's bit length."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), plane_bits)
    )
    return [
        compressor.compress(plane if plane_bits == 8 else np.packbits(plane & 1))
        for plane in planes
    ]


def from_planes(planes: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Decode `count` ids from the output of `to_planes` as little-endian unsigned 32-bit integers."""
    ids = np.zeros(count, "<u4")
    for plane_index, frame in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        ids |= (plane if plane_bits == 8 else np.unpackbits(plane, count=count)).astype(
            "<u4"
        ) << (plane_index * plane_bits)
    return ids


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    block_size: int = 2**16,
    plane_bits: int = 8,
) -> TokenDataset:
    """Tokenize documents (`doc_id`, `text`), append `eos_token_id` to each, and write a new token dataset.

    `plane_bits` is 8 for byte planes or 1 for bit planes. Null or empty text produces only the EOS
    token, and long texts span multiple blocks. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the minimum text. Other columns are ignored. Empty input produces a
    dataset with no blocks. Fails if a token dataset already exists at `path`.
    """
    if plane_bits not in (1, 8) or block_size < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a block holds at least one id"
        )
    spark = documents.sparkSession
    encode = broadcast_encoder(spark, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        ids, offsets = encode(batch["text"])
        return (
            np.insert(ids, offsets[1:], eos_token_id),
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunks(
            map(encode_batch, split_batches_by_bytes(batches, BATCH_BYTES)),
            block_size,
            plane_bits,
        )

    sorted_texts = (
        texts_by_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    chunks = write_table(
        sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_CHUNK_SCHEMA)),
        f"{path}/chunks",
        "uncompressed",
    )
    write_table(_build_chunk_index(chunks), f"{path}/index")
    return TokenDataset(spark, path)


@dataclass(frozen=True)
class TokenDataset:
    """Reader for a dataset written by `write_tokens`. Ids are returned as binary (little-endian uint32).

    Reading a block fails if its ids do not match its checksum.
    """

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read the chunk index."""
        return self.spark.read.parquet(f"{self.path}/index")

    def positions(self) -> DataFrame:
        """Return each `doc_id` with its stream offset (`start`) and `n_tokens`, without reading any planes."""
        indexed_chunks = (
            self._chunks()
            .select(*_CHUNK_KEY, "doc_ids", "lengths")
            .join(self.index(), _CHUNK_KEY)
        )
        chunk_metadata = indexed_chunks.select("doc_ids", "lengths", "start", "skipped")
        return chunk_metadata.mapInArrow(
            _positions, "doc_id bigint, start bigint, n_tokens bigint"
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its token `ids`. Only the few documents that span blocks are shuffled."""
        whole_docs, segments = (
            self._chunks().mapInArrow(
                partial(_decode_document_segments, is_whole),
                "doc_id bigint, skipped bigint, ids binary",
            )
            for is_whole in (True, False)
        )
        reassembled_docs = segments.groupBy("doc_id").agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY skipped)").alias("ids")
        )
        return whole_docs.drop("skipped").unionByName(reassembled_docs)

    def blocks(self, start: int, end: int) -> DataFrame:
        """Return the `start` and `ids` of each block that overlaps the stream range [`start`, `end`)."""
        index_entries = self.index().where(
            (col("start") < end) & (col("start") + col("n_ids") > start)
        )
        min_doc_id, max_doc_id = index_entries.agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        ).first()
        candidate_chunks = self._chunks().where(
            col("first_doc_id").between(min_doc_id, max_doc_id)
        )
        matched_chunks = candidate_chunks.join(
            index_entries.select(*_CHUNK_KEY, "start"), _CHUNK_KEY
        )
        return matched_chunks.mapInArrow(_decode_blocks, "start bigint, ids binary")

    def _chunks(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
            f"{self.path}/chunks"
        )


def _chunks(
    encoded_batches: Iterator[EncodedBatch], block_size: int, plane_bits: int
) -> Iterator[pa.RecordBatch]:
    """Split a stream of (token ids, document ids, document lengths) into blocks."""
    ids, doc_ids, lengths, first_doc_offset = (
        np.empty(0, "<u4"),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        0,
    )

    def flush_block(count: int) -> pa.RecordBatch:
        nonlocal ids, doc_ids, lengths, first_doc_offset
        starts = lengths_to_offsets(lengths) - first_doc_offset
        n_started, n_completed = (
            np.searchsorted(starts, count),
            np.searchsorted(starts, count, "right") - 1,
        )
        planes = to_planes(ids[:count], plane_bits)
        row = [
            doc_ids[0],
            first_doc_offset,
            count,
            doc_ids[:n_started],
            lengths[:n_started],
            zlib.crc32(ids[:count]),
        ]
        row += [plane_bits, [len(plane) for plane in planes], planes]
        ids, doc_ids, lengths, first_doc_offset = (
            ids[count:],
            doc_ids[n_completed:],
            lengths[n_completed:],
            count - starts[n_completed],
        )
        return pa.record_batch([[value] for value in row], schema=_CHUNK_SCHEMA)

    for batch in encoded_batches:
        ids, doc_ids, lengths = map(
            np.concatenate, zip((ids, doc_ids, lengths), batch, strict=True)
        )
        while len(ids) >= block_size:
            yield flush_block(block_size)
    if len(ids):
        yield flush_block(len(ids))


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    chunk_metadata = chunks.select(
        *_CHUNK_KEY, "n_ids", "plane_sizes", col("_metadata.file_name").alias("file")
    )
    bucket_levels = [shiftright("first_doc_id", 42), shiftright("first_doc_id", 21)]
    prefix_sums = {"chunk": total(lit(1)), "start": total(col("n_ids"))}
    return with_running_aggregates(
        chunk_metadata, [], _CHUNK_KEY, bucket_levels, prefix_sums, inclusive=False
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_chunk(chunk: dict) -> np.ndarray:
    ids = from_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])
    if zlib.crc32(ids) != chunk["crc32"]:
        raise ValueError(
            f"the block that begins in document {chunk['first_doc_id']} is damaged"
        )
    return ids


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _rows(batches):
        starts = (
            chunk["start"]
            - chunk["skipped"]
            + lengths_to_offsets(chunk["lengths"])[:-1]
        )
        doc_positions = pa.record_batch(
            {"doc_id": chunk["doc_ids"], "start": starts, "n_tokens": chunk["lengths"]}
        )
        yield doc_positions.filter(starts >= chunk["start"])


def _decode_document_segments(
    is_whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids of single-block documents if `is_whole`, otherwise the segments of multi-block documents."""
    for chunk in _rows(batches):
        offsets = lengths_to_offsets(chunk["lengths"]) - chunk["skipped"]
        clipped_offsets = offsets.clip(0, chunk["n_ids"])
        ids = to_binary_array(_decode_chunk(chunk), 4 * clipped_offsets).cast(
            pa.binary()
        )
        segments = pa.record_batch(
            {
                "doc_id": chunk["doc_ids"],
                "skipped": (clipped_offsets - offsets)[:-1],
                "ids": ids,
            }
        )
        yield segments.filter(
            (np.diff(clipped_offsets) == chunk["lengths"]) == is_whole
        )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _rows(batches):
        yield pa.record_batch(
            {"start": [chunk["start"]], "ids": [_decode_chunk(chunk).tobytes()]}
        )
