"""Read and write a corpus as binary shards of Simple-8b encoded token ids, ordered by ``doc_id``.

A token folder contains ``*.s8b`` shards and ``manifest``, a Parquet table with one row per shard. A
shard consists of ``MAGIC``, each section's length as a 64-bit integer, the ``SECTIONS`` themselves,
and a CRC-32 of the preceding bytes. All integers are little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from starwright.llm.ragged import pack_bytes, slice_by_size
from starwright.llm.simple8b import EncodedIds, decode, encode
from starwright.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    rebatch,
    share,
    valid_utf8_text,
)
from starwright.llm.tokenizing import DocumentEncoder
from starwright.session import checkpoint
from starwright.sources.folders import to_arrow_uri, create_folder, qualify_path

MAGIC = b"S8BTOK01"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_bounds": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "ranked_ids": "<u4",
    "escaped_ids": "<u4",
    "lacks_id": "?",
}

_IDS_PER_BATCH = 1 << 19
_SHARDS_PER_READER = 8


@dataclass(frozen=True)
class Shard:
    """The documents in one file. Document ``d`` spans tokens ``doc_bounds[d]:doc_bounds[d + 1]``."""

    doc_ids: pa.Array
    doc_bounds: np.ndarray
    coded: EncodedIds

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        sections = {
            "doc_ids": self.doc_ids.fill_null(0).to_numpy(),
            "lacks_id": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            "doc_bounds": self.doc_bounds,
            **self.coded._asdict(),
        }
        arrays = [
            sections[name].astype(dtype, copy=False) for name, dtype in SECTIONS.items()
        ]
        body = b"".join(
            [MAGIC, np.array([len(array) for array in arrays], "<i8"), *arrays]
        )
        return body + zlib.crc32(body).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Parse a shard without decoding its token ids. Raises ``ValueError`` if it is corrupt."""
        checksum = int.from_bytes(content[-4:], "little")
        if (
            not content.startswith(MAGIC)
            or zlib.crc32(memoryview(content)[:-4]) != checksum
        ):
            raise ValueError("not an intact token shard")
        lengths = np.frombuffer(content, "<i8", len(SECTIONS), len(MAGIC))
        sections, offset = {}, len(MAGIC) + lengths.nbytes
        for (name, dtype), length in zip(SECTIONS.items(), lengths):
            sections[name] = np.frombuffer(content, dtype, length, offset)
            offset += sections[name].nbytes
        doc_ids = pa.array(sections.pop("doc_ids"), mask=sections.pop("lacks_id"))
        return cls(doc_ids, sections.pop("doc_bounds"), EncodedIds(**sections))


def write_token_files(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, shard_bytes: int = 6 << 20
) -> None:
    """Tokenize ``docs`` and write the token ids to a new ``folder``, one shard per ``shard_bytes`` of text.

    Each row is one document and is never split across shards. Null or empty text encodes to just the
    end token. Rows with a duplicate ``doc_id`` are all written, in deterministic order; null ids sort
    last. Other columns are ignored, and empty input produces a folder with no shards.

    Shards are written to a temporary path, renamed on completion, and only visible to readers once
    listed in the manifest, so failed or duplicate task attempts are safe.
    """
    uri = create_folder(docs.sparkSession, folder)
    broadcast_encoder = share(docs.sparkSession, encoder)

    def write_shards(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for shard_idx, batch in enumerate(rebatch(batches, shard_bytes)):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            filename = f"tokens-{partition_id:07d}-{shard_idx:05d}.s8b"
            temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                file.write(Shard(batch["doc_id"], offsets, encode(ids)).to_bytes())
            fs.move(temp_path, f"{root}/{filename}")
            yield [partition_id], [filename], [tokens_written], [len(ids)], [
                batch.num_rows
            ]
            tokens_written += len(ids)

    # The text hash reduces skew by spreading a frequent or null id over several range partitions.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    rows = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    sorted_docs = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "part int, file string, start long, n_tokens long, n_documents long"
    shards = checkpoint(map_partitions(sorted_docs, write_shards, schema))
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("before"),
    )
    manifest = shards.join(broadcast(partitions), "part").withColumn(
        "start", col("before") + col("start")
    )
    manifest.drop("part", "before").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as ``doc_id, start, n_tokens, ids``, one row per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned 32-bit
    integers. A corrupt or missing shard fails the read.
    """
    uri = to_arrow_uri(spark, qualify_path(spark, folder))

    def read_shards(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{entry['file']}") as file:
                shard = Shard.from_bytes(file.read())
            for doc_slice in slice_by_size(np.diff(shard.doc_bounds), _IDS_PER_BATCH):
                offsets = shard.doc_bounds[doc_slice.start : doc_slice.stop + 1]
                ids = pack_bytes(
                    decode(shard.coded, offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield shard.doc_ids[doc_slice], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SHARDS_PER_READER
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(manifest.repartition(num_partitions), read_shards, schema)
