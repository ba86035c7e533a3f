"""Packing related documents into training sequences using BM25 retrieval.

Based on Zhao et al., "Analysing the impact of sequence composition on language model pre-training"
(2024). Each document is first linked to its nearest neighbour in the whole corpus, and those links
determine the shards to pack. Each document belongs to exactly one shard, so shards can be packed
independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starwright.llm.bm25 import CorpusStatistics, InvertedIndex
from starwright.llm.ragged import pack_bytes, slice_by_size, run_starts
from starwright.llm.related import ROW_BYTES, find_best_neighbours, group_linked_nodes
from starwright.llm.tasks import (
    PORTION_BYTES,
    SMALL_BATCH_CONF,
    Batches,
    Columns,
    broadcast_if_small,
    byte_lengths,
    intermediates,
    map_partitions,
    rebatch,
    release_freed_memory,
    share,
    stored,
    valid_utf8_text,
)
from starwright.llm.tokenizing import TOKEN_ID, DocumentEncoder
from starwright.operators.joins import lookup
from starwright.session import session_settings

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Above this many shards, a task packs several shards sequentially.
_MAX_TASKS = 100_000


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = 1024,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, returning one row per document piece.

    Each sequence starts with a seed document, followed by its highest-scoring unused neighbours in the
    shard. The shard includes the seed's nearest neighbour in the whole corpus, unless their linked
    group is too large for one shard. A document that overflows a sequence is split, and its remainder
    seeds the next one, so only a shard's last sequence can be partially filled. A shard holds about
    ``shard_bytes`` of text. ``ids`` are little-endian 32-bit token ids, and sequence ids are unique
    but not consecutive.

    Every row is a separate document, even with a null or duplicate ``doc_id``. A null or empty text
    encodes to just the end token, and a long text spans several sequences. Ties between neighbours
    are broken deterministically. Other columns are ignored, and empty input gives an empty result.
    """
    df = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    df = df.withColumn("node", xxhash64("doc_id", "text"))
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        corpus_stats = CorpusStatistics.of(df)
    stats_bc = share(docs.sparkSession, corpus_stats)
    encoder_bc = share(docs.sparkSession, encoder)
    total_bytes = corpus_stats.size + ROW_BYTES * max(corpus_stats.documents, 1)
    num_tasks = min(math.ceil(total_bytes / shard_bytes), _MAX_TASKS)

    def pack_shards(batches: Batches) -> Iterator[Columns]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in _shard_by_group(batches, shard_bytes * 3 // 2):
            next_sequence_id = yield from _pack_shard(
                batch, encoder_bc.value, stats_bc.value, window, next_sequence_id
            )
            release_freed_memory()

    if total_bytes > shard_bytes:
        grouped = lookup(
            df,
            broadcast_if_small(_group_related_documents(df, stats_bc, shard_bytes)),
            ["node"],
        )
    else:
        grouped = df.withColumn("group", lit(0))
    partitioned = grouped.repartitionById(
        num_tasks, pmod("group", lit(num_tasks)).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions("group", "node", "doc_id", "text"),
        pack_shards,
        PIECES_SCHEMA,
    )


def fill_windows(
    lengths: list[int], get_scores: Callable[[int], np.ndarray], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(doc_idx, start, length, position)`` per piece; ``position`` is the offset across all windows."""
    used_penalty = np.zeros(len(lengths))
    scores = np.zeros(len(lengths))
    seed_doc = None
    position = 0
    for _ in lengths:
        if seed_doc is not None:
            scores = get_scores(seed_doc) + used_penalty
            seed_doc = None
        doc_idx, start = int(scores.argmax()), 0
        scores[doc_idx] = used_penalty[doc_idx] = -np.inf
        while start < lengths[doc_idx]:
            if position % window == 0:
                seed_doc = doc_idx
            length = min(lengths[doc_idx] - start, window - position % window)
            yield doc_idx, start, length, position
            start = start + length
            position = position + length


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, doc_ids, ids`` rows for a training data loader.

    A sequence is padded to ``window`` with token id 0, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    length = col("n_tokens")
    padded_length = when(bit_count(length) == 1, length).otherwise(window).cast("int")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, padded_length * TOKEN_ID.itemsize, lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


def _pack_shard(
    shard: pa.RecordBatch,
    encoder: DocumentEncoder,
    corpus_stats: CorpusStatistics,
    window: int,
    first_sequence_id: int,
) -> Generator[Columns, None, int]:
    """Yield pieces in batches, numbering sequences from ``first_sequence_id``. Return the next unused id."""
    texts = shard["text"]
    get_scores = InvertedIndex(texts, corpus_stats).scores
    release_freed_memory()
    doc_slices = list(slice_by_size(byte_lengths(texts), PORTION_BYTES))
    encoded = [encoder.encode(texts[doc_slice]) for doc_slice in doc_slices]
    lengths = np.concatenate([np.diff(doc_offsets) for _, doc_offsets in encoded])
    pieces = np.array(sorted(fill_windows(lengths.tolist(), get_scores, window))).T
    for doc_slice, (token_ids, doc_offsets) in zip(doc_slices, encoded):
        doc_idx, start, length, position = pieces[
            :, (pieces[0] >= doc_slice.start) & (pieces[0] < doc_slice.stop)
        ]
        sequence_id = first_sequence_id + position // window
        offset = position % window
        piece_tokens = pack_bytes(
            token_ids,
            np.append(doc_offsets[doc_idx - doc_slice.start] + start, len(token_ids)),
        )
        yield shard["doc_id"].take(doc_idx), start, length, lengths[
            doc_idx
        ], sequence_id, offset, piece_tokens
    return first_sequence_id + math.ceil(lengths.sum() / window)


def _group_related_documents(
    df: DataFrame, statistics: Broadcast, shard_bytes: int
) -> DataFrame:
    """Return a materialised DataFrame mapping each ``node`` to its ``group``."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    node_sizes = df.groupBy("node").agg(F.sum(row_bytes).alias("bytes"))
    with intermediates(df.sparkSession) as store:
        links = find_best_neighbours(df, statistics, shard_bytes, store).join(
            node_sizes, "node"
        )
        return stored(group_linked_nodes(links, shard_bytes, store), "packing-groups")


def _shard_by_group(batches: Batches, max_bytes: int) -> Batches:
    """Combine rows sorted by ``group`` into shards of up to ``max_bytes``, splitting only oversized groups."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(batch["group"].to_numpy())), len(batch)]
        )
    )
    buffer, buffered_bytes = [], 0
    for _, group in groupby(runs, lambda run: run["group"][0].as_py()):
        for chunk in rebatch(group, max_bytes, ROW_BYTES):
            chunk_bytes = byte_lengths(chunk["text"]).sum() + ROW_BYTES * len(chunk)
            if buffer and buffered_bytes + chunk_bytes > max_bytes:
                yield _drain_batches(buffer)
                buffered_bytes = 0
            buffer.append(chunk)
            buffered_bytes += chunk_bytes
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the input list, so the rows are not held in memory twice."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined
