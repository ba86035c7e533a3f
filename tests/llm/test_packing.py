"""Tests that retrieval-based packing emits each token exactly once, fills windows and groups related documents."""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starwright.llm import packing, queries, related
from starwright.llm.bm25 import CorpusStatistics, InvertedIndex, PostingLists
from starwright.llm.packing import assemble_sequences, fill_windows, pack_documents
from starwright.llm.related import find_best_neighbours, group_linked_nodes
from starwright.llm.tasks import intermediates, share
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def validate_and_get_lengths(pieces):
    """Check that each sequence is contiguous from offset 0, and return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_scores_match_bm25_with_global_corpus_statistics(documents):
    texts = [generate_text(seed, 20 + 9 * seed) for seed in range(12)]
    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_weight(term, tf):
        doc_freq = sum(term in other for other in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    index = InvertedIndex(pa.array(texts[:6]), CorpusStatistics.of(documents(*texts)))
    expected = [
        sum(bm25_weight(term, tf) for term in term_freqs[5]) for tf in term_freqs[:5]
    ]
    assert index.scores(5)[:5] == pytest.approx(expected, rel=1e-5)


def test_sharded_search_matches_unsharded_search(spark, documents):
    texts = [*(generate_text(seed, 30 + seed) for seed in range(200)), None, "unheard"]
    df = documents(*texts).withColumnRenamed("doc_id", "node")
    statistics = CorpusStatistics.of(df)
    full_index = InvertedIndex(pa.array(texts), statistics)
    scores = np.array([full_index.scores(n) for n in range(200)])
    np.fill_diagonal(scores, 0)
    with intermediates(spark) as store:
        actual = sorted(
            find_best_neighbours(df, share(spark, statistics), 5_000, store).collect()
        )
    assert actual == [*enumerate(scores.argmax(axis=1)), (200, 200), (201, 201)]


def test_duplicates_score_equally_regardless_of_shard_term_distribution(documents):
    duplicate = generate_text(0, 900)
    query_texts = [generate_text(seed, 900) for seed in range(1, 41)]
    shards = [
        [duplicate, *(generate_text(100 + n, 12) for n in range(num_others))]
        for num_others in (0, 30, 300)
    ]
    statistics = CorpusStatistics.of(
        documents(*query_texts, *(text for shard in shards for text in shard))
    )
    query_batch = PostingLists.of(pa.array(query_texts), statistics).queries()
    full_index = InvertedIndex(pa.array([duplicate, *query_texts]), statistics)
    expected = np.float32([full_index.scores(n)[0] for n in range(1, 41)])
    for shard in shards:
        scores, best_indices = PostingLists.of(
            pa.array(shard), statistics
        ).best_matches(query_batch)
        assert (
            best_indices.tolist() == [0] * 40 and scores.tolist() == expected.tolist()
        )


def test_sharding_groups_texts_by_top_term_and_preserves_rows():
    texts = [f"{word} {word} w{n:03}" for n in range(20) for word in ("the", "der")]
    batch = pa.record_batch({"node": range(40), "text": texts})
    shards = list(
        related._shard_by_similarity(
            iter([batch]), 10 * (related.ROW_BYTES + len(texts[0]))
        )
    )
    assert [
        len({text[:3] for text in shard["text"].to_pylist()}) for shard in shards
    ] == [1] * 4
    assert pa.concat_batches(shards).sort_by("node").equals(batch)


def test_search_stores_one_shard_per_file(spark, documents):
    nodes_df = (
        documents(*(generate_text(seed, 60) for seed in range(40)))
        .withColumnRenamed("doc_id", "node")
        .coalesce(1)
    )
    with intermediates(spark) as store:
        stored_dfs = []

        def store_spy(df):
            stored_dfs.append(store(df))
            return stored_dfs[-1]

        find_best_neighbours(
            nodes_df, share(spark, CorpusStatistics.of(nodes_df)), 5_000, store_spy
        )
        assert len(stored_dfs[0].inputFiles()) == stored_dfs[0].count() > 2


def test_shard_is_deserialized_once_per_side(documents, monkeypatch):
    texts = [generate_text(seed % 6, 40) for seed in range(12)]
    statistics = CorpusStatistics.of(documents(*texts))
    original_load = related._load
    load_calls = []
    shards = [
        pickle.dumps(
            (
                np.arange(n, n + 3),
                *PostingLists.of(pa.array(texts[n : n + 3]), statistics),
            )
        )
        for n in range(0, 12, 3)
    ]
    pairs = [
        pa.record_batch(
            {"shard": [shard], "number": [query_shard_id], "asking": [query_shard]}
        )
        for shard in shards
        for query_shard_id, query_shard in enumerate(shards)
    ]
    monkeypatch.setattr(
        related, "_load", lambda shard: load_calls.append(shard) or original_load(shard)
    )
    neighbours = np.concatenate(
        [matches for _, _, matches in related._search_shard_pairs(iter(pairs))]
    )
    assert neighbours.tolist() == [(n + 6) % 12 for n in range(12)]
    assert len(load_calls) == 2 * len(shards)


def test_task_receives_each_shard_once_per_side(table):
    shards = table(
        "number long, shard binary", *((n, bytes([n])) for n in range(6))
    ).coalesce(1)
    pairs = related._pair_shards(shards).collect()
    assert [pair.number for pair in pairs] == [*range(6)] * 6
    for side in ("shard", "asking"):
        assert [pair[side][0] for pair in pairs if pair[side] is not None] == [
            *range(6)
        ]


def test_late_arriving_query_shard_raises(documents):
    texts = [generate_text(seed, 40) for seed in range(2)]
    statistics = CorpusStatistics.of(documents(*texts))
    shards = [
        pickle.dumps(
            (np.array([n]), *PostingLists.of(pa.array([texts[n]]), statistics))
        )
        for n in (0, 1)
    ]
    pairs = pa.record_batch(
        {"shard": shards * 2, "number": [0, 0, 1, 1], "asking": sorted(shards * 2)}
    )
    with pytest.raises(RuntimeError, match="asking shards"):
        list(related._search_shard_pairs(iter([pairs])))


def test_grouping_follows_chains_and_cycles_and_splits_large_trees(spark, table):
    chain = [(n, n + 1 if n < 9 else 7, 1) for n in range(10)]
    star = [(n, 100, 1) for n in range(100, 130)]
    edges = table("node long, neighbour long, bytes long", *chain, *star)
    with intermediates(spark) as store:
        groups = dict(group_linked_nodes(edges, 10, store).collect())
    assert len({groups[n] for n in range(10)}) == 1
    assert list(Counter(groups.values()).values()) == [10] * 4


def test_best_neighbours_are_packed_together_across_shards(documents):
    def make_words(prefix, count):
        return " ".join(f"{prefix}word{n}" for n in range(count))

    # Each text shares its 36 rarest terms with two other texts, but its group's 60 "team" terms score higher.
    texts = [
        f"{make_words(f'team{n % 40}', 60)} {make_words(f'rare{n}', 18)} {make_words(f'rare{(n + 1) % 120}', 18)}"
        for n in range(120)
    ]
    pieces = pack_documents(
        documents(*texts),
        queries.load_standard_encoder(),
        window=9_000,
        shard_bytes=6_000,
    )
    sequence_ids = dict(pieces.select("doc_id", "sequence_id").collect())
    assert len(set(sequence_ids.values())) >= 20
    assert all(sequence_ids[n] == sequence_ids[n % 40] for n in range(120))


def test_remainder_of_split_neighbour_starts_next_window():
    scores = np.array([[9, 1, 1, 5], [0, 0, 0, 0], [0, 0, 0, 0], [9, 1, 2, 9]])
    pieces = list(fill_windows([3, 1, 1, 4], scores.__getitem__, window=5))
    assert pieces == [
        (0, 0, 3, 0),
        (3, 0, 2, 3),
        (3, 2, 2, 5),
        (2, 0, 1, 7),
        (1, 0, 1, 8),
    ]


def test_same_topic_documents_share_sequences(documents):
    texts = [
        f"{generate_text(n, 10)} {' '.join(f'topic{n % 20}term{term}' for term in range(8))}"
        for n in range(400)
    ]
    pieces = pack_documents(
        documents(*texts),
        queries.load_standard_encoder(),
        window=256,
        shard_bytes=48_000,
    )
    ordered = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    same_topic = [
        a.doc_id % 20 == b.doc_id % 20 for a, b in zip(ordered, ordered[1:]) if b.offset
    ]
    assert np.mean(same_topic) > 12 * (1 / 20)
    assert len({piece.sequence_id >> 32 for piece in ordered}) > 2


def test_packing_preserves_all_tokens_of_edge_case_rows(
    odd_docs, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "_MAX_TASKS", 3)
    pieces = pack_documents(
        odd_docs, queries.load_standard_encoder(), window=100, shard_bytes=500
    ).collect()
    assert max(validate_and_get_lengths(pieces)) == 100
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized = [(doc_id, plain_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized
        for entry in enumerate(ids)
    )


def test_batched_shard_output_matches_unbatched_output(documents, monkeypatch):
    texts = [None, *(generate_text(seed, 20 + 7 * seed) for seed in range(30)), ""]
    shard = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    args = (
        shard,
        queries.load_standard_encoder(),
        CorpusStatistics.of(documents(*texts)),
        64,
        5,
    )

    def pack_batches():
        return [
            pa.table(list(batch), names=list("abcdefg"))
            for batch in packing._pack_shard(*args)
        ]

    [unbatched] = pack_batches()
    monkeypatch.setattr(packing, "PORTION_BYTES", 1_000)
    batches = pack_batches()
    assert len(batches) > 5 and pa.concat_tables(batches).equals(unbatched)


def test_empty_corpus_produces_no_pieces(no_docs):
    assert pack_documents(no_docs, queries.load_standard_encoder()).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(table):
    def pack_ids(*values):
        return np.array(values, "<u4").tobytes()

    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    pieces = table(
        schema,
        (1, 2, 7, 1, pack_ids(3)),
        (1, 0, 8, 2, pack_ids(1, 2)),
        (2, 0, 7, 2, pack_ids(4, 5)),
    )
    expected = [
        (1, 3, [8, 7], pack_ids(1, 2, 3, 0, 0, 0, 0, 0)),
        (2, 2, [7], pack_ids(4, 5)),
    ]
    assert sorted(assemble_sequences(pieces, window=8).collect()) == expected


def test_pieces_cover_all_tokens_on_sample(spark, sample_folder, plain_ids):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    ids = {row["doc_id"]: np.array(plain_ids(row["text"]), "<u4") for row in rows}
    covered = Counter()
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert sum(length != 1024 for length in validate_and_get_lengths(pieces)) <= 1
