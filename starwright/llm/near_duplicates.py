"""Near-duplicate detection by banded MinHash with sequential Bayesian verification.

1. Documents with identical shingle sets are reduced to one representative, the one with the lowest id.
2. Representatives that share an LSH band are candidates. Their signatures are compared batch by batch,
   and the pairs that pass pruning connect them into candidate groups. This step shuffles no text.
3. Each candidate's text is shuffled to its group, where those pairs are verified on full shingle sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from starwright.llm.minhash import SimilarityConfig
from starwright.llm.ragged import unpack_bytes
from starwright.llm.tasks import (
    with_text_metrics,
    broadcast_if_small,
    intermediates,
    stored,
    valid_utf8_text,
)
from starwright.llm.tiles import PairTest, connected_components_by_group
from starwright.operators.joins import lookup
from starwright.operators.rows import first_per_key

# The cost of a tile can be quadratic in its number of texts, however short they are.
_BLOCK_TEXTS = 64


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_signatures: int = 256,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the lowest id in the document's connected component, and ``kept`` is true only
    for that document. Words are split on ASCII whitespace with A-Z lower-cased, and texts are never
    truncated. The block sizes limit memory use per task and do not affect the result.

    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document, using the text with the lowest hash. A row with a null id cannot be referenced, so it
    has no component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "bytes": octet_length("text")}
    )
    sketched = with_text_metrics(
        texts,
        similarity.sketch,
        "n_shingles long, fingerprint binary, signature binary",
    )
    with intermediates(docs.sparkSession) as store:
        sketches = store(sketched.drop("text"))
        unique_docs = first_per_key(
            sketches.filter(isnotnull("doc_id")), ["doc_id"], ["text_hash"]
        )
        representatives = first_per_key(
            unique_docs.filter("n_shingles > 0"), ["fingerprint"], ["doc_id"]
        )
        representatives = store(representatives.withColumnRenamed("doc_id", "node"))

        candidates = store(
            _find_candidates(representatives, similarity, block_signatures)
        )
        weight = greatest("bytes", lit(block_bytes // _BLOCK_TEXTS)).alias("weight")
        members = candidates.select("group", "node", weight)
        payloads = store(_with_texts(candidates, texts))
        roots = connected_components_by_group(
            members, payloads, partial(_make_jaccard_test, similarity), block_bytes
        )

        component_ids = lookup(representatives, roots, ["node"]).selectExpr(
            "fingerprint", "coalesce(root, node) AS lowest"
        )
        labelled_docs = lookup(unique_docs, component_ids, ["fingerprint"])
        labelled_docs = labelled_docs.unionByName(
            sketches.filter(isnull("doc_id")), allowMissingColumns=True
        )
        components = labelled_docs.selectExpr(
            "doc_id", "n_shingles", "coalesce(lowest, doc_id) AS component_id"
        )
        return stored(
            components.selectExpr("*", "component_id <=> doc_id AS kept"),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by :func:`near_duplicate_components`."""
    duplicates = (
        near_duplicate_components(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id", "kept")
    )
    rows = docs.select(
        "doc_id",
        xxhash64(valid_utf8_text()).alias("text_hash"),
        struct("*").alias("row"),
    )
    unique_docs = first_per_key(
        rows.filter(isnotnull("doc_id")), ["doc_id"], ["text_hash"]
    )
    # An anti join would be pushed below the deduplication by id, where a hot key would skew one task.
    retained_docs = (
        unique_docs.join(duplicates, "doc_id", "left")
        .filter(isnull("kept"))
        .drop("kept")
    )
    return retained_docs.union(rows.filter(isnull("doc_id"))).select("row.*")


def _find_candidates(
    representatives: DataFrame, similarity: SimilarityConfig, block_signatures: int
) -> DataFrame:
    """Return the representatives in pairs that pass pruning, with their connected component as ``group``."""
    num_bands, band_width = similarity.banding
    band_keys = [
        xxhash64(lit(i), substring("signature", i * band_width + 1, band_width))
        for i in range(num_bands)
    ]
    buckets = representatives.select(
        explode(array(*band_keys)).alias("group"), "node", lit(1).alias("weight")
    )
    signatures = representatives.select("node", "signature")
    roots = connected_components_by_group(
        buckets, signatures, partial(_make_signature_test, similarity), block_signatures
    )
    endpoints = roots.select(explode(array("node", "root")).alias("node"), "root")
    return (
        endpoints.groupBy("node")
        .agg(F.min("root").alias("group"))
        .join(representatives, "node")
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node, text, signature`` for each candidate."""
    candidate_keys = broadcast_if_small(candidates.select("node", "text_hash"))
    matched_texts = texts.withColumnRenamed("doc_id", "node").join(
        candidate_keys, ["node", "text_hash"], "left_semi"
    )
    unique_texts = first_per_key(matched_texts, ["node"], ["text_hash"]).select(
        "node", "text"
    )
    return unique_texts.join(candidates.select("node", "signature"), "node")


def _make_signature_test(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> PairTest:
    return partial(
        similarity.survives, unpack_bytes(rows["signature"])[0].reshape(len(tiles), -1)
    )


def _make_jaccard_test(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> PairTest:
    signature_test = _make_signature_test(similarity, rows, tiles)
    exact_test = similarity.exact_test(rows["text"], tiles)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = signature_test(left, right)
        is_match[is_match.copy()] = exact_test(left[is_match], right[is_match])
        return is_match

    return verify_pairs
