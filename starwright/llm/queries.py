"""Predefined queries that run the corpus operators on a folder of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from starwright.llm.decontamination import find_leaks
from starwright.llm.language import identify_languages, train_language_models
from starwright.llm.line_chunks import remove_repeated_chunks
from starwright.llm.minhash import SimilarityConfig
from starwright.llm.near_duplicates import near_duplicate_components
from starwright.llm.neighbours import build_index, nearest_neighbours
from starwright.llm.packing import pack_documents
from starwright.llm.personal_data import RECOGNISERS, find_personal_data
from starwright.llm.pseudo_likelihood import score_documents, train_masked_model
from starwright.llm.segmentation import PieceTrie
from starwright.llm.token_files import read_token_files, write_token_files
from starwright.llm.tokenizing import DocumentEncoder, get_vocabulary_path
from starwright.llm.toxicity import score_toxicity, train_toxicity_model
from starwright.operators.rows import repartition_if_small
from starwright.session import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_encoder() -> DocumentEncoder:
    """Load the byte-level BPE tokenizer from ``TOKENIZER_DIR``, with 0 as the end-of-document id."""
    return DocumentEncoder(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)


def load_multilingual_vocabulary() -> PieceTrie:
    """Load the multilingual vocabulary from ``TOKENIZER_DIR``."""
    return PieceTrie.from_rank_file(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth id, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_components(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_path, load_standard_encoder()
    )
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document and the maximum overlap with any of them."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    annotated_docs = find_leaks(docs, read_table(spark, folder, "benchmark"))
    overlap = coalesce(array_max("leaks.overlap"), lit(0.0))
    return annotated_docs.select(
        "doc_id",
        "contaminated",
        overlap.alias("overlap"),
        col("leaks.item_id").alias("item_ids"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the four base kinds."""
    base_kinds = [
        recogniser.kind for recogniser in RECOGNISERS if recogniser.always_reported
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        _read_documents(spark, folder), load_standard_encoder(), window=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def texts_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text by removing line chunks that already appear in an earlier document."""
    return remove_repeated_chunks(
        _read_documents(spark, folder).select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        docs,
        train_language_models(docs.filter(~held_out), load_multilingual_vocabulary()),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on the full corpus and score every document."""
    docs = _read_documents(spark, folder)
    return score_documents(docs, train_masked_model(docs))


ALL_QUERIES = (
    predicted_languages,
    texts_without_repeated_chunks,
    near_duplicate_classes,
    benchmark_leaks,
    personal_data_spans,
    toxicity_scores,
    pseudo_likelihoods,
    packed_pieces,
    token_file_digests,
    embedding_neighbours,
)
