"""The operators over a folder of corpus tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualnet.llm import (bpe, decontamination, language, language_model, mixing, near_duplicates, pages, quality,
                         repeated_passages, token_alignment, topk)

#: Every so many-th document, by a checksum of its id, is held out from learning; the remainder says which.
LANGUAGE_FOLDS, QUALITY_FOLDS, MODEL_FOLDS = (4, 2), (5, 0), (10, 0)
QUERY_EVERY = 50
NEIGHBOURS = 5
#: Tokenizer files, in the folder that the environment variable TOKENIZER_DIR names.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def held_out(folds: tuple[int, int]) -> Column:
    """Whether a document is kept for testing, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds[0] == folds[1]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth embedding."""
    vectors = topk.quantised(_table(spark, folder, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    found = language.identify(_table(spark, folder, "documents"), ~held_out(LANGUAGE_FOLDS))
    return found.select("doc_id", held_out(LANGUAGE_FOLDS).alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of them."""
    found = quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                                   ~held_out(QUALITY_FOLDS))
    return found.select("doc_id", held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that another document repeats."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(_table(spark, folder, "pages"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's overlap with the benchmark."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model learned from nine tenths of them."""
    found = language_model.score_documents(_table(spark, folder, "documents"), ~held_out(MODEL_FOLDS))
    return found.select("doc_id", held_out(MODEL_FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded by a byte-pair tokenizer, and decoded again."""
    return bpe.token_digests(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/{WORD_TOKENIZER}")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_digests(_table(spark, folder, "documents"), f"{tokenizers}/{BYTE_TOKENIZER}",
                                             f"{tokenizers}/{PIECE_TOKENIZER}")
