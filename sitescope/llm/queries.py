"""The corpus operators over a whole folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.decontamination import find_passages
from sitescope.llm.language import fit_language_model, identify_languages
from sitescope.llm.line_dedup import remove_repeats
from sitescope.llm.neighbours import search
from sitescope.llm.packing import load_ranks, pack
from sitescope.llm.pieces import encode_texts, load_vocabulary
from sitescope.llm.quality import fit_quality_model, score_quality
from sitescope.llm.simhash import near_duplicates
from sitescope.llm.tables import read
from sitescope.llm.text import fold
from sitescope.llm.token_counts import count_tokens
from sitescope.llm.toxicity import fit_toxicity_model, score_toxicity


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~fold(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("spans"))


def _learning(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Documents and labels that are not held out."""
    return tuple(read(spark, data_dir, table).where(~fold(F.col("doc_id"))) for table in ("documents", "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from toxic and unlabelled documents that are not held out."""
    found = score_toxicity(read(spark, data_dir, "documents"), fit_toxicity_model(*_learning(spark, data_dir)))
    return found.select("doc_id", fold(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by two views trained on documents that are not held out."""
    found = score_quality(read(spark, data_dir, "documents"), fit_quality_model(*_learning(spark, data_dir)))
    return found.withColumn("held_out", fold(F.col("doc_id")))


def vocabulary_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text exactly."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, load_vocabulary(vocabulary_path())).withColumn("tokens", F.size("pieces"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces of every document."""
    return count_tokens(read(spark, data_dir, "documents"), load_vocabulary(vocabulary_path()))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, in hexadecimal, and the group of near copies it is in."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, also with some words replaced."""
    return find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Place of every piece of the documents in training sequences of 1,024 tokens, with a checksum of its tokens."""
    ranks = load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = pack(read(spark, data_dir, "documents"), ranks)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
