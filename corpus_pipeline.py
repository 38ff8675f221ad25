"""Prepares a documents table for language-model training, in five stages.

Each stage takes what the one before has kept: documents in no recognisable language go, passages
seen in an earlier document are deleted, one document of each group of near copies stays, documents that
hold benchmark passages go, and the rest is encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.decontamination import find_passages
from sitescope.llm.language import UNDETERMINED, fit_language_model, identify_languages
from sitescope.llm.line_dedup import remove_repeats
from sitescope.llm.pieces import encode_texts, load_vocabulary
from sitescope.llm.queries import vocabulary_path
from sitescope.llm.simhash import near_duplicates
from sitescope.llm.tables import one_each, read, stored, without
from sitescope.llm.text import fold


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an id, without letters, or in no language that the model knows."""
    docs = docs.where("doc_id is not null")
    found = identify_languages(docs, fit_language_model(docs.where(~fold(F.col("doc_id")))))
    return without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; documents that have nothing else go."""
    count = next(name for name in ("removed", "removed_words", "__removed_words") if name not in docs.columns)
    kept = remove_repeats(docs, count)
    return kept.where(F.col("text").isNull() | (F.col(count) == 0) | F.col("text").rlike(r"[^ \t\n\x0b\f\r]")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row if several have that id.

    Null and empty texts are near copies of each other.
    """
    return one_each(without(docs, near_duplicates(docs).where("component_id <> doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none, and repeated rows all go or stay."""
    return without(docs, find_passages(docs, read(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their pieces, and tell whether these decode to the same text; null and empty texts have no pieces, and every row stays."""
    return encode_texts(docs, load_vocabulary(vocabulary_path()))


STAGES = [
    ("language identification", keep_languages),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is kept as a table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
