"""The operators applied to the tables of a corpus folder, with production settings.

Each takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.collocations import collocations
from matchframe.llm.decontamination import find_leaks
from matchframe.llm.labelled_sample import fold
from matchframe.llm.languages import identify_languages
from matchframe.llm.licences import find_licences
from matchframe.llm.line_chunks import remove_repeated_lines
from matchframe.llm.minhash_groups import near_copies
from matchframe.llm.mixing import mix_sources
from matchframe.llm.nearest_vectors import nearest_vectors
from matchframe.llm.quality import quality
from matchframe.llm.similar_documents import similar_groups
from matchframe.llm.toxicity import toxicity
from matchframe.llm.whitening import whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages removed that an earlier one holds."""
    documents = _table(spark, root, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, few edits allowed."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents declare, with what differs from the usual wording."""
    return find_licences(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    documents = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = toxicity(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = quality(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal texts that every document belongs to."""
    return similar_groups(_table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one of each group to keep."""
    return near_copies(_table(spark, root, "documents"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight principal components of all, scaled to variance one."""
    return whiten(_table(spark, root, "embeddings"))
