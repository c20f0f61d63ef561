"""Turn a raw corpus into a training mix, one stage after the other.

Each stage takes the documents its predecessor kept and returns those it
keeps, in the same columns; the last adds how often the mix repeats each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.decontamination import find_leaks
from matchframe.llm.languages import identify_languages
from matchframe.llm.line_chunks import remove_repeated_lines
from matchframe.llm.mixing import mix_sources
from matchframe.llm.similar_documents import similar_groups
from matchframe.llm.work_tables import WorkTables

MAIN_LANGUAGE_SHARE = 0.4
"""A text where no language reaches this share of the words is a jumble."""


def _without(docs: DataFrame, rejected: DataFrame, stage: str) -> DataFrame:
    """The documents whose id is not rejected; the ids are written first, so that Spark knows how few they are."""
    return docs.join(WorkTables(docs.sparkSession, stage).write(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and jumbles of languages; ``lang`` stays as it was.

    Texts in no language that ``lang`` teaches stay, so without any ``lang`` all texts with letters do.
    """
    jumbles = identify_languages(docs, docs).where((F.col("lang_pred") != "und") & (F.col("score") < MAIN_LANGUAGE_SHARE))
    blank = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return _without(docs, jumbles.select("doc_id").union(blank.select("doc_id")), "languages")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document may end up empty, but stays."""
    cut = remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of nearly equal texts."""
    return _without(docs, similar_groups(docs).where("doc_id != component_id"), "near_copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix takes, with ``copies``: how often it repeats each document."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.min("copies").alias("copies")).where("copies > 0")
    return docs.drop("copies").join(copies.hint("shuffle_hash"), "doc_id").select(*docs.drop("copies").columns, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    work = WorkTables(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
