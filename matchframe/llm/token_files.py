"""Count the tokens of each document in flat token files.

A flat token file is a run of integers of one width, documents ended by a
separator id, without an index.  Files are read in blocks by many tasks; a
running maximum over the blocks of a file tells each block where the document
began that is open at its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.work_tables import WorkTables

BLOCK_TOKENS = 4 << 20


def _separators(blocks: DataFrame, separator: int, width: int, block_tokens: int) -> DataFrame:
    """Positions of separators in each block, in tokens from the start of the file."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block in zip(batch["path"], batch["block"]):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(block_tokens * width, int(block) * block_tokens * width)
                tokens = np.frombuffer(data, dtype=f"<u{width}", count=len(data) // width)
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [np.flatnonzero(tokens == separator) + block * block_tokens]})

    return blocks.mapInPandas(search, "path string, block long, ends array<long>")


def count_document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files below ``folder``.

    Tokens are little-endian unsigned integers of ``width`` bytes (2 or 4).
    Returns path, number (of the document in its file, from 0), first_token
    (its place in the file), n_tokens (without the separator) and complete:
    false for tokens after the last separator of a file, which count as a
    document that was cut off.  Two separators in a row enclose a document of
    0 tokens.  Empty files have no documents, and the bytes of a cut-off token
    at the end of a file are ignored.

    Listing goes through Spark; blocks are read with Arrow's file systems
    (local or shared folders, HDFS, S3, GCS, Azure).
    """
    work = WorkTables(spark, "token_files")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    found = work.write(_separators(blocks.repartition("path", "block"), separator, width, block_tokens), "separators")

    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.where(F.size("ends") > 0).select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
    carried = carried.select("path", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("open"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ends = found.join(carried, ["path", "block"]).select("path", "before", F.posexplode(F.arrays_zip(F.concat(F.array("open"), "ends").alias("last"), F.col("ends").alias("end"))))
    whole = ends.where("col.end IS NOT NULL").select(
        "path", (F.col("before") + F.col("pos")).alias("number"), (F.col("col.last") + 1).alias("first_token"), (F.col("col.end") - F.col("col.last") - 1).alias("n_tokens"), F.lit(True).alias("complete")
    )
    closed = found.groupBy("path").agg(F.sum(F.size("ends")).alias("number"), (F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)), F.lit(-1)) + 1).alias("first_token"))
    cut_off = files.join(closed, "path").where("first_token < tokens").select("path", "number", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("complete"))
    return whole.union(cut_off)
