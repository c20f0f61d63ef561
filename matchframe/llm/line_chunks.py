"""Remove passages of several lines that were seen before, anywhere in the corpus.

Texts are cut into lines at line breaks and at the ends of sentences and
clauses.  A hash rolling over the hashes of two lines makes a boundary after
three lines in four, so the boundaries inside a passage do not depend on what
surrounds it.  From each boundary, a chunk reaches to the second next one, or
as far as it takes to hold 50 characters; chunks overlap, so nearly any repeated
passage of some lines holds one.  A very long line has boundaries on both sides
and is a chunk of its own.  Blank lines do not count.  Chunks whose hash repeats
are compared byte by byte, and all but the first of equal ones are repeats.
Repeats that touch make up a passage, which is removed if it is long enough: a
few words in a row repeat by chance, or as a list within a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.work_tables import WorkTables

LINE_ENDS = (". ", "! ", "? ", ", ", "; ", "\n")
MARK = "\x1e"
SUM_BLOCK = 32


def _lines(text: str, compared: bool = False) -> Column:
    """The lines of a text, each with its own end, so that joining them gives the text back.

    If they are only ``compared``, all white space in them becomes spaces.
    """
    marked, exact = F.col(text), F.split(text, r"(?<=\n)|(?<=[.!?,;] )", -1)
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    if compared:
        for white in "\n\r\t":
            marked = F.replace(marked, F.lit(white), F.lit(" "))
        exact = F.transform(exact, lambda x: F.translate(x, "\n\r\t", "   "))
    # Splitting at one plain character is several times faster than at a pattern.
    return F.when(F.contains(F.col(text), F.lit(MARK)), exact).otherwise(F.split(marked, MARK, -1))


def _running_sums(values: Column) -> Column:
    """The sum up to each element, taken in blocks: every step of ``aggregate`` copies the sums before it."""
    zero = F.lit(0).cast("long")
    extend = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / SUM_BLOCK).cast("int")), lambda b: F.slice(values, b * SUM_BLOCK + 1, SUM_BLOCK))
    before = F.aggregate(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, x: total + x)), F.array(zero), extend)
    within = F.zip_with(blocks, F.slice(before, 1, F.size(before) - 1), lambda block, start: F.slice(F.aggregate(block, F.array(start), extend), 2, SUM_BLOCK))
    return F.flatten(within)


def chunk_table(documents: DataFrame, min_lines: int, min_chars: int, long_line: int) -> DataFrame:
    """One row per chunk: doc_id, copy (a hash of the text), start (from 0), n_lines and hash.

    A chunk ends ``min_lines`` boundaries on, or at the first one after that
    where it holds ``min_chars`` characters; sooner if it holds ``long_line``.
    Blank lines and white space around lines count for neither, nor for the
    hash.

    The arrays pass through ``explode`` of a single element: Spark then
    computes each of them once per document and not once per use.
    """
    once = lambda column: F.explode(F.array(column))
    key = ["doc_id", "copy"]
    lines = documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("copy"), once(F.transform(_lines("text", compared=True), lambda x: F.trim(x))).alias("lines"))
    # A line's size includes the space that parts it from the next.
    described = F.transform("lines", lambda x, i: F.struct(F.xxhash64(x).alias("hash"), (F.length(x) + 1).alias("size"), (i + 1).alias("end")))
    lines = lines.select(*key, once(F.filter(described, lambda x: x["size"] > 1)).alias("lines"))
    lines = lines.select(*key, once(F.struct(F.col("lines.hash").alias("hashes"), F.col("lines.end").alias("ends"), F.col("lines.size").alias("sizes"))).alias("lines"))
    lines = lines.select(*key, "lines.hashes", "lines.ends", "lines.sizes", once(_running_sums(F.col("lines.sizes"))).alias("sums"))
    count = F.size("hashes")
    rolling = F.zip_with("hashes", F.concat(F.array(F.lit(0).cast("long")), F.slice("hashes", 1, F.greatest(count - 1, F.lit(0)))), lambda this, last: F.xxhash64(last, this))
    bound = lambda i: F.struct((i + 1).alias("n"), F.get("ends", i).alias("line"), F.get("sums", i).alias("chars"))
    is_long = lambda i: F.coalesce(F.get("sizes", i) > long_line, F.lit(False))
    bounds = F.filter(F.transform(rolling, lambda r, i: F.when((r % 4 != 0) | (i == count - 1) | is_long(i) | is_long(i + 1), bound(i))), lambda e: e.isNotNull())
    origin = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).alias("line"), F.lit(0).cast("long").alias("chars")))
    cut = lines.select(*key, "hashes", once(F.concat(origin, bounds)).alias("bounds"))
    cut = cut.select(*key, "hashes", once(F.struct(F.col("bounds.n").alias("n"), F.col("bounds.line").alias("line"), F.col("bounds.chars").alias("chars"))).alias("b")).select(*key, "hashes", "b.*")
    # A line has a size of two at least, so one of the next few boundaries is far enough.
    few = range(1, max(min_lines, min_chars // 2 + 1) + 1)
    least = lambda k: long_line if k < min_lines else min(min_chars, long_line)
    end = lambda chars, i: F.coalesce(*[F.when(F.get("chars", i + k) > chars + least(k), i + k) for k in few])
    ends = cut.select("*", once(F.transform("chars", end)).alias("end"))
    part = lambda i, j: F.slice("hashes", F.get("n", i) + 1, F.get("n", j) - F.get("n", i))
    chunk = lambda j, i: F.when(j.isNotNull(), F.struct(F.get("line", i).alias("start"), (F.get("line", j) - F.get("line", i)).alias("n_lines"), F.xxhash64(part(i, j)).alias("hash")))
    # Chunks are hashed before they become rows, which would each carry all hashes of the document.
    return ends.select(*key, F.explode(F.transform("end", chunk)).alias("chunk")).where("chunk IS NOT NULL").select(*key, "chunk.*")


def repeated_chunks(documents: DataFrame, min_lines: int = 2, min_chars: int = 50, long_line: int = 250) -> DataFrame:
    """Chunks that repeat an earlier one: doc_id, copy, start, n_lines, first_doc_id, first_start.

    First is the copy of the smallest (doc_id, hash of the text, start).
    Chunks count as equal if the bytes of their lines are, blank lines and white
    space around lines aside.
    """
    work = WorkTables(documents.sparkSession, "line_chunks")
    key = ["doc_id", "copy"]
    chunks = work.write(chunk_table(documents, min_lines, min_chars, long_line), "chunks")
    often = work.write(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "hashes")
    spans = chunks.join(often.hint("shuffle_hash"), "hash").groupBy(*key).agg(F.collect_set(F.struct("start", "n_lines", "hash")).alias("spans"))
    # Only what may repeat is cut out of the texts and compared.
    spans = work.write(spans, "spans")
    work.drop("chunks")
    work.drop("hashes")
    suspects = documents.where("text IS NOT NULL").withColumn("copy", F.xxhash64("text")).join(spans.hint("shuffle_hash"), key)
    suspects = suspects.select(*key, "spans", F.explode(F.array(_lines("text", compared=True))).alias("lines"))
    part = lambda s: F.transform(F.slice("lines", s["start"] + 1, s["n_lines"]), lambda x: F.trim(x))
    chunk = lambda s: F.struct(s["start"].alias("start"), s["n_lines"].alias("n_lines"), s["hash"].alias("hash"), F.array_join(F.filter(part(s), lambda x: x != ""), " ").alias("chunk"))
    # Rows carry only their own chunk, not all lines of the document.
    chunks = suspects.select(*key, F.explode(F.transform("spans", chunk)).alias("span")).select(*key, "span.*")
    copies = work.write(chunks, "copies")
    work.drop("spans")
    place = F.struct(*key, "start")
    firsts = copies.groupBy("hash", "chunk").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (
        copies.join(firsts, ["hash", "chunk"])
        .where(place != F.col("first"))
        .select(*key, "start", "n_lines", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )


def repeated_passages(repeats: DataFrame) -> DataFrame:
    """Repeats that overlap or touch joined to passages: doc_id, copy and passages, the (start, end) of each in order."""
    earlier = Window.partitionBy("doc_id", "copy").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id", "copy").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = repeats.select("doc_id", "copy", "start", (F.col("start") + F.col("n_lines")).alias("end"))
    opens = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    spans = spans.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(so_far))
    spans = spans.groupBy("doc_id", "copy", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))


def remove_repeated_lines(documents: DataFrame, min_lines: int = 2, min_chars: int = 50, long_line: int = 250, min_passage: int = 120) -> DataFrame:
    """The documents with every passage cut from ``text`` that was seen before.

    A passage has ``min_passage`` characters at least, some 20 words.  It is
    found by chunks of ``min_lines`` lines and ``min_chars`` characters, or by
    single lines of ``long_line`` characters.  Returns all columns of the input,
    and ``lines_removed``.  A document may end up empty if others before it hold
    all its lines.  NULL and empty texts stay as they are.  Rows that share a
    ``doc_id`` are told apart by their texts; if these are equal too, they lose
    the same passages.  Rows without an id lose none.
    """
    work = WorkTables(documents.sparkSession, "line_dedup")
    repeats = repeated_chunks(documents.select("doc_id", "text").where("doc_id IS NOT NULL"), min_lines, min_chars, long_line)
    cuts = work.write(repeated_passages(repeats), "cuts").withColumnRenamed("copy", "_copy").withColumnRenamed("passages", "_passages")
    # One pass through ``explode`` splits each text, and measures its passages, once and not once per use.
    once = lambda column: F.explode(F.array(column))
    others = [c for c in documents.columns if c != "lines_removed"]
    joined = documents.select(*others, F.xxhash64("text").alias("_copy")).join(cuts.hint("shuffle_hash"), ["doc_id", "_copy"], "left")
    joined = joined.select(*others, "_passages", once(F.when(F.col("_passages").isNotNull(), _lines("text"))).alias("_lines"))
    part = lambda start, end: F.slice("_lines", start + 1, end - start)
    length = lambda passage: F.length(F.trim(F.array_join(part(passage["start"], passage["end"]), "")))
    joined = joined.select(*others, "_lines", once(F.filter("_passages", lambda p: length(p) >= min_passage)).alias("_cuts"))
    kept = F.transform("_cuts", lambda p, i: part(F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0)), p["start"]))
    rest = part(F.element_at("_cuts", -1)["end"], F.greatest(F.size("_lines"), F.element_at("_cuts", -1)["end"]))
    text = F.when(F.size("_cuts") > 0, F.array_join(F.concat(F.flatten(kept), rest), "")).otherwise(F.col("text"))
    removed = F.coalesce(F.aggregate("_cuts", F.lit(0), lambda total, p: total + p["end"] - p["start"]), F.lit(0)).alias("lines_removed")
    columns = [*documents.columns, *(["lines_removed"] if "lines_removed" not in documents.columns else [])]
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in others], removed).select(*columns)
