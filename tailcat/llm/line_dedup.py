"""Removal of lines that occur in many documents.

Lines are compared by hash. The hashes are range-partitioned and, within a range,
sorted by document and position, so that one pass over a run of equal hashes finds
the documents that hold a line and the one that keeps it. What comes back is a
bitmap of dropped lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.llm._tables import stored
from tailcat.llm._text import NO_ID
from tailcat.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A line held by very many documents is counted in this many slices of them.
SLICES = 64


def _key(line: Column) -> Column:
    """The line without outer white space, A to Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(only_ascii, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def dropped_line_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document with lines to drop: ``doc_key`` and ``dropped``, a compressed bitmap.

    The bitmap is an array of 64-bit words up to the last one with a bit set: bit b of
    word w stands for line 64 * w + b. A line goes if its key has ``least_chars``
    code points or more, ``least_docs`` documents hold it, and this is not the
    document with the largest id among them.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"),
                        F.posexplode(F.split(text_col, "\n", -1)).alias("line", "text"))
    lines = (keyed.select("doc_key", "line", _key(F.col("text")).alias("key"))
             .where(F.char_length("key") >= least_chars)
             .select("doc_key", "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
                     F.pmod(F.xxhash64("doc_key"), F.lit(SLICES)).cast("int").alias("slice")))
    # Finding the ranges, counting and marking all read the hashes, so the texts are split and hashed once.
    ranged = stored(lines, "line_hashes").repartitionByRange("hash", "slice")
    run = Window.partitionBy("hash", "check", "slice").orderBy(F.desc("doc_key"), "line")
    previous = F.lag("doc_key").over(run)
    streamed = ranged.withColumn("opens", (previous.isNull() | (previous != F.col("doc_key"))).cast("int"))
    parts = streamed.groupBy("hash", "check", "slice").agg(F.sum("opens").alias("docs"), F.max("doc_key").alias("last"))
    # Merging the slices of a line moves at most SLICES rows for each.
    whole = Window.partitionBy("hash", "check")
    common = (parts.withColumn("docs", F.sum("docs").over(whole)).withColumn("keeper", F.max("last").over(whole))
              .where(F.col("docs") >= least_docs).select("hash", "check", "slice", "keeper"))
    gone = ranged.join(common, ["hash", "check", "slice"]).where(F.col("doc_key") != F.col("keeper"))
    words = gone.groupBy("doc_key", F.shiftright("line", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("bits"))
    marked = words.groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("marked"))
    # Words without a bit fill the gaps, so that a line finds its word by number.
    return marked.select("doc_key", F.flatten(F.transform("marked", lambda own, i: F.concat(
        F.array_repeat(F.lit(0).cast("bigint"), (own["word"] - F.coalesce(F.get("marked", i - 1)["word"], F.lit(-1)) - 1).cast("int")),
        F.array(own["bits"])))).alias("dropped"))


def is_dropped(dropped: Column, line: Column) -> Column:
    """Whether the bitmap marks the line with this number."""
    return F.coalesce(F.getbit(F.get(dropped, F.shiftright(line, 6)), line.bitwiseAND(63)) == 1, F.lit(False))


def drop_common_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``dropped_line_bitmaps`` marks.

    Returns all columns, ``text`` replaced by the lines that stay joined by a line
    feed, and adds ``n_lines`` (before), ``n_dropped`` and ``dropped_lines`` (the
    bitmap); columns of these names in the input are replaced. A null or empty text
    is one empty line and stays as it is. Rows without an id count as the last
    document; rows that repeat an id are one document, so they keep or lose a line together.
    """
    bitmaps = dropped_line_bitmaps(docs, least_chars, least_docs, id_col, text_col)
    added = ["n_lines", "n_dropped", "dropped_lines"]
    kept_columns = [c for c in docs.columns if c not in added]
    row = F.struct(*[F.col(c) for c in kept_columns]).alias("row")
    joined = (docs.select(row, F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"))
              .join(bitmaps, "doc_key", "left"))
    text, dropped = F.col("row")[text_col], F.col("dropped")
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~is_dropped(dropped, i)), "\n")
    return joined.select(
        *[F.when(dropped.isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in kept_columns],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.aggregate(dropped, F.lit(0), lambda n, w: n + F.bit_count(w)), F.lit(0))
        .cast("bigint").alias("n_dropped"), dropped.alias("dropped_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many were dropped as common, and a digest of the rest."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "dropped_lines")
