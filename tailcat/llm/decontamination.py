"""Finding benchmark items inside training documents.

An item is short and a document may be long, so their sets of word shingles are
hardly similar even when the document holds the whole item. What counts is
containment: the share of the item's shingles found in the document. Each item is
represented by its smallest shingle hashes, as few as its size allows: a document that
holds enough of an item cannot miss them all. Items are partitioned by size, and each
size class has a cutoff above which none of its MinHashes lie. A document looks up only
shingles below the cutoff of a class whose items are small enough to fit into it.
Documents that share a MinHash with an item are then checked on the shingles themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._text import NO_ID
from tailcat.sources.tables import read_table

# Rows of the item index up to which it is sent to all executors (about 40 MB).
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that punctuation and layout do not matter.

    A text without any gives one empty word.
    """
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _starts(words: Column, width: int) -> Column:
    if width < 2:
        raise ValueError("a shingle has at least two words")
    return F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(
        F.array().cast("array<int>"))


def shingle_hashes(words: Column, width: int) -> Column:
    """A hash of every run of ``width`` words."""
    return F.transform(_starts(words, width), lambda i: F.xxhash64(F.slice(words, i, width)))


def shingle_texts(words: Column, width: int) -> Column:
    """Every run of ``width`` words as text."""
    return F.transform(_starts(words, width), lambda i: F.array_join(F.slice(words, i, width), " "))


def _if_small(frame: DataFrame, limit: int) -> DataFrame:
    """Ask for a broadcast only if the frame is known to have at most ``limit`` rows."""
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5,
                         hashes_per_item: int = 12, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds the share ``containment`` or more.

    Returns the document id, the item id, ``item_shingles``, ``found_shingles`` and
    ``containment``. No item is missed that has one shingle more than a document may lack among its
    ``hashes_per_item`` smallest hashes (up to 59 shingles by default); of longer items at the
    threshold a share of (1 - containment) ** hashes_per_item at most, about 4e-9.

    Documents without text and items of fewer than ``width`` words match nothing.
    Rows without an id count as one document and are reported with a null id; rows that
    repeat an id are one document each. An empty benchmark gives no rows.
    """
    item_words = plain_words(F.col(item_text_col))
    items = benchmark.select(F.col(item_col).alias("item"), F.array_distinct(shingle_texts(item_words, width)).alias("shingles"),
                             F.array_sort(F.array_distinct(shingle_hashes(item_words, width))).alias("hashes")) \
        .where(F.size("shingles") > 0).distinct()
    # A document with enough of an item lacks at most size - ceil(size * containment) shingles.
    enough = F.ceil(F.size("hashes") * containment - 1e-9)
    number = F.least(F.size("hashes") - enough + 1, F.lit(hashes_per_item)).cast("int")
    minima = items.select("item", F.floor(F.log2(F.size("hashes"))).alias("size_class"), enough.alias("enough"),
                          F.slice("hashes", F.lit(1), number).alias("minima"))
    # One row per power of two up to the longest item.
    classes = minima.groupBy("size_class").agg(F.max(F.element_at("minima", -1)).alias("cutoff"), F.min("enough").alias("enough")).collect()
    index = minima.select(F.explode("minima").alias("hash"), "item", "enough")
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"), F.col(text_col).alias("text"))
    hashed = keyed.select("doc_key", plain_words(F.col("text")).alias("words")).select(
        "doc_key", (F.size("words") - width + 1).alias("size"), F.explode(shingle_hashes(F.col("words"), width)).alias("hash"))
    below = [(F.col("size") >= c["enough"]) & (F.col("hash") <= c["cutoff"]) for c in classes]
    looked_up = hashed.where(reduce(or_, below, F.lit(False)))
    candidates = (looked_up.join(_if_small(index, BROADCAST_ROWS), "hash").where("size >= enough").groupBy("doc_key")
                  .agg(F.collect_set("item").alias("items")))
    # The shingles of a document are made once and compared with each of its candidates.
    texts = (keyed.join(candidates, "doc_key").select("doc_key", "items", plain_words(F.col("text")).alias("words"))
             .select("doc_key", "items", F.array_distinct(shingle_texts(F.col("words"), width)).alias("document_shingles")))
    pairs = texts.select("doc_key", "document_shingles", F.explode("items").alias("item")).join(
        _if_small(items.select("item", "shingles"), BROADCAST_ROWS // 20), "item")
    found = F.size(F.array_intersect("shingles", "document_shingles"))
    checked = pairs.select(F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias(id_col), F.col("item").alias(item_col),
                           F.size("shingles").alias("item_shingles"), found.alias("found_shingles"))
    share = F.col("found_shingles") / F.col("item_shingles")
    return checked.withColumn("containment", share).where(share >= containment)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``, with the document that holds it."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
