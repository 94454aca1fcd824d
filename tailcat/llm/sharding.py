"""Even distribution of documents over shards through fixed virtual slots.

A record's slot depends on its id alone. A small map assigns slots to shards by
the bytes they hold; it is kept in versions. When data or the number of shards
change, the map is edited, so that only the records of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.session import table_path
from tailcat.sources.tables import read_table

SLOTS = 8192


def with_slots(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, size in bytes (text plus 16), CRC-32 of the text and virtual slot.

    A null text has no bytes and checksum 0; rows without an id are spread by their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col, F.when(F.col(id_col).isNull(), text)), F.lit(slots)).cast("int").alias("virtual_slot"))


def balance(slot_bytes: dict[int, int], shards: int, before: dict[int, int] | None = None,
            slack: float = 0.01) -> dict[int, int]:
    """A slot-to-shard map in which the shards hold nearly equal bytes.

    Without an earlier map, slots go in falling size to the emptiest shard. With
    one, slots stay where they are unless their shard is gone or fuller than the
    mean by more than ``slack``; then its smallest slots move until it fits.

    >>> balance({0: 5, 1: 4, 2: 3, 3: 2}, 2)
    {0: 0, 1: 1, 2: 1, 3: 0}
    """
    limit = sum(slot_bytes.values()) / shards * (1 + slack)
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    loads, loose = dict.fromkeys(range(shards), 0), []
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        shard = (before or {}).get(slot)
        if shard in held and loads[shard] + slot_bytes[slot] <= limit:
            held[shard].append(slot)
            loads[shard] += slot_bytes[slot]
        else:
            loose.append(slot)
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for slot in loose:
        load, shard = heapq.heappop(heap)
        held[shard].append(slot)
        heapq.heappush(heap, (load + slot_bytes[slot], shard))
    return dict(sorted((slot, shard) for shard, own in held.items() for slot in own))


def publish_map(spark: SparkSession, path: str, slot_shards: dict[int, int], shards: int) -> int:
    """Append a version of the slot-to-shard map to the table at ``path``; returns its number."""
    version = latest_version(spark, path) + 1
    rows = [(version, shards, slot, shard) for slot, shard in slot_shards.items()]
    spark.createDataFrame(rows, "version int, shards int, virtual_slot int, shard int").coalesce(1) \
        .write.mode("append").parquet(path)
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest map at ``path``; 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return 0
    return spark.read.parquet(path).agg(F.max("version")).first()[0] or 0


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of one version of the map, by default the newest."""
    chosen = version or latest_version(spark, path)
    return spark.read.parquet(path).where(F.col("version") == chosen).select("virtual_slot", "shard")


def shard_documents(docs: DataFrame, map_path: str, shards: int = 40, slots: int = SLOTS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Continues from the newest map at ``map_path``, if there is one, and stores the
    edited map as the next version. Returns doc_id, size, text_crc32, virtual_slot,
    shard and slot: the document's place in its shard, without gaps from 0.

    Null texts count 16 bytes; rows without an id and repeated rows are placed
    like all others; an empty table gives no rows. The map has at most ``slots``
    entries, so it is handled and broadcast whole at every scale.
    """
    spark = docs.sparkSession
    placed = with_slots(docs, slots, id_col, text_col)
    held = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in placed.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    before = None
    if latest_version(spark, map_path):
        before = {r["virtual_slot"]: r["shard"] for r in read_map(spark, map_path).collect()}
    slot_shards = balance({s: b for s, (b, _) in held.items()}, shards, before)
    publish_map(spark, map_path, slot_shards, shards)
    first, filled = [], dict.fromkeys(range(shards), 0)
    for slot, shard in slot_shards.items():
        first.append((slot, shard, filled[shard]))
        filled[shard] += held[slot][1]
    table = spark.createDataFrame(first, "virtual_slot int, shard int, first_place bigint")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (placed.join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.row_number().over(within) - 1).drop("first_place"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` dealt to 40 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), table_path(spark, "slot_map", run_scoped=True))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
