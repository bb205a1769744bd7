"""Shards of near equal size, by a fixed number of virtual slots and a versioned slot map.

A record's id decides its slot for good.  Which shard holds a slot is written
in a small map; when shards fill unevenly only the map is edited, and only the
rows of the slots that it moves have to be copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.tasks import saved
from statgrid.sources.tables import read_table

#: Fixed for the life of a data set: a power of ten times what a cluster has in shards.
SLOTS = 10_000
#: Bytes that a record takes besides its text.
ROW_OVERHEAD = 16


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each record's id, size, text checksum and virtual slot.  A null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the slot map: the slots dealt round."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(F.lit(1).alias("version"), slot.alias("virtual_slot"), (slot % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, with near equal bytes in each of ``shards`` shards.

    Slots are taken from the largest to the smallest.  One stays where it is
    while its shard has room below the level that all shards can reach, and
    else goes to the shard with the fewest bytes.  The map has a fixed number
    of rows, so this runs as one expression over one row, at any data size.
    """
    sized_slots = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        F.col("version") + 1, "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    ).toDF("version", "virtual_slot", "shard", "bytes")
    row = sized_slots.agg(
        F.max("version").alias("version"),
        F.sum("bytes").alias("total"),
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"),
    )
    # A slot beyond an even share fills a shard alone; the level is what the others can share.
    level = F.expr(f"""
        array_min(transform(sequence(0, {shards - 1}), k ->
            (total - aggregate(slice(slots, 1, k), 0L, (sum, s) -> sum + s.bytes)) / ({shards} - k)))""")
    dealt = F.expr(f"""
        aggregate(slots, struct(array_repeat(0L, {shards}) AS loads, CAST(array() AS array<int>) AS shards),
            (done, s) -> transform(
                array(IF(s.shard < {shards} AND element_at(done.loads, s.shard + 1) + s.bytes <= level,
                         s.shard, CAST(array_position(done.loads, array_min(done.loads)) AS int) - 1)),
                to -> struct(transform(done.loads, (load, i) -> IF(i = to, load + s.bytes, load)) AS loads,
                             concat(done.shards, array(to)) AS shards))[0],
            done -> transform(slots, (s, i) -> struct(s.virtual_slot AS virtual_slot, done.shards[i] AS shard)))""")
    return row.withColumn("level", level).select("version", F.explode(dealt).alias("to")).select("version", "to.*")


def in_shards(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its place there (``slot``, gapless from 0).

    Places are counted within a virtual slot and moved by the slots that lie
    before it in the shard, so that no task sees a whole shard.
    """
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1)
    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    return placed.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("first") + F.col("place"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into ``shards`` shards with near equal bytes.

    The bytes of each virtual slot are summed, the round map is rebalanced by
    them, and both versions of the map are written to the shared folder.  Rows
    with a null id share a slot; repeated rows each take a place.
    """
    rows = sized(read_table(spark, data_dir, "documents"))
    slot_bytes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    first = first_map(spark, shards)
    slot_map = saved(first.unionByName(rebalanced(first, slot_bytes, shards)), "slot-map")
    return in_shards(rows, slot_map.where("version = 2").drop("version")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
