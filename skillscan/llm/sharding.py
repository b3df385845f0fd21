"""Spread documents over shards of equal size, keeping linked ones together.

Balanced label propagation.  Documents start on shards by hash.  In each round
every group of linked documents looks for the shard where most of it already is,
and its other members ask to move there.  Shards take in no more than leaves them
plus their free room, so sizes stay within a slack; a last step moves the surplus
documents, those without links first, until sizes differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscan.llm.common import staged


def _numbered(docs: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``: the place of each document within its shard, from 0, without one task per shard.

    The rows are written in order once; each file's rows are counted per shard,
    and the counts of the files before give a file's first rank.
    """
    columns = ["shard", *order]
    rows = staged(docs.repartitionByRange(*columns).sortWithinPartitions(*columns)
                  .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "shard-order")
    sizes = rows.groupBy("part", "shard").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    return (rows.join(sizes.select("part", "shard", "first", before.alias("before")), ["part", "shard"])
            .withColumn("rank", F.col("before") + F.col("line") - F.col("first")).drop("part", "line", "first", "before"))


def propagate(docs: DataFrame, shards: int, rounds: int = 3, slack: float = 0.2) -> DataFrame:
    """Move the members of groups (column ``group``) towards each other; column ``shard`` changes."""
    room = docs.count() / shards * (1 + slack)
    for _ in range(rounds):
        here = docs.groupBy("group", "shard").agg(F.count("*").alias("n"))
        pull = (here.groupBy("group").agg(F.max(F.struct("n", "shard")).alias("top"), F.sum("n").alias("size"))
                .where("size > 1").select("group", F.col("size").alias("members"), F.col("top.shard").alias("wish")))
        wishes = docs.join(pull, "group", "left").withColumn("wish", F.coalesce("wish", "shard"))
        flows = wishes.groupBy("shard", "wish").count().toPandas()  # shards x shards rows
        stay = flows[flows["shard"] == flows["wish"]].groupby("wish")["count"].sum()
        ask = flows[flows["shard"] != flows["wish"]].groupby("wish")["count"].sum()
        if ask.empty:
            break
        # Count on nobody leaving beyond those who asked: the share of requests that a shard can grant.
        share = {int(s): float(min(1.0, max(0.0, room - stay.get(s, 0)) / n)) for s, n in ask.items()}
        granted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("wish")]
        # A group moves as a whole, but one that would fill much of a shard is split by document.
        drawn = F.when(F.col("members") > 0.05 * room, F.xxhash64("group", "doc_id")).otherwise(F.xxhash64("group"))
        luck = F.pmod(drawn, F.lit(1 << 20)) / F.lit(float(1 << 20))
        docs = staged(wishes.withColumn("shard", F.when(luck < F.coalesce(granted, F.lit(1.0)), F.col("wish"))
                                        .otherwise(F.col("shard"))).drop("wish", "members"), "shard-labels")
    return docs


def assign_shards(docs: DataFrame, shards: int = 8, rounds: int = 3) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Documents with equal texts are linked.  Shard sizes (documents) differ by one at
    most; ``slot`` numbers a shard's documents without gaps.  size is the text's
    UTF-8 bytes plus 1; a NULL text counts as an empty one and is linked with those.
    Missing and repeated doc_ids are placed like any other row, other columns are
    ignored, and an empty frame gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).cast("int").alias("shard")), "shard-documents")
    moved = propagate(narrow, shards, rounds)
    sizes = moved.groupBy("group").count().where("count > 1").select("group", F.lit(True).alias("linked"))
    placed = _numbered(moved.join(sizes, "group", "left").withColumn("alone", F.col("linked").isNull()).drop("linked"),
                       ["alone", "group", "doc_id"])

    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    total = sum(held.values())
    by_size = sorted(range(shards), key=lambda s: -held.get(s, 0))
    quota = {s: total // shards + (i < total % shards) for i, s in enumerate(by_size)}
    # Surplus documents, numbered over all shards, fill the free slots of the others in shard order.
    rows, number, free = [], 0, []
    for s in range(shards):
        rows.append((s, quota[s], number))
        number += max(0, held.get(s, 0) - quota[s])
    filled = 0
    for s in range(shards):
        if (gap := quota[s] - held.get(s, 0)) > 0:
            free.append((filled, filled + gap, s, held.get(s, 0)))
            filled += gap
    spark = docs.sparkSession
    limits = spark.createDataFrame(rows, "shard int, quota long, number long")
    numbered = placed.join(F.broadcast(limits), "shard").withColumn(
        "surplus", F.when(F.col("rank") >= F.col("quota"), F.col("number") + F.col("rank") - F.col("quota")))
    shard, slot = F.col("shard"), F.col("rank")
    for first, end, s, taken in free:
        inside = (F.col("surplus") >= first) & (F.col("surplus") < end)
        shard = F.when(inside, F.lit(s)).otherwise(shard)
        slot = F.when(inside, F.col("surplus") - first + taken).otherwise(slot)
    return numbered.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.cast("long").alias("slot"))
