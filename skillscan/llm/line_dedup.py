"""Drop lines that many documents share, with counts that can be taken back.

Two tables describe the corpus.  The *reference counts* hold, for every line key,
in how many documents it occurs: they are exact, and both new and deleted
documents change them by addition.  The *filters* hold one cuckoo filter per shard
of the key space with the keys that reached the limit.  Most lines of most
documents are rare, so the filters spare them the join with the counts; what a
filter lets through is confirmed against the exact counts.

A line's key is the line without white space at its ends and with A-Z in lower
case, hashed to 64 bits.  Lines whose key is empty are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscan.llm.common import plain_text, row_key, staged
from skillscan.llm.cuckoo import CuckooFilter, build

SHARDS = 64
MAX_SHIPPED_BYTES = 64 << 20
"""Filters up to this size in all are sent to every executor; beyond it, all lines are joined."""

BLANKS = b" \t\n\x0b\x0c\r"


def shard_of(key: str = "line"):
    return F.pmod(F.col(key), F.lit(SHARDS)).cast("int")


def line_keys(text: str) -> dict[int, list[int]]:
    """Each distinct non-empty line key of a text with the positions of its lines."""
    found: dict[int, list[int]] = {}
    for at, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
        if key := line.strip(BLANKS).lower():
            found.setdefault(xxhash.xxh64_intdigest(key) - (1 << 63), []).append(at)
    return found


def document_lines(docs: DataFrame, filters: dict[int, bytes] | None = None) -> DataFrame:
    """(row, line, places): one row per document and distinct line key.

    With ``filters`` (by shard), only lines that they may hold are returned.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(filters) if filters is not None else None

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {s: CuckooFilter(content=b) for s, b in shipped.value.items()} if shipped else None
        for batch in batches:
            rows, lines, places = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                for key, at in line_keys(text).items():
                    rows.append(row)
                    lines.append(key)
                    places.append(at)
            out = pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(lines, pa.int64()), pa.array(places, pa.list_(pa.int32()))],
                names=["row", "line", "places"])
            if known is not None:
                keys, maybe = np.array(lines, "i8"), np.zeros(len(lines), bool)
                shards = keys % SHARDS
                for s, held in known.items():
                    of = np.flatnonzero(shards == s)
                    maybe[of] = held.contains(keys[of])
                out = out.filter(pa.array(maybe))
            yield out

    return docs.select(row_key().alias("row"), plain_text().alias("text")).mapInArrow(
        split, "row long, line long, places array<int>")


def count_lines(docs: DataFrame) -> DataFrame:
    """Reference counts (line, n_docs) of a set of documents; every row counts as a document."""
    return document_lines(docs).groupBy("line").agg(F.count("*").alias("n_docs"))


def change_counts(counts: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Reference counts after adding and deleting documents; lines of no document leave the table."""
    parts = counts.select("line", "n_docs")
    if added is not None:
        parts = parts.union(count_lines(added))
    if deleted is not None:
        parts = parts.union(count_lines(deleted).selectExpr("line", "-n_docs"))
    return parts.groupBy("line").agg(F.sum("n_docs").alias("n_docs")).where("n_docs != 0")


def build_filters(counts: DataFrame, min_docs: int) -> DataFrame:
    """(shard, slots): the lines found in ``min_docs`` documents or more."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "slots": [build(part["line"].to_numpy()).tobytes()]})

    return (counts.where(F.col("n_docs") >= min_docs).select(shard_of().alias("shard"), "line")
            .groupBy("shard").applyInPandas(pack, "shard int, slots binary"))


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int) -> DataFrame:
    """Filters brought from the counts ``before`` to the counts ``after``.

    Only lines that crossed the limit touch their shard.  A shard without room
    for its new lines is doubled: its lines are read from ``after`` by `build_filters`.
    """
    was = before.where(F.col("n_docs") >= min_docs).select("line", F.lit(True).alias("was"))
    now = after.where(F.col("n_docs") >= min_docs).select("line", F.lit(True).alias("now"))
    crossed = (was.join(now, "line", "full").where("was IS NULL OR now IS NULL")
               .select(shard_of().alias("shard"), "line", F.col("now").isNotNull().alias("add")))

    def update(held: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
        shard = (held if len(held) else moved)["shard"].iloc[:1]
        table = CuckooFilter(content=held["slots"].iloc[0]) if len(held) else CuckooFilter.sized_for(len(moved))
        table.delete(moved["line"][~moved["add"].astype(bool)].to_numpy("i8"))
        fits = table.insert(moved["line"][moved["add"].astype(bool)].to_numpy("i8"))
        return pd.DataFrame({"shard": shard.to_numpy(), "slots": [table.tobytes() if fits else None]})

    changed = staged(filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
                     .applyInPandas(update, "shard int, slots binary"), "line-filters")
    full = changed.where("slots IS NULL").select("shard")
    rebuilt = build_filters(after.join(full, shard_of() == F.col("shard"), "left_semi"), min_docs)
    return changed.where("slots IS NOT NULL").union(rebuilt)


def without_lines(texts: pd.Series, dropped: pd.Series, spare_whole: bool = False) -> pd.DataFrame:
    """What is left of each text, and its numbers of lines and of dropped lines."""
    rows = []
    for text, places in zip(texts, dropped):
        lines = text.split("\n")
        gone = set() if places is None else set(places)
        if spare_whole and gone and not any(x.strip(BLANKS.decode()) for i, x in enumerate(lines) if i not in gone):
            gone = set()
        rows.append(("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text,
                     len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_frequent_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int = 10,
                        spare_whole: bool = False) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, from all of them.

    With ``spare_whole``, a text that would lose all its lines keeps them.

    Returns the input's columns with ``text`` cut, plus n_lines (before) and
    n_dropped; input columns of those two names are replaced.  A NULL or empty
    text is one empty line and comes back empty.  Rows without a doc_id and
    repeated rows are treated like any other; an empty frame stays empty.
    """
    size = filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    shipped = {r.shard: bytes(r.slots) for r in filters.toLocalIterator()} if size <= MAX_SHIPPED_BYTES else None
    frequent = counts.where(F.col("n_docs") >= min_docs).select("line")
    gone = (document_lines(docs, shipped).join(frequent, "line")
            .groupBy("row").agg(F.flatten(F.collect_set("places")).alias("gone")))

    def cut_texts(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        return without_lines(texts, dropped, spare_whole)

    without = F.pandas_udf(cut_texts, "text string, n_lines long, n_dropped long")
    carried = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    cut = (docs.select(F.struct("*").alias("doc"), row_key().alias("row"), plain_text().alias("full"))
           .join(gone, "row", "left").withColumn("cut", without("full", "gone")))
    return cut.select(*[F.col("doc")[c].alias(c) for c in carried], "cut.*")
