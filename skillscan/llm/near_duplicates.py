"""Find near-duplicate documents with circulant MinHash and confirm every link on full sets.

A document is its set of shingles.  Two fixed permutations make all signature
coordinates: the first scatters the shingles, the second ranks them, and
coordinate k is the smallest rank after shifting the scattered positions by k on
a circle of 2**32 places.  Documents that agree on a whole band of coordinates
are candidates.

No group of copies is ever expanded into pairs.  Equal sets are one node from the
start, and the buckets of one group of near copies are settled together by each node's changes to what
most of the group hold (`change_links`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscan.llm.change_links import group_by_center, link_groups
from skillscan.llm.common import row_key, sent, staged
from skillscan.llm.rolling import LOWER, SYMBOLS, Windows, mix, text_slices, words_of

BANDS, ROWS = 32, 5
"""A pair at similarity 0.8 misses all bands with a chance of 3 in a million."""

FRAGMENTS = 4
"""Sets are compared in so many parts."""


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    for _, content, offsets in text_slices(texts):
        content = LOWER[content]
        starts, ends, first = words_of(content, offsets)
        words = Windows(Windows(SYMBOLS[content]).hash(starts, ends - starts))
        n = len(starts)
        whole = words.hash(np.arange(max(0, n - size + 1)), size)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(whole[a:b - size + 1])
            else:
                yield words.hash(np.array([a]), b - a) if b > a else np.zeros(0, "u8")


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The key of each band of the signature of one set."""
    scattered = (mix(shingles) >> np.uint64(32)).astype("u4")
    shifts = np.arange(BANDS * ROWS, dtype="u4")
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, "u4")
    for at in range(0, len(scattered), 256):
        x = scattered[at:at + 256, None] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(lowest, x.min(axis=0), out=lowest)
    bands = lowest.reshape(BANDS, ROWS).astype("u8")
    key = np.arange(BANDS, dtype="u8")
    for r in range(ROWS):
        key = mix(key * np.uint64(31) + bands[:, r] + np.uint64(1))
    return key.view("i8")


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, n_shingles, node, bands); node identifies the set and is NULL for an empty one."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, bands = [], [], []
            for shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else np.zeros(0, "i8"))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["row", "doc_id", "n_shingles", "node", "bands"])

    return docs.select(row_key().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "row long, doc_id long, n_shingles long, node long, bands array<long>")


def _sets(docs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """(node, fragment, elements) for (node, row): the sets, cut at the same hashes."""
    cuts = np.arange(1, FRAGMENTS, dtype="u8") * np.uint64((1 << 64) // FRAGMENTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                parts = [part.view("i8") for s in shingle_sets(some["text"], size)
                         for part in np.split(s, np.searchsorted(s, cuts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some["node"].to_numpy(), FRAGMENTS)),
                     pa.array(np.tile(np.arange(FRAGMENTS, dtype="i4"), some.num_rows)),
                     pa.array(parts, pa.list_(pa.int64()))], names=["node", "fragment", "elements"])

    texts = docs.select(row_key().alias("row"), "text").join(sent(rows), "row").dropDuplicates(["node"])
    return texts.select("node", "text").mapInArrow(read, "node long, fragment int, elements array<long>")


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of the edges (a, b) is connected with.

    Every node hangs its neighbours onto the smallest node it knows, in turns over
    its larger and its smaller neighbours, until only stars are left.
    """
    edges = staged(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        larger = both.where("b > a").join(lowest, "a").selectExpr("b AS a", "m AS b").distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = staged(larger.join(root, "a").selectExpr("b AS a", "m AS b").where("a != b")
                       .union(root.selectExpr("a", "m AS b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a AS node", "b AS root")
        state = now


def link_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The input's columns with n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle_words``-word shingles (A-Z in lower
    case) share ``percent`` percent of their union.  component_id is the smallest
    doc_id that a document is connected with, itself included; ``kept`` marks that one.

    Texts without words (NULL, empty, blank) are linked with nothing.  Rows without
    a doc_id can be linked; a component of such rows alone has no id, and they are all
    kept.  Of repeated rows with the smallest doc_id all are kept.  Input columns
    named like the three new ones are replaced.  An empty frame stays empty.
    """
    signed = staged(signatures(docs, shingle_words), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
    groups = group_by_center(nodes.select(F.explode("bands").alias("key"), "node"))
    grouped = staged(nodes.select("row", "node").join(groups.select("node").distinct(), "node"), "grouped")
    sets = staged(_sets(docs, grouped, shingle_words), "shingle-sets")
    roots = components(link_groups(groups, sets, percent))

    placed = signed.select("row", "doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    found = (placed.join(smallest, "root", "left").select("row", "n_shingles", F.when(
        F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))
        .dropDuplicates(["row"]))
    new = ["n_shingles", "component_id", "kept"]
    return (docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("doc"), row_key().alias("row"))
            .join(sent(staged(found, "found")), "row", "left").select("doc.*", "n_shingles", "component_id")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
