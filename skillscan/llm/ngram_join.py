"""Join documents with similar sets of word n-grams, cutting the order of all n-grams into fragments.

All n-grams have one global order, and two sets that share 80 % of their union share an n-gram among
the first fifth of each.  Documents are listed under those.  The rarer the first n-grams are, the fewer documents
meet, so the order begins with a fragment of all n-grams that is counted: in it, n-grams of one document alone come first.
The other n-grams follow by hash, the most common ones last.

How much two sets overlap is counted separately in every fragment and summed per pair (`change_links`), so even a
very long document is compared in parts.

Documents with equal sets are one node throughout, and a group of near copies is never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscan.llm.change_links import group_by_center, link_groups
from skillscan.llm.common import sent, staged
from skillscan.llm.near_duplicates import components, shingle_sets

FRAGMENTS = 5
"""Four ranges of ordinary n-grams, of which the first is counted, and the common ones."""

COMMON = 1 << 16
"""How many n-grams may count as common.  They are known to every task, so their number is fixed."""

COUNTED = 1 << 20
"""N-grams counted together when looking for common ones."""

LEAST = 8
"""An n-gram is a candidate where that many of the documents counted together hold it."""


def row_digest() -> Column:
    """128 bits that only rows with equal doc_id and text share."""
    return F.unhex(F.md5(F.encode(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"), "UTF-8")))


def common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most common n-grams, at most COMMON.

    They only decide about the order, so a missing one costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, held = [], 0

        def frequent() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(some), return_counts=True)
            many = counts >= LEAST
            return pa.RecordBatch.from_arrays([pa.array(keys[many].view("i8")), pa.array(counts[many])], names=["key", "n"])

        for batch in batches:
            for ngrams in shingle_sets(batch["text"], size):
                some.append(ngrams)
                held += len(ngrams)
                if held > COUNTED:
                    yield frequent()
                    some, held = [], 0
        if some:
            yield frequent()

    counts = staged(docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                    "common-ngrams")
    scales = counts.groupBy(F.floor(F.log2("n")).alias("scale")).count().orderBy(F.desc("scale")).collect()
    total, least = 0, None
    for row in scales:
        total += row["count"]
        if total > COMMON:
            break
        least = 2 ** row["scale"]
    if least is None:
        return np.zeros(0, "u8")
    rows = counts.where(F.col("n") >= least).select("key").toArrow()
    return np.sort(rows["key"].to_numpy().astype("i8").view("u8"))


def ordered(ngrams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The n-grams as numbers that sort in the global order."""
    if not len(common):
        return np.sort((ngrams >> np.uint64(2)).view("i8"))
    at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
    return np.sort(((ngrams >> np.uint64(2)) | ((common[at] == ngrams).astype("u8") << np.uint64(62))).view("i8"))


CUTS = np.array([(1 << 62) // (FRAGMENTS - 1) * i for i in range(1, FRAGMENTS)])


def _signed(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(row, doc_id, n, digest, counted, listed, spare): a fingerprint of each set and its first n-grams.

    digest is NULL for an empty set.  ``counted`` are the n-grams in the first fragment.  If they are fewer than the n-grams to be
    listed under, ``listed`` has the next ones; if they are more, ``spare`` says by how many.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, counted, listed, spare = [], [], [], [], []
            for ngrams in shingle_sets(batch["text"], size):
                keys, reach = ordered(ngrams, common), len(ngrams) * (100 - percent) // 100 + 1
                cut = int(np.searchsorted(keys, CUTS[0]))
                counts.append(len(ngrams))
                digests.append(xxhash.xxh3_128_digest(ngrams.tobytes()) if len(ngrams) else None)
                counted.append(keys[:cut])
                listed.append(keys[cut:max(cut, reach)])
                spare.append(cut - reach)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(counted, longs), pa.array(listed, longs), pa.array(spare, pa.int64())],
                names=["row", "doc_id", "n", "digest", "counted", "listed", "spare"])

    return docs.select(row_digest().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "row binary, doc_id long, n long, digest binary, counted array<long>, listed array<long>, spare long")


def _lists(firsts: DataFrame) -> DataFrame:
    """(key, node): each node of (node, counted, listed, spare) under the first n-grams that another node has too."""
    size = F.count("*").over(Window.partitionBy("key"))
    shared = firsts.select("node", "spare", F.explode("counted").alias("key")).withColumn("size", size).where("size > 1")
    # All shared n-grams come after those of one document alone, so the last ``spare`` ones are out of reach.
    late = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("size"), F.desc("key")))
    return (shared.withColumn("late", late).where("late > spare").select("key", "node")
            .union(firsts.select(F.explode("listed").alias("key"), "node")))


def _fragments(docs: DataFrame, nodes: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """(node, fragment, elements) for (row, node): the sets, cut at the same places of the order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                sets = [ordered(ngrams, common) for ngrams in shingle_sets(some["text"], size)]
                parts = [part for s in sets for part in np.split(s, np.searchsorted(s, CUTS))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some["node"].to_numpy(), FRAGMENTS)),
                     pa.array(np.tile(np.arange(FRAGMENTS, dtype="i4"), some.num_rows)),
                     pa.array(parts, pa.list_(pa.int64()))], names=["node", "fragment", "elements"])

    texts = docs.select(row_digest().alias("row"), "text").join(sent(nodes), "row").dropDuplicates(["node"])
    return texts.select("node", "text").mapInArrow(cut, "node long, fragment int, elements array<long>")


def join_similar(docs: DataFrame, ngram_words: int = 5, percent: int = 80) -> DataFrame:
    """The input's columns with n_shingles and component_id.

    Documents are linked when their sets of ``ngram_words``-word n-grams (A-Z in lower case) share
    ``percent`` percent of their union.  A text with fewer words is one n-gram.  component_id is the smallest doc_id that a document is
    connected with by links, itself included.

    Texts without words (NULL, empty, blank) are linked with nothing.  Rows without a doc_id can be linked; a
    component of such rows alone has no id.  Repeated rows have equal results.  An empty frame stays empty.
    Input columns named like the new ones are replaced.
    """
    common = common_ngrams(docs, ngram_words)
    signed = staged(_signed(docs, ngram_words, percent, common), "signed")
    nodes = staged(signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("doc_id")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    firsts = signed.select("row", "counted", "listed", "spare").join(sent(nodes.select("row", "node")), "row")
    groups = group_by_center(_lists(firsts).distinct())
    grouped = staged(nodes.select("row", "node").join(groups.select("node").distinct(), "node"), "grouped")
    sets = staged(_fragments(docs, grouped, ngram_words, common), "fragments")
    roots = components(link_groups(groups, sets, percent))

    placed = nodes.select("digest", "doc_id", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "root").select("digest", "component_id")
    found = signed.select("row", "doc_id", "n", "digest").join(named, "digest", "left").select(
        "row", F.col("n").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    new = ["n_shingles", "component_id"]
    return (docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("doc"), row_digest().alias("row"))
            .join(sent(staged(found.dropDuplicates(["row"]), "found")), "row", "left").select("doc.*", *new))
