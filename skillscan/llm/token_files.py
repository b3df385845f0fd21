"""Token-id files: encode documents and store the ids as Parquet list columns.

The files hold one row per document in ascending doc_id order.  ``ids`` is a
dictionary-encoded list column; the narrow columns beside it are delta-encoded,
so counts and offsets are read without touching the ids.  Row groups and pages
are kept small and page indexes let a filter on doc_id skip most pages.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How the byte-level vocabulary cuts text before merging."""

TOKEN_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"

WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
"""Delta pages for the sorted columns, dictionary pages for the ids, 16 MB row groups."""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Ids of whole texts, word by word, with the words met so far kept in a bounded table.

    A text is cut at single spaces between two visible characters.  The split
    pattern always cuts there too and never looks across, so the ids of the
    pieces joined are the ids of the text.
    """

    KEPT_WORDS = 600_000

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.words: dict[str, bytes] = {}
        self.cut = re.compile(r"(?<=\S) (?=\S)")
        self.uneven = re.compile(r"\s \s?| \s")

    def pieces(self, text: str) -> list[str]:
        found = text.split(" ") if not self.uneven.search(text) and text[:1] != " " and text[-1:] != " " \
            else self.cut.split(text)
        return [found[0], *[" " + w for w in found[1:]]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        if len(self.words) > self.KEPT_WORDS:
            self.words.clear()
        words = self.words
        encode = self.encoding.encode_ordinary
        new = set().union(*cut).difference(words)
        for piece in new:
            words[piece] = array("I", encode(piece)).tobytes()
        if any(token in text for text in texts for token in self.special):
            for piece in new:
                if any(token in piece for token in self.special):
                    words[piece] = array("I", self.encoding.encode(piece, allowed_special="all")).tobytes()
        get = words.__getitem__
        return [b"".join(map(get, pieces)) for pieces in cut]


def _list_column(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *[len(r) // 4 for r in rows]])
    values = np.frombuffer(b"".join(rows), "<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` to each and write the ids under ``path``.

    ``docs`` needs doc_id and text; other columns are ignored.  A NULL or empty
    text is written as the end id alone.  Rows without a doc_id come first;
    rows with equal doc_id stay side by side.  An empty frame gives an empty table.

    ``part`` numbers the files in doc_id order and ``part_start`` counts the ids
    before a document in its file, so `read_offsets` finds a document's place in
    the whole stream from narrow columns alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, start = ByteEncoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                rows = [ids + end for ids in encoder.encode([t or "" for t in some["text"].to_pylist()])]
                counts = np.array([len(r) // 4 for r in rows], "i8")
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].cast(pa.int64()), pa.array(np.full(len(rows), part, "i4")), pa.array(starts),
                     pa.array(counts), _list_column(rows)],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, TOKEN_SCHEMA).write.options(**WRITE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``before``: how many ids all earlier files hold. Reads only the narrow columns."""
    sizes = read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    return sizes.selectExpr("part", "sum(size) OVER (ORDER BY part) - size AS before")
