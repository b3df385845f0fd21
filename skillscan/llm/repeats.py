"""Cut passages that occur more than once anywhere in a corpus.

A window is a run of ``length`` units (bytes or words) of one text.  Every unit that
lies in a window with a second occurrence is removed.  Looking at every window would
shuffle many times the corpus, so three steps narrow the search, none of which loses
a repetition:

1. *Anchors.*  Few positions per text are chosen so that two equal windows always
   share one at the same distance from their starts.  An anchor's ``core``, the part
   that all its windows have in common, must occur twice.
2. *Blocks.*  Where all of an anchor's windows together form one string that occurs
   twice, all of them are settled at once.  That holds inside long repetitions.
3. *Edges.*  The windows of the remaining anchors, at the ends of repetitions, are
   compared one by one.

Windows of bytes have their anchors at the smallest 16-byte hash in reach of each
window.  Cores, blocks and windows are compared by their hashes; no order of suffixes is
built.  Windows of words have no blocks and take anchors at fixed places, the word
positions that lie in a difference cover modulo 21: for any two positions some step
below 21 leads from both to covered ones.

A key found twice in one batch is known to repeat, so only one of its rows goes
to the task that compares that key.  A passage that a third of all texts share
therefore reaches that task once per batch, not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscan.llm.common import plain_text, row_key, staged
from skillscan.llm.rolling import SYMBOLS, Windows, mix, text_slices, words_of

COVER = np.array([3, 6, 7, 12, 14])
PERIOD = 21
"""Every difference modulo 21 is the difference of two members of COVER."""

GRAM = 16
KEYED = "key long, seen boolean, row long, low int"
BLOCKED = KEYED + ", high int, block long, block_seen boolean, asked boolean"


@dataclass(frozen=True)
class Repeats:
    """What to compare: windows of ``length`` bytes, or of ``length`` words."""

    length: int
    words: bool = False

    def units(self, content: np.ndarray, offsets: np.ndarray) -> tuple[Windows, np.ndarray]:
        """Window hashes over the units of some texts, and where each text's units begin."""
        if not self.words:
            return Windows(SYMBOLS[content]), offsets
        starts, ends, first = words_of(content, offsets)
        return Windows(Windows(SYMBOLS[content]).hash(starts, ends - starts)), first

    def _starts(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All window starts, and the text of each."""
        room = np.maximum(np.diff(first) - self.length + 1, 0)
        text = np.repeat(np.arange(len(room)), room)
        return np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room) + first[text], text

    def smallest(self, units: Windows, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """core, block, text, low and high of each anchor: its windows start at low..high."""
        reach = self.length // 2 + 1
        starts, text = self._starts(first)
        if not len(starts):
            return (*np.zeros((2, 0), "u8"), *np.zeros((3, 0), "i8"))
        grams = units.hash(np.arange(len(units.sums) - GRAM), GRAM)
        low_bits = np.uint64((1 << int(len(grams)).bit_length()) - 1)
        lowest = (grams & ~low_bits) | np.arange(len(grams), dtype="u8")
        width = 1
        while width < reach:
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        anchor = (lowest[starts] & low_bits).astype("i8")
        new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
        low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        anchor = anchor[new]
        block = mix(units.hash(low, high - low + self.length) + (anchor - low).astype("u8"))
        return units.hash(anchor, self.length - reach + 1), block, text[new], low, high

    def covered(self, units: Windows, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """core, text and place of each anchor: its windows start up to PERIOD - 1 units earlier."""
        core = self.length - PERIOD + 1
        room = np.maximum(np.diff(first) - core + 1, 0) * (np.diff(first) >= self.length)
        text = np.repeat(np.arange(len(room)), room)
        place = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room)
        taken = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
        text, place = text[taken], place[taken]
        return units.hash(first[text] + place, core), text, first[text] + place


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which keys occur twice in the batch, which rows are a key's first, and a number for each key."""
    _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    lead = np.zeros(len(keys), bool)
    lead[first] = True
    return counts[which] > 1, lead, which


def _apart(rows: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A key of its own for each row that another one speaks for."""
    return mix(rows.view("u8") + mix(low.astype("u8") + np.uint64(1)))


def _keyed(keys: np.ndarray, rows: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    seen, lead, _ = _again(keys)
    keys = np.where(seen & ~lead, _apart(rows, low), keys)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view("i8"), seen, rows, low.astype("i4"))],
                                      names=["key", "seen", "row", "low"])


def _blocked(keys: np.ndarray, blocks: np.ndarray, rows: np.ndarray, low: np.ndarray,
             high: np.ndarray) -> pa.RecordBatch:
    seen, lead, which = _again(keys)
    block_seen, block_lead, _ = _again(blocks)
    spoken_for = seen & ~lead & ~(block_seen & block_lead)
    asked = lead & (np.bincount(which, spoken_for & ~block_seen) > 0)[which] if len(keys) else lead
    keys = np.where(spoken_for, _apart(rows, low), keys)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (keys.view("i8"), seen, rows, low.astype("i4"), high.astype("i4"), blocks.view("i8"),
                               block_seen, asked)],
        names=["key", "seen", "row", "low", "high", "block", "block_seen", "asked"])


def _twice() -> Column:
    same_key = Window.partitionBy("key")
    return F.max("seen").over(same_key) | (F.count("*").over(same_key) > 1)


def _ranked(rows: DataFrame) -> DataFrame:
    """(row, low, high, settled, compare) of the rows whose key occurs twice.

    settled: the whole block occurs twice.  compare: its windows must be compared one by one,
    because they are not settled, or to stand for their block before others that are not.
    """
    same_block = Window.partitionBy("key", "block")
    return (rows.withColumn("twice", _twice())
            .withColumn("settled", F.max("block_seen").over(same_block) | (F.count("*").over(same_block) > 1))
            .withColumn("first", F.row_number().over(same_block.orderBy("row", "low")) == 1)
            .withColumn("open", F.max(F.col("asked") | ~F.col("settled")).over(Window.partitionBy("key")))
            .where("twice").selectExpr("row", "low", "high", "settled", "NOT settled OR (open AND first) AS compare"))


def _texts(docs: DataFrame) -> DataFrame:
    """The frame that both joins on ``row`` read, so that Spark shuffles the texts once for the two."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    return docs.select(row_key().alias("row"), plain_text().alias("plain"), rest)


def find_repeats(docs: DataFrame, what: Repeats) -> DataFrame:
    """(row, lows, highs): the runs of starts of repeated windows in each text that has any."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch["row"].to_numpy(), []
            for at, content, offsets in text_slices(batch["text"]):
                units, first = what.units(content, offsets)
                if what.words:
                    core, text, place = what.covered(units, first)
                    found.append((core, rows[at + text], place - first[text]))
                else:
                    core, block, text, low, high = what.smallest(units, first)
                    found.append((core, block, rows[at + text], low - first[text], high - first[text]))
            if found:
                yield (_keyed if what.words else _blocked)(*map(np.concatenate, zip(*found)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch["row"].to_numpy(), []
            lows, highs = batch["lows"], batch["highs"]
            for at, content, offsets in text_slices(batch["plain"]):
                units, first = what.units(content, offsets)
                for i in range(len(first) - 1):
                    last = first[i + 1] - first[i] - what.length
                    change = np.zeros(last + 2, "i4")
                    np.add.at(change, np.maximum(lows[at + i].values.to_numpy(), 0), 1)
                    np.add.at(change, np.minimum(highs[at + i].values.to_numpy(), last) + 1, -1)
                    start = np.flatnonzero(np.cumsum(change))
                    found.append((units.hash(start + first[i], what.length), np.full(len(start), rows[at + i]), start))
            if found:
                yield _keyed(*map(np.concatenate, zip(*found)))

    anchored = docs.select(row_key().alias("row"), "text").mapInArrow(anchors, KEYED if what.words else BLOCKED)
    if what.words:
        settled = None
        compared = staged(anchored.withColumn("twice", _twice()).where("twice").select(
            "row", (F.col("low") - (PERIOD - 1)).alias("low"), F.col("low").alias("high")), "repeats")
    else:
        ranked = staged(_ranked(anchored), "repeats")
        settled = ranked.where("settled").select("row", "low", "high")
        compared = ranked.where("compare")
    compared = compared.groupBy("row").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    found = (_texts(docs).join(compared, "row").mapInArrow(windows, KEYED)
             .withColumn("twice", _twice()).where("twice").select("row", "low", F.col("low").alias("high")))
    if settled is not None:
        found = found.union(settled)
    return found.groupBy("row").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))


def _removed(n: int, lows: np.ndarray | None, highs: np.ndarray | None, length: int) -> np.ndarray:
    """Which of n units lie in a window that starts in one of the runs."""
    change = np.zeros(n + 1, "i4")
    if lows is not None:
        np.add.at(change, lows, 1)
        np.add.at(change, highs + length, -1)
    return np.cumsum(change)[:n] > 0


def cut_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """The input's columns with ``content`` (binary: what is left), n_bytes, n_removed and n_spans.

    Removes every byte in a ``length``-byte string that starts a second time anywhere, in the
    same text or another.  Texts are UTF-8; a cut may fall inside a character, which is why
    the rest is binary.  Shorter, empty and NULL texts lose nothing.  Repeated rows repeat
    each other, so both are cut.  Input columns named like the new ones are replaced.
    """

    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, lows, highs):
            content = text.encode()
            gone = _removed(len(content), low, high, length)
            rows.append((np.frombuffer(content, "u1")[~gone].tobytes(), len(content), int(gone.sum()),
                         int((np.diff(gone.astype("i1"), prepend=0) == 1).sum())))
        return pd.DataFrame(rows, columns=["content", "n_bytes", "n_removed", "n_spans"])

    return _cut(docs, Repeats(length), cut, "content binary, n_bytes long, n_removed long, n_spans long", [])


def cut_repeated_words(docs: DataFrame, length: int = 35) -> DataFrame:
    """The input's columns with ``text`` cut to the words left, joined by spaces, and n_words and n_removed.

    Removes every word in a window of ``length`` words that starts a second time
    anywhere, in the same text or another.  Shorter texts lose nothing; NULL, empty and
    blank ones come back empty.  Repeated rows repeat each other, so both are cut.
    Input columns named like the new ones are replaced.  ``length`` is at least 22.
    """

    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, lows, highs):
            words = text.encode().split()
            gone = _removed(len(words), low, high, length)
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return _cut(docs, Repeats(length, words=True), cut, "text string, n_words long, n_removed long", ["text"])


def _cut(docs: DataFrame, what: Repeats, function: Callable, schema: str, replaced: list[str]) -> DataFrame:
    new = [*replaced, *(part.split()[0] for part in schema.split(", "))]
    carried = [c for c in docs.columns if c not in new]
    joined = (_texts(docs).join(find_repeats(docs, what), "row", "left")
              .withColumn("cut", F.pandas_udf(function, schema)("plain", "lows", "highs")))
    return joined.select(*[F.col("plain" if c == "text" else f"rest.`{c}`").alias(c) for c in carried], "cut.*")
