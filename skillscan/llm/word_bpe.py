"""BPE with word ends over documents: a lexicon for frequent words, exact merging for the rest.

`build_lexicon` counts the words of the whole corpus, merges the most frequent
ones once and compiles them into a `Lexicon` file in the cluster's shared folder.
`encode_documents` ships that file to every executor, where all Python workers
map the same copy, and merges words outside it when it meets them.  The lexicon
only saves time: ids never depend on what it holds.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.llm.lexicon import Lexicon, compile_lexicon
from skillscan.llm.merging import Merger, merge_table
from skillscan.llm.token_files import _list_column, byte_alphabet
from skillscan.sources import storage

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PIECE_OR_SPACE = regex.compile(PIECE.pattern + "| ")
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
ODD_CONTROL = re.compile("[\x1c-\x1f]")
"""Control characters that str.split() takes for white space and the vocabulary doesn't."""

BEYOND_LATIN = re.compile("[^\x00-\u024f]")
WORD_END = "</w>"


class WordCodec:
    """Ids of texts and strings of ids, for one tokenizer file."""

    KEPT_WORDS = 500_000

    def __init__(self, tokenizer_json: str, lexicon: Lexicon | None = None):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.strings = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = token
        alphabet = byte_alphabet()
        self.inner = {b: vocab[c] for c, b in alphabet.items()}
        self.last = {b: vocab[c + WORD_END] for c, b in alphabet.items()}
        self.bytes_of = alphabet
        merges = merge_table(spec)
        self.merges = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(merges)}
        self.merger = Merger(merges)
        self.first_ids = np.array([[table[b] for b in range(256)] for table in (self.inner, self.last)])
        self.tokenizer_json, self.tokenizer = tokenizer_json, None
        self.lexicon = lexicon
        self.words: dict[str, bytes] = {}

    def _pieces(self, word: str) -> Iterator[bytes]:
        """The parts of a word that are merged by themselves, lower-cased."""
        if not BEYOND_LATIN.search(word):
            yield from (p.encode() for p in PIECE.findall(word.lower()))
            return
        if self.tokenizer is None:  # its own Unicode tables, for scripts where libraries may differ
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        plain = self.tokenizer.normalizer.normalize_str(word)
        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            yield bytes(self.bytes_of[c] for c in piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair is in the table."""
        ids = [*(self.inner[b] for b in piece[:-1]), self.last[piece[-1]]]
        merges = self.merges
        if len(ids) < 40:
            while len(ids) > 1:
                found = [(merges[p][0], i) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
                if not found:
                    break
                i = min(found)[1]
                ids[i:i + 2] = [merges[ids[i], ids[i + 1]][1]]
            return ids
        # Long pieces: the same order from a heap, over a linked list.
        after, ahead = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(*merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heap = [(rank, i, new, a, b) for rank, new, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                ahead[after[j]] = i
            for left, right in ((ahead[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (p := (ids[left], ids[right])) in merges:
                    heapq.heappush(heap, (merges[p][0], left, merges[p][1], *p))
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a string without white space."""
        parts = self.special_cut.split(word) if self.special_cut and "<" in word else [word]
        return [i for part in parts if part
                for i in ([self.special[part]] if part in self.special
                          else [i for piece in self._pieces(part) for i in self._merge(piece)])]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many different strings without white space, each as little-endian 32-bit integers.

        Short Latin words are merged together, all others one by one.
        """
        short = [w for w in words if w and len(w) < 40 and "<" not in w and not BEYOND_LATIN.search(w)]
        found = {w: np.array(self.encode_word(w), "<i4").tobytes() for w in set(words).difference(short)}
        pieces = [p.encode() for p in PIECE_OR_SPACE.findall(" ".join(short).lower())]
        lengths = np.fromiter(map(len, pieces), "i8", len(pieces))
        content = np.frombuffer(b"".join(pieces), "u1")
        ids = self.first_ids[0][content]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self.first_ids[1][content[ends]]
        ids, counts = self.merger.merge(ids, lengths)
        # The spaces between words are pieces of their own, of one id, and say where each word ends.
        gaps = np.flatnonzero(np.fromiter((p == b" " for p in pieces), bool, len(pieces)))
        at = (np.cumsum(counts) - counts)[gaps]
        flat = ids.astype("<i4").tobytes()
        starts, stops = [0, *(4 * at + 4).tolist()], [*(4 * at).tolist(), len(flat)]
        return found | {w: flat[i:j] for w, i, j in zip(short, starts, stops)}

    def _learn(self, unseen: list[str]) -> None:
        numbers = self.lexicon.find([w.encode() for w in unseen]) if self.lexicon else np.full(len(unseen), -1)
        self.words |= self.encode_words([unseen[i] for i in np.flatnonzero(numbers < 0)])
        for i in np.flatnonzero(numbers >= 0):
            self.words[unseen[i]] = self.lexicon.ids_of(numbers[i])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = [WHITE.split(t) if ODD_CONTROL.search(t) else t.split() for t in texts]
        if len(self.words) > self.KEPT_WORDS:
            self.words.clear()
        self._learn([*set().union(*cut).difference(self.words)])
        get = self.words.__getitem__
        return [b"".join(map(get, words)) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with single spaces between them; this vocabulary names no other decoding."""
        return " ".join(self.strings[ids].tolist())


def build_lexicon(docs: DataFrame, tokenizer_json: str, size: int = 65_536, longest: int = 64) -> str:
    """Compile the ``size`` most frequent words of all texts and return the file's path.

    Words over ``longest`` characters are left to merging.  An empty frame, or
    one without text, gives an empty lexicon, which finds nothing.
    """
    spark = docs.sparkSession
    word = F.explode(F.split("text", r"\s+")).alias("word")
    frequent = (docs.select(word).where(F.length("word").between(1, longest)).groupBy("word").count()
                .where("count > 1").orderBy(F.desc("count"), "word").limit(size).select("word").toPandas())
    codec = WordCodec(tokenizer_json)
    words = codec.encode_words([w for w in frequent["word"] if not WHITE.search(w)])
    flat = compile_lexicon({w.encode(): np.frombuffer(ids, "<i4").tolist() for w, ids in words.items()})
    path = f"{storage.checkpoint_root(spark)}/lexicon-{uuid.uuid4().hex}"
    storage.write_bytes(spark, path, flat.tobytes())
    return path


def encode_documents(docs: DataFrame, tokenizer_json: str, lexicon: str) -> DataFrame:
    """Add ``ids`` (array<int>) to (doc_id, text); other columns are dropped.

    A NULL or empty text, or one of white space only, has no ids.  Every row is
    encoded by itself, so repeated rows and missing doc_ids need no care.
    """
    docs.sparkSession.sparkContext.addFile(lexicon)
    name = lexicon.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(tokenizer_json, Lexicon.open(SparkFiles.get(name)))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = codec.encode([t or "" for t in some["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([some["doc_id"].cast(pa.int64()), _list_column(ids)],
                                                 names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); NULL or empty ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(tokenizer_json)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], "i4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
