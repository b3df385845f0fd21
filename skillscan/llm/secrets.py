"""Find credentials in texts and tell live ones from widely copied examples.

Three plain patterns give the certain findings.  Beyond them, any long mixed
string is a candidate; what decides is who has it.  A value that several owners
hold is an example from some manual; one that a single owner holds, in however
many documents, looks live and is reported as kind ``live``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscan.llm.common import row_key, staged

KINDS = ["assign", "access", "hex", "live"]
"""In the order in which findings at one start are listed."""

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

SPANS = "array<struct<start: int, kind: int, end: int>>"
SCHEMA = f"row long, base {SPANS}, others array<struct<start: int, end: int, value: long>>"


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the plain patterns that is long enough."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    # A run of 32 hexadecimal digits that begins at one is a whole match of HEX.
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def apart(matches: Iterator[re.Match], findings: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The matches that overlap no finding; both come in order of their starts, so one pass over both is enough."""
    at, reach = 0, 0
    for match in matches:
        while at < len(findings) and findings[at][0] < match.end():
            reach = max(reach, findings[at][2])
            at += 1
        if reach <= match.start():
            yield match


def looks_random(value: str, least_bits: float = 3.5) -> bool:
    """Letters and digits mixed, with the entropy per character of a generated key."""
    if value.isalpha() or not any(c.isalpha() for c in value) or not any(c.isdigit() for c in value):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= least_bits


def scan_texts(docs: DataFrame) -> DataFrame:
    """(row, base, others): certain findings and further candidates of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("row", pa.int64()),
            ("base", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
            ("others", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])))])
        for batch in batches:
            rows = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                base = base_findings(text or "")
                others = [{"start": m.start(), "end": m.end(), "value": xxhash.xxh64_intdigest(m[0]) - (1 << 63)}
                          for m in apart(CANDIDATE.finditer(text or ""), base) if looks_random(m[0])]
                rows.append({"row": row, "base": [{"start": s, "kind": k, "end": e} for s, k, e in base],
                             "others": others})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(row_key().alias("row"), "text").mapInArrow(scan, SCHEMA)


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 1) -> DataFrame:
    """The input's columns with ``findings``: array<struct<start, kind, end>>, sorted.

    kind numbers `KINDS`; start and end count characters, end exclusive.  The
    plain patterns' findings always stay.  A candidate outside them is added when
    documents of at most ``max_owners`` owners, as the ``owner`` column names them, hold
    its value; how often one owner copies it does not matter.

    A NULL or empty text has no findings.  Documents without an owner count as one
    owner's.  An input column named findings is replaced.
    """
    scanned = staged(scan_texts(docs), "secret-candidates")
    owners = docs.select(row_key().alias("row"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    held = (scanned.where(F.size("others") > 0).select("row", F.explode("others").alias("o"))
            .select("row", "o.*"))
    # Distinct holders first, so that a value copied everywhere reaches its count as one row per owner and task.
    live = (held.select("row", "value").distinct().join(owners, "row").select("value", "owner").distinct()
            .groupBy("value").agg(F.count("*").alias("owners")).where(F.col("owners") <= max_owners))
    added = (held.join(live, "value").groupBy("row").agg(F.collect_set(
        F.struct("start", F.lit(KINDS.index("live")).alias("kind"), "end")).alias("live")))
    findings = scanned.dropDuplicates(["row"]).join(added, "row", "left").select("row", F.array_sort(F.concat(
        "base", F.coalesce("live", F.array().cast(SPANS)))).alias("findings"))
    return (docs.select(F.struct(*[c for c in docs.columns if c != "findings"]).alias("doc"), row_key().alias("row"))
            .join(findings, "row", "left").select("doc.*", "findings"))
