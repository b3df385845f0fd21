"""Quality rules: counts within a document, and lines that a whole host repeats.

All of it is DataFrame expressions.  A line that many different documents of one
host share is boilerplate; a document that is mostly boilerplate has no text of
its own and is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.llm.common import SPACE, plain_text, row_key, sent, staged

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
"""Words in the windows whose repetition marks a document as repetitive."""

MARKS = 5
"""Word triples by which a line is found again in an edited copy."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where a lambda reads it per element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def repeated_words(words_: Column) -> Column:
    """How many words lie in a window of eight words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = _let(ordered, lambda o: F.sort_array(F.transform(F.filter(o, lambda s, at: (
            (F.get(o, at - 1)["w"] == s["w"]) | (F.get(o, at + 1)["w"] == s["w"]))), lambda s: s["i"])))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(twice, start, lambda acc, i: F.struct(
            (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total"), (i + WINDOW).alias("end")),
            lambda acc: acc["total"])

    def wider(hashes: Column, by: int) -> Column:
        """Hashes of windows of twice the width, from hashes ``by`` words apart; the last ``by`` run past the end."""
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

    hashed = wider(wider(wider(F.transform(words_, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = _let(hashed, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def line_key(host: Column, line: Column) -> Column:
    """A host's line, whatever its case and outer white space."""
    return F.xxhash64(host, F.lower(F.btrim(line, F.lit(BLANKS))))


def _marks(host: Column, line: Column) -> Column:
    """The smallest hashes of a line's word triples; an edited line keeps most of them."""
    return _let(words(F.lower(line)), lambda w: F.slice(F.sort_array(F.array_distinct(F.transform(
        w, lambda x, i: F.xxhash64(host, x, F.get(w, i + 1), F.get(w, i + 2))))), 1, MARKS))


def _originals(text: DataFrame, held: DataFrame, frequent: DataFrame) -> DataFrame:
    """(copy, original): the text that each text in ``held`` is an edited copy of, or itself.

    Every mark points to one text that holds it, the same for all copies.  A text is a copy when a
    third of its marks point to one other text.  Marks in frequent lines count only where a text
    has no others: pages that share nothing but boilerplate stay apart, and an edited line still
    points to its source.
    """
    marks = (text.join(sent(held.select("copy").distinct()), "copy", "left_semi")
             .select("copy", "host", F.explode(F.split("text", "\n")).alias("line"))
             .select("copy", line_key(F.col("host"), F.col("line")).alias("line"),
                     F.explode(_marks(F.col("host"), F.col("line"))).alias("mark")))
    marks = staged(marks.join(frequent.withColumn("frequent", F.lit(1)), "line", "left")
                   .select("copy", "mark", F.coalesce("frequent", F.lit(0)).alias("frequent")), "line-marks")
    sources = marks.groupBy("mark").agg(F.min("copy").alias("original"))
    votes = (marks.join(sources, "mark").groupBy("copy", "original")
             .agg(F.sum(1 - F.col("frequent")).alias("own"), F.count("*").alias("every")))
    other = F.when(F.col("original") != F.col("copy"), F.struct("own", "every", "original"))
    copied = F.when(F.col("own") > 0, 3 * F.col("other.own") >= F.col("own")).otherwise(
        3 * F.col("other.every") >= F.col("every"))
    return (votes.groupBy("copy").agg(F.sum("own").alias("own"), F.sum("every").alias("every"),
                                      F.max(other).alias("other"))
            .select("copy", F.when(copied, F.col("other.original")).otherwise(F.col("copy")).alias("original")))


def apply_rules(docs: DataFrame, max_documents: int = 20, min_own_share: float = 0.3, min_words: int = 20,
                max_repeat_percent: int = 30) -> DataFrame:
    """Count, strip and judge every document.

    ``docs`` needs doc_id, text and source (the host).  The result has the input's
    columns with boilerplate lines cut from ``text``, and n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_boilerplate_words, base_failed and
    kept; input columns of those names are replaced.

    A line is boilerplate when more than ``max_documents`` different documents of its
    host hold it.  Copies of a document, edited or not, count as one, so a text copied
    thousands of times keeps its lines.
    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent``
    percent of them in repeated windows.  ``kept``: not failed, and at least
    ``min_own_share`` of the words are outside boilerplate.

    NULL and empty texts have no words and fail.  Documents without a source form
    one host.  Missing doc_ids and repeated rows are judged by their own text.
    """
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words",
               "base_failed", "kept"]
    text = docs.select(row_key().alias("row"), F.xxhash64("source", plain_text()).alias("copy"),
                       F.col("source").alias("host"), plain_text().alias("text"))
    lines = (text.select("row", "copy", "host", F.explode(F.split("text", "\n")).alias("line"))
             .where(F.btrim("line", F.lit(BLANKS)) != "")
             .select("row", "copy", line_key(F.col("host"), F.col("line")).alias("line"),
                     F.size(words(F.col("line"))).alias("n")))
    frequent = staged(lines.select("line", "copy").distinct().groupBy("line").count()
                      .where(F.col("count") > max_documents).select("line"), "frequent-lines")
    held = staged(lines.join(frequent, "line").groupBy("row", "copy", "line").agg(F.sum("n").alias("n")), "held-lines")
    boilerplate = (held.select("line", "copy").distinct().join(_originals(text, held, frequent), "copy")
                   .select("line", "original").distinct().groupBy("line").count()
                   .where(F.col("count") > max_documents).select("line"))
    common = (held.join(boilerplate, "line")
              .groupBy("row").agg(F.sum("n").alias("n_common"), F.collect_list("line").alias("common")))

    found = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("plain", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(F.filter(F.split("plain", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
             lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    base = (docs.select(F.struct("*").alias("doc"), row_key().alias("row"), plain_text().alias("plain"))
            .withColumn("words", words(F.col("plain"))).select("doc", "row", found.alias("found"))
            .join(common, "row", "left"))
    plain = F.coalesce(F.col("doc")["text"], F.lit(""))
    cut = F.when(F.col("common").isNull(), plain).otherwise(F.array_join(F.filter(
        F.split(plain, "\n"),
        lambda x: ~F.array_contains(F.col("common"), line_key(F.col("doc")["source"], x))), "\n"))
    carried = F.struct(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", *counted)])
    return (base.select(carried.alias("carried"), cut.alias("text"), "found",
                        F.coalesce("n_common", F.lit(0)).alias("n_boilerplate_words"))
        .select("carried.*", "text", "found.*", "n_boilerplate_words")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("n_words") - F.col("n_boilerplate_words") >= min_own_share * F.col("n_words"))))
