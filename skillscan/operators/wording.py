"""The words and phrases of posting descriptions.

A word is a longest run of letters and decimal digits of any script, in lower case: 'PostgreSQL' and
'postgresql' are one word, and 'dbt-core' is two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscan.operators.flags import Vocabulary, mention
from skillscan.operators.staging import latest_rows
from skillscan.schemas import STAGE_ORDER
from skillscan.sources import storage

WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """All words of a text in order; NULL for NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def phrases(text: Column, length: int = 3) -> Column:
    """The different phrases of ``length`` successive words, whatever stands between the words."""

    def joined(found: Column) -> Column:
        starts = F.when(F.size(found) >= length, F.sequence(F.lit(1), F.size(found) - (length - 1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(found, i, F.lit(length)), " ")))

    # As an element of an array the words are found once per text; named in each phrase, they would be found for each.
    return F.get(F.transform(F.array(words(text)), joined), F.lit(0))


def _holding(found: Column | str, terms: list[str]) -> Column:
    """The words of an array that contain any of the terms."""
    return F.filter(found, lambda w: reduce(or_, [w.contains(t) for t in terms], F.lit(False)))


def matched_words(log: DataFrame, vocab: Vocabulary) -> DataFrame:
    """term, word, postings and only_postings: the words that make staged postings mention a term.

    only_postings counts the postings in which no other word contains the term.  The matching words are found before
    staging, so the shuffle carries those few words instead of descriptions.
    """
    description = F.col("description")
    named = reduce(or_, [mention(description, t.term) for t in vocab.terms], F.lit(False))
    matching = _holding(F.array_distinct(words(description)), [t.term for t in vocab.terms])
    staged = latest_rows(log.select("job_id", *STAGE_ORDER, F.when(named, matching).alias("words")))
    by_term = F.array(*[F.struct(F.lit(t.term).alias("term"), _holding("words", [t.term]).alias("words"))
                        for t in vocab.terms])
    found = staged.where(F.size("words") > 0).select(F.inline(by_term)).where(F.size("words") > 0)
    return (found.select("term", F.explode("words").alias("word"), (F.size("words") == 1).alias("alone"))
            .groupBy("term", "word").agg(F.count("*").alias("postings"), F.count_if("alone").alias("only_postings")))


def frequent_items(lists: DataFrame, counters: int) -> DataFrame:
    """(item, at_least) for a frame with one array<string> column: counts that are never too high.

    Every task keeps ``counters`` counts.  When there are more, the largest one that must go is subtracted from all, and its
    size is added to what the task may have missed of any item.  A row with a NULL item holds that sum, so the true
    count of an item lies between ``at_least`` and ``at_least`` plus the NULL row's; an item without a row counts as 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, missed = pa.table({"item": pa.array([], pa.string()), "n": pa.array([], pa.int64())}), 0
        for batch in batches:
            new = pc.value_counts(pc.list_flatten(batch.column(0)))
            new = pa.table({"item": new.field("values").cast(pa.string()), "n": new.field("counts")})
            kept = pa.concat_tables([kept, new]).group_by("item").aggregate([("n", "sum")]).rename_columns(["item", "n"])
            if len(kept) > counters:
                cut = pc.sort_indices(kept["n"], sort_keys=[("", "descending")])[counters]
                cut = kept["n"][cut.as_py()].as_py()
                missed += cut
                kept = kept.set_column(1, "n", pc.subtract(kept["n"], cut)).filter(pc.greater(kept["n"], cut))
        yield from kept.to_batches()
        yield pa.RecordBatch.from_pydict({"item": pa.array([None], pa.string()), "n": pa.array([missed], pa.int64())})

    return lists.mapInArrow(count, "item string, n long").groupBy("item").agg(F.sum("n").alias("at_least"))


def frequent_candidates(lists: DataFrame, top: int, counters: int = 1 << 17) -> DataFrame:
    """(item): a small set that holds the ``top`` most frequent items, all ties at the last place included.

    An item outside has a true count below that of ``top`` others.  Where the counters are too few to prove it, their
    number grows; with a counter for every item nothing is missed.  The set is stored by itself, so that Spark knows its
    size and can send a small one to every task instead of shuffling what it is joined with.
    """
    while True:
        counts = storage.stage(frequent_items(lists, counters), "frequent-items")
        # The NULL row and the leaders, found in one pass.
        first = counts.orderBy(F.col("item").isNotNull(), F.desc("at_least")).limit(top + 1).collect()
        missed = sum(r.at_least for r in first if r.item is None)
        leaders = [r.at_least for r in first if r.item is not None][:top]
        last = leaders[-1] if len(leaders) == top else 0
        if not missed or last > missed:
            found = counts.where((F.col("at_least") >= last - missed) & F.col("item").isNotNull()).select("item")
            return storage.stage(found, "frequent-candidates")
        counters *= 4


def phrases_without_tools(log: DataFrame, vocab: Vocabulary, top: int = 100, length: int = 3) -> DataFrame:
    """rank, phrase, postings and other_postings: the phrases most postings use that name no reported tool.

    other_postings counts the postings that use the phrase and name a tool.  A first pass finds the candidates
    with a fixed number of counters per task, a second one counts only those, so the many phrases of a single
    posting never cross the network.
    """
    staged = latest_rows(log.select("job_id", *STAGE_ORDER, "description")).where("description IS NOT NULL")
    named = reduce(or_, [mention(F.col("description"), t.term) for t in vocab.reported], F.lit(False))
    used = storage.stage(staged.select(named.alias("named"), phrases(F.col("description"), length).alias("phrases")), "phrases")
    candidates = frequent_candidates(used.where("NOT named").select("phrases"), top)
    counts = (used.select("named", F.explode("phrases").alias("phrase"))
              .join(candidates.withColumnRenamed("item", "phrase"), "phrase").groupBy("phrase")
              .agg(F.count_if(~F.col("named")).alias("postings"), F.count_if("named").alias("other_postings")))
    order = [F.desc("postings"), "phrase"]
    leaders = counts.where("postings > 0").orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phrase", "postings", "other_postings")
