"""What each search contributes to the log, to widen or trim the list of searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.sources import storage

SEARCH = ["search_keyword", "search_location"]
PICKS = "pick int, search_keyword string, search_location string, added long, found long"
CANDIDATES = 14
"""Searches compared in one pass over the postings; a pass gives at most 2 ** CANDIDATES counts."""


def search_yield(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per search: requests made, different postings found, and only_here, those that no other search found.

    A posting is found by one search alone when the least and the greatest search that hold it are the same, so a
    posting in every file costs one row per task instead of a set of all its searches.
    """
    found = log.where("job_id IS NOT NULL")
    search = F.struct(*SEARCH)
    alone = (found.groupBy("job_id").agg(F.min(search).alias("least"), F.max(search).alias("greatest"))
             .where("least = greatest").select("least.*"))
    none = F.lit(0).cast("long")
    parts = [
        attempts.select(*SEARCH, "attempt_id").distinct().select(*SEARCH, F.lit(1).alias("requests"), none.alias("postings"), none.alias("only_here")),
        found.select(*SEARCH, "job_id").distinct().select(*SEARCH, none, F.lit(1), none),
        alone.select(*SEARCH, none, none, F.lit(1)),
        log.select(*SEARCH, none, none, none),
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return rows.groupBy(*SEARCH).agg(*[F.sum(c).alias(c) for c in ("requests", "postings", "only_here")])


def shared_postings(log: DataFrame) -> DataFrame:
    """(searches, postings): how many different postings exactly this set of searches finds.

    Most postings come from one search or from few, so this is far smaller than the log.
    """
    sets = log.where("job_id IS NOT NULL").groupBy("job_id").agg(F.array_sort(F.collect_set(F.struct(*SEARCH))).alias("searches"))
    return sets.groupBy("searches").agg(F.count("*").alias("postings"))


def _searches(rows: list[tuple[str, str]]) -> Column:
    texts = [F.struct(*[F.lit(text).alias(name) for name, text in zip(SEARCH, row)]) for row in rows]
    return F.array(*texts)


def budget_plan(log: DataFrame, budget: int) -> DataFrame:
    """The searches to keep when only ``budget`` can run: each pick adds the most postings that no earlier one finds.

    Equal gains go to the lesser keyword, then the lesser place.  Picking ends early when no search adds a posting.

    One pass ranks the searches by what they would add now and takes the best as candidates; a second counts the open
    postings by which candidates find them.  These counts are enough to go on picking here, for as long as the best
    candidate beats what the best search left out would have added: no search gains from a pick of another.
    """
    spark = log.sparkSession
    shared = storage.stage(shared_postings(log), "shared-postings")
    picks: list[tuple[str, str]] = []
    added: list[int] = []
    while len(picks) < budget:
        left = shared.where(~F.arrays_overlap("searches", _searches(picks))) if picks else shared
        gains = (left.select(F.explode("searches").alias("search"), "postings").select("search.*", "postings").groupBy(*SEARCH)
                 .agg(F.sum("postings").alias("gain")))
        ranked = [((-r.gain), r.search_keyword, r.search_location)
                  for r in gains.orderBy(F.desc("gain"), *SEARCH).limit(CANDIDATES + 1).collect()]
        if not ranked:
            break
        names, outside = [r[1:] for r in ranked[:CANDIDATES]], ranked[CANDIDATES:]
        bits = [F.when(F.array_contains("searches", _searches([name])[0]), 1 << i).otherwise(0) for i, name in enumerate(names)]
        counts = left.groupBy(sum(bits[1:], bits[0]).alias("held")).agg(F.sum("postings").alias("postings")).where("held > 0")
        open_counts = {r.held: r.postings for r in counts.collect()}
        while open_counts and len(picks) < budget:
            best = min((-sum(n for held, n in open_counts.items() if held >> i & 1), *name) for i, name in enumerate(names))
            if outside and best > outside[0]:
                break
            at = names.index(best[1:])
            picks.append(best[1:])
            added.append(-best[0])
            open_counts = {held: n for held, n in open_counts.items() if not held >> at & 1}
    rows = [(i + 1, *name, added[i], sum(added[:i + 1])) for i, name in enumerate(picks)]
    return spark.createDataFrame(rows, PICKS)
