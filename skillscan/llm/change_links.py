"""Link similar sets within groups of near copies, without comparing every pair of a group.

A group is described by one reference set c: what most of its members hold.  A member x is then
its changes, the elements it adds to c and those it lacks.  With a and r the numbers of added and missing elements
of a member, p the similarity in percent and w = 100 r + p a, two members x and y
that share s changes are similar exactly when

    (100 + p) s >= w(x) + w(y) - (100 - p) |c|

So the member with the smallest w, the nearest one, is similar to all members whose w leaves the right side at 0 or
below.  They are linked with it and with that settled.  Each other member, a loose one, can only be similar to
a member with which it shares a change.  Changes have one order, added before missing.  By the number of changes
two members must share, the first shared one lies among the first few of each, so only those are looked up.
A member that has little in common with c must share most of what it adds, so a fifth of that is enough.

A change makes pairs of the members that look for others under it and those that can be found there.  Where few are
on one side, these pairs are few.  The members under changes with many on both sides are crowded.  They are compared with one another in
blocks of bounded size, which copies each of them once for every block but its own.  Where that is more than the number of such changes
that a member has, each such change makes a group of its own instead.  As the change is not in the reference set, that group has at most half the
members of the one before, and its own reference set holds the change.

Sets are stored in fragments, ranges of one global order of all elements.  Changes and shared
changes are found fragment by fragment and their numbers summed per pair, so no step needs a whole set at once.  Only members with few
enough changes for a block have them all in one place.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscan.llm.common import staged

PAIRED = 16
"""A change makes no pairs when more members than this look it up in each of its two roles."""

BLOCK_CHANGES, BLOCK_MEMBERS = 1 << 16, 1 << 10
"""About how many changes and members a block has.  Two blocks are compared at a time."""


def group_by_center(lists: DataFrame) -> DataFrame:
    """(id, center, node) for lists (key, node) of nodes that may be similar.

    A list's top is its most central node, the one whose lists are longest in all, and a node's home is
    the greatest of its lists' tops.  A list whose nodes have one home joins the group of that home, any other list
    that of its own top.  So the many lists of one large group of near copies become one group, and few nodes are in several.
    """
    sizes = lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(lists.join(sizes, "key"), "lists")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    tops = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top"))
    placed = staged(shared.join(tops, "key").select("key", "node", "top"), "list-tops")
    homes = staged(placed.join(placed.groupBy("node").agg(F.max("top").alias("home")), "node"), "homes")
    joined = homes.groupBy("key").agg(F.when(F.min("home") == F.max("home"), F.max("home")).otherwise(
        F.max("top"))["node"].alias("id"))
    return staged(homes.join(joined, "key").selectExpr("id", "id AS center", "node").distinct(), "groups")


def _changes(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, node, fragment, held, added, missing): each member against the reference set of its group."""
    base = sets.selectExpr("node AS center", "fragment", "elements AS base")
    against = staged(groups.join(sets, "node").join(base, ["center", "fragment"]).selectExpr(
        "id", "node", "fragment", "size(base) AS held", "array_except(elements, base) AS added",
        "array_except(base, elements) AS missing"), "center-changes")
    sizes = staged(groups.groupBy("id").agg(F.count("*").alias("size")).where("size > 2"), "group-sizes")
    each = F.explode(F.concat(F.transform("added", lambda e: F.struct(e.alias("element"), F.lit(True).alias("new"))),
                              F.transform("missing", lambda e: F.struct(e.alias("element"), F.lit(False).alias("new")))))
    counts = against.join(sizes.select("id"), "id", "left_semi").select("id", "fragment", each.alias("change")).groupBy(
        "id", "fragment", "change").count()
    usual = counts.join(sizes, "id").where("2 * count > size").groupBy("id", "fragment").agg(
        F.collect_list(F.when(F.col("change.new"), F.col("change.element"))).alias("gained"),
        F.collect_list(F.when(~F.col("change.new"), F.col("change.element"))).alias("lost"))
    none = F.lit([]).cast("array<long>")
    moved = against.join(usual, ["id", "fragment"], "left").withColumns(
        {"gained": F.coalesce("gained", none), "lost": F.coalesce("lost", none)})
    return staged(moved.selectExpr(
        "id", "node", "fragment", "held + size(gained) - size(lost) AS held",
        "array_sort(concat(array_except(added, gained), array_except(lost, missing))) AS added",
        "array_sort(concat(array_except(missing, lost), array_except(gained, added))) AS missing"), "changes")


def _measured(changes: DataFrame, percent: int) -> DataFrame:
    """(id, node, w, a, n, nearest, room, loose, near, far) of every member.

    a counts what it adds to the reference set and n all its changes, room is (100 - p) |c|.  near and far say how many of its first changes can be the first
    one shared with a loose member, and, if it is loose itself, with any member.
    """
    sums = changes.groupBy("id", "node").agg(
        F.sum(F.size("added")).alias("a"), F.sum(F.size("missing")).alias("r"), F.sum("held").alias("held"))
    # Two similar members share at least ``must`` of what the first one adds: the rest of it is not in the other.
    sums = sums.selectExpr("id", "node", "a", f"100 * r + {percent} * a AS w", "a + r AS n", f"{100 - percent} * held AS room",
                           f"ceil(({percent} * a - {100 - percent} * (held - r)) / 100) AS must")
    nearest = sums.groupBy("id").agg(F.min(F.struct("w", "node")).alias("nearest"))
    each = 100 + percent
    return (sums.join(nearest, "id").withColumn("loose", F.expr("w + nearest.w > room"))
            .withColumn("most", F.expr("if(must > 0, a + 1 - must, n)"))
            .withColumn("far", F.expr(f"if(loose, least(most, n + 1 - ceil((w + nearest.w - room) / {each})), 0)"))
            .withColumn("near", F.expr(f"least(most, n - floor((w - nearest.w) / {each}), if(loose, far, n))"))
            .drop("most", "must"))


def _placed(kind: str, reach: Column) -> Column:
    """Kind, element and place of the changes of one kind in a fragment, up to the place ``reach``."""
    before = F.col(f"{kind}_before")
    first = F.slice(kind, F.lit(1), F.greatest(F.lit(0), reach - before).cast("int"))
    return F.transform(first, lambda e, i: F.struct(F.lit(kind).alias("kind"), e.alias("element"), (before + i + 1).alias("place")))


def _looked_up(changes: DataFrame, members: DataFrame) -> DataFrame:
    """The changes by which loose members can be found: one row per member and change among its first few.

    near and far say whether the change is early enough to meet a loose member, and for a loose one to meet any member.
    left: how many of the member's changes come later.  size: of the members listed under the change, how many are in the
    smaller of the two roles, those that can meet a loose member and those that look for any member.
    """
    open_ = members.where("loose").select("id").distinct()
    earlier = Window.partitionBy("id", "node").orderBy("fragment").rowsBetween(Window.unboundedPreceding, -1)
    rows = (changes.join(members.join(open_, "id", "left_semi"), ["id", "node"])
            .withColumn("added_before", F.coalesce(F.sum(F.size("added")).over(earlier), F.lit(0)))
            .withColumn("missing_before", F.col("a") + F.coalesce(F.sum(F.size("missing")).over(earlier), F.lit(0))))
    parts = [_placed(kind, F.greatest("near", "far")) for kind in ("added", "missing")]
    found = rows.select("id", "node", "w", "room", "loose", "n", "near", "far", F.explode(F.concat(*parts)).alias("at"))
    found = found.select("id", "node", "w", "room", "loose", (F.col("at.place") <= F.col("near")).alias("near"),
                         (F.col("at.place") <= F.col("far")).alias("far"), (F.col("n") - F.col("at.place")).alias("left"),
                         F.struct("at.kind", "at.element").alias("change"))
    sizes = found.groupBy("id", "change").agg(F.count("*").alias("all"), F.least(F.count_if("near"), F.count_if("far")).alias(
        "size")).where("all > 1 AND size > 0").drop("all")
    return found.join(sizes, ["id", "change"])


def _pairs(found: DataFrame, percent: int) -> DataFrame:
    """(id, a, b) of members that share a looked-up change and may share enough of them."""
    few = found.where(f"size <= {PAIRED}")
    loose = few.where("far").select("id", "change", "room", *[F.col(c).alias(f"{c}_a") for c in ("node", "w", "near", "left")])
    any_ = few.where("near").select("id", "change", *[F.col(c).alias(f"{c}_b") for c in ("node", "w", "loose", "left")])
    enough = f"w_a + w_b - room <= {100 + percent} * (1 + least(left_a, left_b))"
    return (loose.join(any_, ["id", "change"])
            .where(f"node_a != node_b AND (NOT loose_b OR (near_a AND node_a < node_b)) AND {enough}")
            .selectExpr("id", "node_a AS a", "node_b AS b").distinct())


def _confirmed(pairs: DataFrame, changes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: shared changes are counted in each fragment and summed."""
    of_a = changes.selectExpr("id", "node AS a", "fragment", "added AS added_a", "missing AS missing_a")
    of_b = changes.selectExpr("id", "node AS b", "fragment", "added AS added_b", "missing AS missing_b")
    partial = pairs.join(of_a, ["id", "a"]).join(of_b, ["id", "b", "fragment"]).selectExpr(
        "id", "a", "b", "size(array_intersect(added_a, added_b)) + size(array_intersect(missing_a, missing_b)) AS s")
    w_a = members.selectExpr("id", "node AS a", "w AS w_a", "room")
    w_b = members.selectExpr("id", "node AS b", "w AS w_b")
    return (partial.groupBy("id", "a", "b").agg(F.sum("s").alias("s")).join(w_a, ["id", "a"]).join(w_b, ["id", "b"])
            .where(f"{100 + percent} * s >= w_a + w_b - room").select("a", "b"))


def _crowded(found: DataFrame, members: DataFrame) -> DataFrame:
    """(id, node, w, room, blocks) of the members under changes with many members in both roles.

    blocks is the number of blocks that the group's crowded members are dealt to, NULL where groups of their own copy them less often.
    """
    many = found.where(f"size > {PAIRED}").groupBy("id", "node").agg(F.count("*").alias("lists")).join(
        members.select("id", "node", "w", "room", "n"), ["id", "node"])
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_CHANGES, F.count("*") / BLOCK_MEMBERS))
    dealt = many.groupBy("id").agg(blocks.alias("blocks"), F.avg("lists").alias("lists"), F.max("n").alias("longest")).where(
        f"blocks - 1 <= lists AND longest <= {BLOCK_CHANGES}")
    return many.drop("lists", "n").join(dealt.select("id", "blocks"), "id", "left")


def link_block(block: pa.Table, percent: int) -> pa.Table:
    """Edges (a, b) between similar members that connect all members of the block which similar ones connect.

    ``block`` has a row (node, w, room, added, missing) for every member and fragment.
    """
    nodes, member = np.unique(block["node"].to_numpy(), return_inverse=True)
    w = np.zeros(len(nodes), "i8")
    w[member] = block["w"].to_numpy()
    lists = [block[kind].combine_chunks() for kind in ("added", "missing")]
    holder = np.concatenate([np.repeat(member, changes.value_lengths().to_numpy()) for changes in lists])
    _, change, held = np.unique(np.concatenate([changes.flatten().to_numpy() for changes in lists]),
                                return_inverse=True, return_counts=True)
    several = held > 1
    holder, change = holder[several[change]], (np.cumsum(several) - 1)[change[several[change]]]
    order = np.argsort(change, kind="stable")
    holder, change = holder[order], change[order]
    shared = np.zeros((len(nodes), len(nodes)), "f4")
    for at in range(0, int(several.sum()), 4096):
        i, j = np.searchsorted(change, [at, at + 4096])
        has = np.zeros((len(nodes), 4096), "f4")
        has[holder[i:j], change[i:j] - at] = 1
        shared += has @ has.T
    similar = (100 + percent) * shared.astype("i8") >= w[:, None] + w - block["room"][0].as_py()

    a, b, left = [], [], np.ones(len(nodes), bool)
    for first in range(len(nodes)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            node = reached.pop()
            new = np.flatnonzero(similar[node] & left)
            left[new] = False
            reached.extend(new.tolist())
            a.append(np.full(len(new), nodes[node]))
            b.append(nodes[new])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _compared(crowded: DataFrame, changes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) among the crowded members that are dealt to blocks; every two blocks of a group meet once."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    dealt = crowded.where("blocks IS NOT NULL").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "id", "node", "w", "room", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return (dealt.join(changes.select("id", "node", "added", "missing"), ["id", "node"])
            .groupBy("id", "i", "j").applyInArrow(lambda block: link_block(block, percent), "a long, b long"))


def _subgroups(found: DataFrame) -> DataFrame:
    """(id, center, node): a group for every change with many members in both roles; equal groups become one."""
    many = found.where(f"size > {PAIRED}").select(F.xxhash64("id", "change").alias("key"), "node", "w", "loose")
    lists = many.groupBy("key").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"),
                                    F.min(F.struct("w", "node")).alias("nearest"), F.max("loose").alias("open"))
    once = lists.where("open AND size > 1").groupBy("size", "sum").agg(F.min(F.struct("key", "nearest")).alias("one"))
    return many.join(once.selectExpr("one.key AS key", "one.nearest.node AS center"), "key").selectExpr(
        "key AS id", "center", "node")


def link_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all members of a group that similar members connect.

    ``groups`` is (id, center, node).  ``sets`` (node, fragment, elements) has a row for every node, center and
    fragment, empty ones included.  Two sets are similar when their
    intersection is at least ``percent`` percent of their union.  Every edge joins two similar sets.
    """
    edges = []
    while True:
        changes = _changes(groups, sets)
        members = staged(_measured(changes, percent), "members")
        found = staged(_looked_up(changes, members), "shared-changes")
        edges += [members.where("NOT loose AND node != nearest.node").selectExpr("nearest.node AS a", "node AS b"),
                  staged(_confirmed(_pairs(found, percent), changes, members, percent), "confirmed")]
        crowded = staged(_crowded(found, members), "crowded")
        edges.append(staged(_compared(crowded, changes, percent), "compared"))
        open_ = crowded.where("blocks IS NULL").select("id").distinct()
        groups = staged(_subgroups(found.join(open_, "id", "left_semi")), "groups")
        if groups.isEmpty():
            return reduce(DataFrame.union, edges)
