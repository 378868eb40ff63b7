"""Join documents whose word shingles overlap by a Jaccard threshold, exactly.

Sets are compared through index lists of shingles, and relations between sets decide how
much of a list must be looked at:

* Equal sets are one set. A shingle that only one set has cannot be shared, so it is never
  listed; a set with too many of them has no partner and drops out.
* In every set, rarer shingles come first, and the most common ones last. Two sets above
  the threshold share a shingle near the front of both. A list entry knows its position,
  which bounds how much the rest of the set can add: entries too far back for any partner
  of a given size are skipped as a block.
* Of two sets above the threshold, one at least could also share enough with a set of its
  own size after that position. Entries that can't, and fit none of those that can, are
  dropped; pages that share a template but differ too much thus leave no list at all.
* Each list has a leader, the entry furthest to the front, and the others are compared with
  it first. Members that link to the leader are in one component; what they share with
  each other needs no comparison. In a short list, entries that stay outside the leader's
  component are compared with the rest, unless what both share with the leader already
  shows that they can't share enough with each other.
* In a long list, sets are described by their differences from a central set. Those with few
  differences certainly link with the one that has fewest. Any others that link must share
  differences, so they are looked up by their differences as sets are by their shingles.

So a group of copies costs about one comparison a copy, not one a pair; texts that differ
from one template in their own ways are hardly ever compared; and no link between
components is lost.

Defined cases: a document with fewer words than a shingle has one shingle, its whole word
sequence; without words it has none and links with nothing; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .shared import written
from .textbytes import Texts, mix, shingles, slices, split_words

#: Shingles of a group that one task looks through at once.
GROUP = 1_000_000
#: The hash range has this many parts at least, so that tasks stay even.
PARTS = 128
#: Shingles in more than this share of documents count as common.
COMMON_SHARE = 1e-3
#: Lists of no more entries than this are compared in pairs.
SHORT = 16
#: Shingles looked through at once for common ones, and how often one must occur there.
LOOK, TIMES = 1_500_000, 4


class Overlap(NamedTuple):
    """Sets link when ``100 * common >= percent * all``; shingles have ``width`` words."""

    width: int = 5
    percent: int = 80

    def least_common(self, sizes: Column) -> Column:
        """The fewest shingles that two linked sets of this joint size share."""
        return F.ceil(self.percent * sizes / (100 + self.percent))

    def largest_partner(self, size: Column, rest: Column) -> Column:
        """The size of the largest set that one of this size may link with if they share at most ``rest`` shingles."""
        return F.floor(rest * (100 + self.percent) / self.percent) - size

    def margin(self, differences: Column, size: Column) -> Column:
        """Two sets link if their margins add up to no more than ``worth`` of the differences they share."""
        return (100 + self.percent) * differences - (100 - self.percent) * size

    def worth(self, shared_differences: Column) -> Column:
        return 2 * (100 + self.percent) * shared_differences

    def prefix(self, size: Column) -> Column:
        """How many of a set's first shingles must hold one of any linked set's."""
        return size - F.ceil(self.percent * size / 100) + 1


def _sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a slice by row, where each row's begin, and a digest of each row's set."""
    hashes, rows = shingles(split_words(texts), width)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    at = np.searchsorted(rows, np.arange(len(texts.offsets)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(77)))])
    return hashes, at, mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))


def _measure(width: int):
    """Rows (id, size, digest) of every document, and (null, count, shingle) of shingles common among some of them."""

    def common(seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        return values[counts >= TIMES], counts[counts >= TIMES]

    def rows(ids: pa.Array, sizes: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), pa.array(digests.view(np.int64))], ["id", "size", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for texts in slices(batch.column(1)):
                hashes, at, digests = _sets(texts, width)
                yield rows(batch.column(0).slice(texts.first, len(digests)), np.diff(at), digests)
                seen.append(hashes)
                held += len(hashes)
                if held >= LOOK:
                    values, counts = common(seen)
                    yield rows(pa.nulls(len(values), kind), -counts, values)
                    seen, held = [], 0
        if seen:
            values, counts = common(seen)
            yield rows(pa.nulls(len(values), kind), -counts, values)

    return run


def _deal(width: int, parts: int, heavy: np.ndarray):
    """A row for each set and part of the hash range with the set's shingles there, and one with its common ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for texts in slices(batch.column(0)):
                hashes, at, digests = _sets(texts, width)
                fresh = np.zeros(len(digests), bool)
                for i, digest in enumerate(digests.tolist()):
                    fresh[i] = digest not in sent
                    sent.add(digest)
                if len(sent) > 200_000:
                    sent = set()
                owner = np.repeat(np.arange(len(digests)), np.diff(at))
                keep = fresh[owner]
                hashes, owner = hashes[keep], owner[keep]
                if not len(hashes):
                    continue
                common = heavy[np.minimum(np.searchsorted(heavy, hashes), len(heavy) - 1)] == hashes if len(heavy) else np.zeros(len(hashes), bool)
                part = np.where(common, -1, ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64))
                if common.any():
                    order = np.lexsort((part, owner))
                    hashes, owner, part = hashes[order], owner[order], part[order]
                edge = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]))
                ends = np.append(edge, len(hashes)) * 8
                blobs = pa.Array.from_buffers(pa.binary(), len(edge), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(hashes))])
                mine, common = digests[owner[edge]].view(np.int64), part[edge] < 0
                group = np.where(common, np.abs(mine) % parts, part[edge])
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(mine), pa.array(common), blobs], ["part", "digest", "common", "shingles"])

    return run


_ENTRY = np.dtype([("seen", "<u4"), ("shingle", "<u8")])


def _shared_only(table: pa.Table) -> pa.Table:
    """Of one part of the hash range, the shingles that two sets or more have, with their number of sets."""
    table = table.group_by(["digest", "common"], use_threads=False).aggregate([("shingles", "min")])
    digests, common, blobs = table["digest"].to_numpy(), table["common"].to_numpy(), table["shingles_min"].to_pylist()
    counts = np.array([len(b) // 8 for b in blobs])
    hashes = np.frombuffer(b"".join(blobs), np.uint64)
    entries = np.zeros(len(hashes), _ENTRY)
    entries["shingle"] = hashes
    light = np.flatnonzero(~np.repeat(common, counts))
    _, which, seen = np.unique(hashes[light], return_inverse=True, return_counts=True)
    entries["seen"] = 0xFFFFFFFF
    entries["seen"][light] = seen[which]
    keep = entries["seen"] > 1
    left = np.add.reduceat(keep, np.concatenate([[0], np.cumsum(counts)[:-1]]), dtype=np.int64)
    out = np.split(entries[keep], np.cumsum(left)[:-1])
    some = left > 0
    made = pa.array([x.tobytes() for x, s in zip(out, some) if s], pa.binary())
    return pa.table({"digest": digests[some], "found": left[some], "entries": made})


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A set's shared shingles, rarest first."""
    for batch in batches:
        made = []
        for parts in batch.column(2).to_pylist():
            entries = np.frombuffer(b"".join(parts), _ENTRY)
            made.append(entries["shingle"][np.lexsort((entries["shingle"], entries["seen"]))].view(np.int64))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in made])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *made])))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["digest", "size", "shingles"])


def _compare(pairs: DataFrame, sets: DataFrame, overlap: Overlap) -> DataFrame:
    """Compare pairs (a, b) of sets: adds ``common``, the shingles both have, and ``linked``."""
    left = sets.select(F.col("digest").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("shingles_b"))
    counted = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    enough = 100 * F.col("common") >= overlap.percent * (F.col("size_a") + F.col("size_b") - F.col("common"))
    return counted.select("a", "b", "common", enough.alias("linked"))


def linked_sets(docs: DataFrame, measured: DataFrame, text_col: str, overlap: Overlap) -> DataFrame:
    """Links (a, b) between different sets, by digest: enough of them to join every component."""
    found = measured.filter("size < 0").groupBy("digest").agg(F.sum(-F.col("size")).alias("n"))
    totals = measured.filter("size > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("all")).first()
    # No more than the mean set size divided by COMMON_SHARE.
    heavy = found.filter(F.col("n") >= max(TIMES, COMMON_SHARE * totals["docs"])).select("digest").toPandas()["digest"]
    heavy = np.sort(heavy.to_numpy(np.int64).view(np.uint64))
    parts = max(PARTS, int((totals["all"] or 0) // GROUP) + 1)
    dealt = docs.select(text_col).mapInArrow(_deal(overlap.width, parts, heavy), "part long, digest long, common boolean, shingles binary")
    shared = dealt.groupBy("part").applyInArrow(_shared_only, "digest long, found long, entries binary")
    sizes = measured.filter("size > 0").groupBy("digest").agg(F.first("size").alias("size"))
    sets = (
        shared.groupBy("digest")
        .agg(F.sum("found").alias("found"), F.collect_list("entries").alias("entries"))
        .join(sizes, "digest")
        .filter(100 * F.col("found") >= overlap.percent * F.col("size"))
        .select("digest", "size", "entries")
        .mapInArrow(_in_order, "digest long, size long, shingles array<bigint>")
    )
    sets = written(sets, "sets")

    # Positions count the shingles that no other set has as the first ones.
    alone = F.col("size") - F.size("shingles")
    lists = (
        sets.select("digest", "size", alone.alias("alone"), F.posexplode(F.slice("shingles", F.lit(1), F.greatest(F.lit(0), overlap.prefix(F.col("size")) - alone).cast("int"))))
        .select(F.col("col").alias("shingle"), "digest", "size", (F.col("size") - F.col("alone")).alias("shared"), (F.col("size") - F.col("alone") - F.col("pos")).alias("rest"))
    )
    # Of two partners, one at least fits a set of its own size: else each would have to be smaller than the other.
    lists = lists.withColumn("partner", overlap.largest_partner(F.col("size"), F.col("rest"))).withColumn("able", F.col("partner") >= F.col("size"))
    leaders = lists.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("able"), F.col("size"))).alias("smallest_able"),
        F.max(F.when(F.col("able"), F.col("partner"))).alias("largest_partner"),
        F.max(F.struct((F.col("rest") / F.col("size")).alias("front"), "digest", "size", "rest")).alias("leader"),
    )
    leaders = leaders.filter("n > 1 and smallest_able is not null").drop("n")
    fits = F.col("able") | ((F.col("partner") >= F.col("smallest_able")) & (F.col("size") <= F.col("largest_partner")))
    lists = written(lists.join(leaders, "shingle").filter(fits).drop("partner", "smallest_able", "largest_partner"), "lists")

    def possible(size: Column, rest: Column, other_size: Column, other_rest: Column) -> Column:
        return F.least(rest, other_rest) >= overlap.least_common(size + other_size)

    first = lists.filter(F.col("digest") != F.col("leader.digest")).filter(possible(F.col("size"), F.col("rest"), F.col("leader.size"), F.col("leader.rest")))
    pairs = first.select(F.least("digest", "leader.digest").alias("a"), F.greatest("digest", "leader.digest").alias("b")).distinct()
    compared = written(_compare(pairs, sets, overlap), "compared")
    links = compared.filter("linked").select("a", "b")

    # What is not in its leader's component yet may still link with another member.
    joined = components(links)
    own, lead = joined.toDF("digest_", "component"), joined.toDF("leader_", "lead")
    placed = (
        lists.join(own, F.col("digest") == F.col("digest_"), "left")
        .join(lead, F.col("leader.digest") == F.col("leader_"), "left")
        .join(compared, (F.least("digest", "leader.digest") == F.col("a")) & (F.greatest("digest", "leader.digest") == F.col("b")), "left")
        .select("shingle", "digest", "size", "rest", "shared", "able", F.col("common").alias("led"), F.coalesce("component", "digest").alias("component"), F.coalesce("lead", "leader.digest").alias("lead"), F.col("leader.digest").alias("leader"))
    )
    # An entry that can't share enough even with the smallest set allowed is skipped.
    smallest = F.ceil(overlap.percent * F.col("size") / 100)
    placed = written(placed.filter(F.col("rest") >= overlap.least_common(F.col("size") + smallest)), "placed")
    # Pairs with the leader are settled.
    others = placed.filter("digest <> leader")
    unsettled = others.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.max(F.struct("shared", "digest")).getField("digest").alias("center"),
    )
    others = others.join(unsettled.filter("low <> high").drop("low", "high"), "shingle")
    short = others.filter(F.col("n") <= SHORT).select("shingle", "digest", "size", "rest", "shared", "able", "led", "component")
    other = short.select("shingle", *(F.col(c).alias(f"{c}_") for c in short.columns[1:]))
    # Both share at most this much within the leader and outside of it; null if one wasn't compared with it.
    derived = F.least("led", "led_") + F.least(F.col("shared") - F.col("led"), F.col("shared_") - F.col("led_"))
    derived = F.when(F.col("led").isNotNull() & F.col("led_").isNotNull(), derived)
    again = (
        short.join(other, "shingle")
        .filter("digest < digest_ and component <> component_ and (able or able_)")
        .filter(possible(F.col("size"), F.col("rest"), F.col("size_"), F.col("rest_")))
        .filter(F.coalesce(derived >= overlap.least_common(F.col("size") + F.col("size_")), F.lit(True)))
        .select(F.col("digest").alias("a"), F.col("digest_").alias("b"))
    )
    certain, open_pairs = _by_differences(others.filter(F.col("n") > SHORT).select("center", "digest", "component").distinct(), sets, overlap)
    again = _compare(again.unionByName(open_pairs).distinct(), sets, overlap)
    return links.unionByName(certain).unionByName(again.filter("linked").select("a", "b"))


def _by_differences(members: DataFrame, sets: DataFrame, overlap: Overlap) -> tuple[DataFrame, DataFrame]:
    """For sets grouped around a center: certain links, and the pairs (a, b) that may link besides.

    Let sets x and y differ from the center in dx and dy shingles, and share k of these
    differences. Then they differ from each other in dx + dy - 2k shingles, which decides
    whether they link. With k = 0 each of them links with the set of the lowest margin, too.
    """
    centers = sets.select(F.col("digest").alias("center"), F.col("shingles").alias("central"))
    differences = F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles"))
    described = (
        members.join(sets, "digest")
        .join(centers, "center")
        .select("center", "digest", "component", "size", differences.alias("differences"), (F.col("size") - F.size("shingles")).alias("alone"))
        .withColumn("apart", F.col("alone") + F.size("differences"))
        .withColumn("margin", overlap.margin(F.col("apart"), F.col("size")))
    )
    described = written(described, "differences")
    nearest = described.groupBy("center").agg(F.min(F.struct("margin", "digest")).alias("nearest"))
    certain = (
        described.join(nearest, "center")
        .filter((F.col("digest") != F.col("nearest.digest")) & (F.col("margin") + F.col("nearest.margin") <= 0))
        .select(F.least("digest", "nearest.digest").alias("a"), F.greatest("digest", "nearest.digest").alias("b"))
    )
    # Of the differences that two sets or more have, the rarest come first.
    each = described.select("center", "digest", F.explode("differences").alias("difference"))
    seen = each.groupBy("center", "difference").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1")
    ordered = each.join(seen, ["center", "difference"]).groupBy("center", "digest").agg(F.sort_array(F.collect_list(F.struct("seen", "difference"))).alias("ordered"))
    # No partner lacks, or has besides, more than this share of a set.
    rest = F.size("ordered") - F.col("pos")
    listed = (
        described.drop("differences")
        .join(ordered, ["center", "digest"])
        .select("*", F.posexplode("ordered").alias("pos", "entry"))
        .filter(overlap.percent * (F.col("apart") - rest) <= (100 - overlap.percent) * F.col("size"))
        .select("center", F.col("entry.difference").alias("difference"), "digest", "component", "margin", rest.alias("rest"))
    )
    listed = written(listed, "listed")
    other = listed.select("center", "difference", *(F.col(c).alias(f"{c}_") for c in listed.columns[2:]))
    both = F.col("margin") + F.col("margin_")
    pairs = (
        listed.join(other, ["center", "difference"])
        .filter("digest < digest_ and component <> component_")
        .filter((both > 0) & (both <= overlap.worth(F.least("rest", "rest_"))))
        .select(F.col("digest").alias("a"), F.col("digest_").alias("b"))
        .distinct()
    )
    return certain, pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overlap: Overlap = Overlap()) -> DataFrame:
    """Per document: id, n_shingles, and component_id, the smallest id it is linked with, directly or not."""
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = written(own.mapInArrow(_measure(overlap.width), "id long, size long, digest long"), "set-sizes")
    joined = components(linked_sets(own, measured, "text", overlap)).toDF("node", "component")
    each = measured.filter("size >= 0")
    classes = each.filter("size > 0").groupBy("digest").agg(F.min("id").alias("lowest"))
    classes = classes.join(joined, F.col("digest") == F.col("node"), "left").withColumn("component", F.coalesce("component", "digest"))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id")).withColumnRenamed("component", "of")
    classes = classes.join(lowest, F.col("component") == F.col("of")).select(F.col("digest").alias("set"), "component_id")
    return each.join(classes, (F.col("digest") == F.col("set")) & (F.col("size") > 0), "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
