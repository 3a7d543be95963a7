"""Near copies of documents: bottom-k sketches made with one hash function.

A document is the set of its word shingles. Every shingle is hashed once, and the 128
smallest hashes, in order, are the set's sketch. Sets that are alike share most of those
values, so somewhere they share several in a row. Such runs are the entries of the inverted
lists: single shingles of common words are in every other text, runs of them are not.

* Every set of a list is compared with one pivot of that list, never with all others. An
  estimate from the sketch of the union drops unlike pairs, and full sets confirm the rest.
* Lists whose sets are then all connected are done, however long. In the others, one member
  of each component is compared with one of the largest component.
* What is left are sets that are near a group but not in it. They are compared with the whole
  list or group, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.jaccard_join import _common, _likely_in
from tessera.llm.kept import kept
from tessera.llm.text_features import shingle_hashes
from tessera.shipping import ship

KEEP = 128  # hashes in a sketch
RUN = 4  # longest run of retained values that makes a list


def _shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the shingles; A-Z count as a-z, and ASCII white space parts words."""
    return shingle_hashes(b" ".join((text or "").encode("utf-8", "replace").lower().split()), width)


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for the whole set; None if it is empty."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(t, width) for t in batch.column("text").to_pylist()]
            ids = [_set_id(s) for s in sets]
            sketches = [(s[:KEEP] >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sketches, pa.list_(pa.int32()))], ["doc_id", "set_id", "n_shingles", "sketch"])
    return run


def _members(width: int):
    """Whole sets of the texts that have the wanted set id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                wanted = part.column("set_id").to_pylist()
                sets = [_shingles(t, width) for t in part.column("text").to_pylist()]
                found = {i: s.tobytes() for i, s in zip(wanted, sets, strict=True) if _set_id(s) == i}
                yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                      ["set_id", "members"])
    return run


def run_lengths(size: int, similarity: float) -> list[int]:
    """Lengths of the runs under which a set of ``size`` is listed.

    A partner shares m of its members and at most m * (1 / similarity - 1) others lie between
    those, so one run of shared members is at least as long as their even spread. Both sets
    allow for the same m and therefore have a length in common.
    """
    def sure(shared: int) -> int:
        return math.ceil(shared / (math.floor(shared * (1 / similarity - 1) + 1e-9) + 1))

    least = math.ceil(size * similarity - 1e-9)
    return sorted({min(RUN, sure(m)) for m in range(max(1, least), size + 1)})


def _run_keys(similarity: float) -> Column:
    """Keys of the lists that a set belongs to."""
    sketch, size = F.col("sketch"), F.size("sketch")

    def runs(length: int) -> Column:
        return F.when(size >= length, F.transform(
            F.sequence(F.lit(0), F.greatest(size - length, F.lit(0))),
            lambda i: F.xxhash64(F.lit(length), *(F.get(sketch, i + k) for k in range(length)))))

    # From this size on, the same lengths serve every set.
    steady = KEEP
    lengths = [run_lengths(n, similarity) for n in range(steady + 1)]
    keys = F.array().cast("array<long>")
    for length in sorted({x for found in lengths for x in found}):
        sizes = [n for n, found in enumerate(lengths) if length in found]
        member = F.least("n_shingles", F.lit(steady)).isin(sizes)
        keys = F.concat(keys, F.coalesce(F.when(member, runs(length)), F.array().cast("array<long>")))
    return F.array_distinct(keys)


def _estimate(a: Column, b: Column) -> Column:
    """Similarity by the sketch of the union: the share of its smallest hashes that both have."""
    union = F.slice(F.array_sort(F.transform(F.array_union(a, b), _unsigned)), 1, KEEP)
    both = F.transform(F.array_intersect(a, b), _unsigned)
    return F.size(F.array_intersect(union, both)) / F.size(union)


def _doubt(similarity: float) -> float:
    """How far an estimate may lie from the truth: four standard errors."""
    return 4 * math.sqrt(similarity * (1 - similarity) / KEEP)


def _unsigned(x: Column) -> Column:
    return F.pmod(x.cast("long"), F.lit(1 << 32))


def _confirm(similarity: float):
    """Pairs whose full sets are similar enough, in whole numbers of a hundredth."""
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("one"), batch.column("two"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _compare_blocks(similarity: float):
    """Links between the strangers of a tile and its other components, one for each stranger and
    component. Sketches rule out most pairs, and full sets decide the others on the spot: a group
    may hold as many doubtful pairs as it has sets, squared."""
    percent, least = round(similarity * 100), similarity - _doubt(similarity)

    def run(tile: pa.Table) -> pa.Table:
        ids, labels = (tile.column(name).to_numpy() for name in ("set_id", "label"))
        sets = [np.frombuffer(m.as_buffer(), np.uint64) for m in tile.column("members")]
        odd = np.flatnonzero(tile.column("stranger").to_numpy())
        sketches = [(s[:KEEP] >> np.uint64(32)).astype(np.uint32) for s in sets]
        # A sketch knows all members of its set up to here.
        known = np.array([np.iinfo(np.uint32).max if len(s) < KEEP else s[-1] for s in sketches], np.uint32)
        both = _common([sketches[i] for i in odd], sketches)
        union = (np.array([np.searchsorted(sketches[i], known, "right") for i in odd]).reshape(both.shape)
                 + np.array([np.searchsorted(s, known[odd], "right") for s in sketches]).T - both)
        maybe = (both >= least * union - 1e-6) & (labels[odd][:, None] != labels)
        rows, peers = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
        pairs = np.empty((0, 2), np.int64)
        if len(rows):
            both = _common([sets[i] for i in odd[rows]], [sets[j] for j in peers])
            sizes = np.array([len(s) for s in sets])
            linked = maybe[np.ix_(rows, peers)] & (
                100 * both >= percent * (sizes[odd[rows]][:, None] + sizes[peers] - both))
            i, j = np.nonzero(linked)
            _, one = np.unique(np.stack([i, labels[peers[j]]]), axis=1, return_index=True)
            pairs = np.sort(np.stack([ids[odd[rows[i[one]]]], ids[peers[j[one]]]], 1), 1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _open_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists whose sets lie in several components, by list and component: its sets' number and
    one of them (``own``), and the same of the list's largest component (``main``, ``hub``)."""
    named = lists.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    parts = named.groupBy("key", "label").agg(F.count("*").alias("n"), F.min_by(
        "set_id", F.xxhash64("set_id", F.lit(9))).alias("own"))
    mains = parts.groupBy("key").agg(F.max_by(F.struct(F.col("label").alias("main"), F.col("own").alias("hub")), F.struct(
        "n", "label")).alias("m"), F.count("*").alias("parts")).where("parts > 1").select("key", "m.*")
    return parts.join(mains, "key")


def _pools(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """``pool, set_id, label, stranger``: sets to compare, the strangers of a pool with all others of it.

    A pool is a list whose sets lie in several components, or all such lists with the same largest
    component, if that takes fewer comparisons: near copies meet in dozens of lists.
    """
    named = lists.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mains = kept(_open_lists(lists, labels).select("key", "main").distinct(), "open-keys")
    at = kept(named.join(mains, "key").withColumn("stranger", F.col("label") != F.col("main")), "open-lists")
    work = (F.count_if("stranger") * F.count("*")).alias("work")
    apart = at.groupBy("main", "key").agg(work).groupBy("main").agg(F.sum("work").alias("apart"))
    merged = at.select("main", "set_id", "stranger").distinct().groupBy("main").agg(work)
    joined = apart.join(merged, "main").select("main", (F.col("work") <= F.col("apart")).alias("joined"))
    # By list, as one component may be the largest of most lists.
    pools = mains.join(joined, "main").select(
        "key", F.when(F.col("joined"), F.xxhash64("main")).otherwise(F.col("key")).alias("pool"))
    return at.join(pools, "key").select("pool", "set_id", "label", "stranger").distinct()


def _left_apart(pools: DataFrame, members: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links that connect the components whose sets share a pool."""
    counts = pools.groupBy("pool").agg(F.ceil(F.count_if("stranger") / size).cast("int").alias("odd"),
                                       F.ceil(F.count_if(~F.col("stranger")) / size).cast("int").alias("even"))
    spot = F.xxhash64("set_id", F.lit(5))
    # Tiles (i, j): strangers of block i against strangers of block j >= i, or the others of block j.
    block = F.when(F.col("stranger"), F.pmod(spot, F.col("odd"))).otherwise(
        F.col("odd") + F.pmod(spot, F.greatest("even", F.lit(1)))).cast("int")
    partners = F.when(F.col("stranger"), F.transform(
        F.sequence(F.lit(0), F.col("odd") + F.col("even") - 1),
        lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("odd") - 1),
                            lambda i: F.struct(i.alias("i"), F.col("block").alias("j"))))
    tiles = (pools.join(counts, "pool").withColumn("block", block)
             .select("pool", F.explode(partners).alias("t"), "set_id", "label", "stranger"))
    return (tiles.join(members, "set_id").select("pool", "t.i", "t.j", "set_id", "label", "stranger", "members")
            .groupBy("pool", "i", "j").applyInArrow(_compare_blocks(similarity), "a long, b long").distinct())


def near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8, block: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``similarity``. ``component_id`` is the smallest id that links lead to, and ``kept``
    tells whether it is the row's own. Texts of fewer words are one shingle. Null and blank
    texts have no shingle and are linked with nothing. Repeated rows are copies of each other.
    Rows without an id are linked with rows of equal shingles only. An empty table gives an
    empty result. ``block`` is the size of the blocks in which long lists are compared.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = kept(rows.mapInArrow(_describe(width), "doc_id long, set_id long, n_shingles long, sketch array<int>"),
                 "sketches")
    sets = kept(known.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "sketched-sets")
    entries = sets.select("set_id", F.explode(_run_keys(similarity)).alias("key"))
    shared = kept(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-runs")
    lists = kept(_likely_in(entries, shared, "key").join(shared, "key"), "lists")
    pivots = lists.groupBy("key").agg(F.min("set_id").alias("a"))
    pairs = lists.join(pivots, "key").where("set_id <> a").select("a", F.col("set_id").alias("b")).distinct()
    one, two = (sets.select(F.col("set_id").alias(end), F.col("sketch").alias(f"sketch_{end}")) for end in "ab")

    def likely(found: DataFrame) -> DataFrame:
        return found.join(one, "a").join(two, "b").where(_estimate(
            F.col("sketch_a"), F.col("sketch_b")) >= similarity - _doubt(similarity)).select("a", "b")

    def members(ids: DataFrame) -> DataFrame:
        ends = ids.distinct().join(sets.select("set_id", F.col("first_doc").alias("doc_id")), "set_id")
        wanted = kept(ends.where("doc_id is not null"), "wanted-sets")
        # One document stands for all with the same set.
        texts = _likely_in(rows, wanted, "doc_id").join(wanted, "doc_id")
        return texts.select("set_id", "text").mapInArrow(_members(width), "set_id long, members binary")

    def confirmed(found: DataFrame) -> DataFrame:
        found = kept(found, "likely-pairs")
        full = members(found.select(F.explode(F.array("a", "b")).alias("set_id")))
        ends = [full.select(F.col("set_id").alias(end), F.col("members").alias(name))
                for end, name in (("a", "one"), ("b", "two"))]
        return kept(found.join(ends[0], "a").join(ends[1], "b").select("a", "b", "one", "two")
                    .mapInArrow(_confirm(similarity), "a long, b long").distinct(), "links")

    def connected(found: DataFrame) -> DataFrame:
        return kept(components(found, "a", "b").withColumnRenamed("node", "set_id"), "components")

    links = confirmed(likely(pairs))
    # A pivot may be unlike all others of its list; then the components meet through members.
    meetings = _open_lists(lists, connected(links)).where("label <> main").select(
        F.least("own", "hub").alias("a"), F.greatest("own", "hub").alias("b")).distinct()
    links = links.unionByName(confirmed(likely(meetings)))
    pools = kept(_pools(lists, connected(links)), "pools")
    links = links.unionByName(kept(_left_apart(pools, members(pools.select("set_id")), similarity, block), "links"))
    labels = connected(links)
    named = sets.select("set_id", "first_doc").join(labels, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    firsts = named.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    verdict = named.join(firsts, "label").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return known.drop("sketch").join(verdict, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def group_near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents by two-word shingles, a loose measure that also links texts whose
    sentences were reordered."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
