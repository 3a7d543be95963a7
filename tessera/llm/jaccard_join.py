"""Near-duplicate documents: a chosen-path join on five-word shingles.

Each set of shingles is described by 64 sampled members, the ones that minimise 64 hash
functions; two sets share a sampled member as often as they are similar. A run splits all
sets by the value of one or two sampled members, chosen by a hash of the path so far, and
splits large buckets again. Sets of similarity 0.8 stay together through a split about as
often as not, unlike ones part quickly, and repeated runs bring the chance to miss a pair
below the target. Small buckets are compared by brute force, which leaves groups of likely
relatives; within these, exact similarities decide.

No step lists pairs: comparisons return a count and a representative per set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.kept import kept
from tessera.llm.text_features import mix, word_shingles
from tessera.shipping import ship

SAMPLES = 64
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(similarity: float, depth: int, recall: float) -> int:
    """Runs after which a pair of just that similarity has met in a bucket of ``depth``
    splits with probability ``recall``. A split follows one member, and with a chance of
    1 / similarity - 1 a second one."""
    second, met = 1 / similarity - 1, 1.0
    for _ in range(depth):
        one = similarity * met
        met = (1 - second) * one + second * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _sampled(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions, in 32 bits."""
    out = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(out, (shingles[None, at:at + 4096] * _FACTORS[:, None]).min(1), out=out)
    return (mix(out) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for the whole set; None if it is empty."""
    if not len(shingles):
        return None
    return int(mix(np.add.reduce(mix(shingles + np.uint64(1)), keepdims=True)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [word_shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()),
             pa.array([_sampled(s) if len(s) else None for s in sets], pa.list_(pa.int32()))],
            ["doc_id", "set_id", "samples"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each text, as sorted 32-bit hashes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = [word_shingles(t) for t in part.column("text").to_pylist()]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary())],
                ["doc_id", "set_id", "members"])


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row number of the component of each row of a symmetric boolean matrix."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(1)
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _alike(least: float):
    """Within each bucket, the first relative of each set by its sampled members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts = [], []
            for row in range(batch.num_rows):
                own = batch.column("ids")[row].values.to_numpy()
                table = batch.column("samples")[row].values.flatten().to_numpy().reshape(-1, SAMPLES)
                if len(own) == 2:
                    root = np.array([0, int((table[0] == table[1]).mean() < least)])
                else:
                    root = _roots(np.stack([(table == t).mean(1) >= least for t in table]))
                hit = root != np.arange(len(own))
                ids.append(own[hit])
                firsts.append(own[root[hit]])
            yield pa.record_batch([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (ids, firsts)],
                                  ["a", "b"])
    return run


def _common(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``sets`` with all ``others``, as matrix products
    over a few thousand distinct members at a time."""
    values, code = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in (*sets, *others)])
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    out = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(values), 8192):
        a, b = np.searchsorted(code, (start, start + 8192))
        has = np.zeros((len(sets) + len(others), min(8192, len(values) - start)), np.float32)
        has[owner[a:b], code[a:b] - start] = 1
        out += has[:len(sets)] @ has[len(sets):].T
    return out


def _links(similarity: float):
    """Exact comparison of one tile: links and first linked set of each of its sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for row in range(batch.num_rows):
                i, j = batch.column("i")[row].as_py(), batch.column("j")[row].as_py()
                tile = {t["set_id"]: t for t in batch.column("sets")[row].as_py()}
                rows = sorted(tile)
                left = [r for r in rows if tile[r]["block"] == i]
                right = left if i == j else [r for r in rows if tile[r]["block"] == j]
                if not left or not right or len(rows) < 2:
                    continue
                sets = {r: np.frombuffer(tile[r]["members"], "<u4") for r in rows}
                both = _common([sets[r] for r in left], [sets[r] for r in right])
                sizes = [np.array([len(sets[r]) for r in side]) for side in (left, right)]
                linked = both >= similarity * (sizes[0][:, None] + sizes[1] - both) - 1e-6
                if i == j:
                    np.fill_diagonal(linked, False)
                copies = [np.array([tile[r]["copies"] for r in side]) for side in (left, right)]
                sides = [(left, right, linked, copies[1])]
                if i != j:
                    sides.append((right, left, linked.T, copies[0]))
                for own, peers, link, weight in sides:
                    counts, first = link @ weight, link.argmax(1)
                    out += [(own[r], peers[first[r]], int(counts[r])) for r in np.flatnonzero(link.any(1))]
                # The first peer of each row need not join all rows of a tile to each other.
                whole = np.zeros((len(left) + len(right),) * 2, bool)
                whole[:len(left), len(left):] = linked
                root = _roots(whole | whole.T)
                names = [*left, *right]
                out += [(names[r], names[root[r]], 0) for r in np.flatnonzero(root != np.arange(len(root)))]
            yield pa.record_batch([pa.array([o[k] for o in out], pa.int64()) for k in range(3)],
                                  ["a", "b", "links"])
    return run


def _next_paths(path: Column, samples: str, similarity: float) -> Column:
    """Paths of the one or two buckets that a set of a bucket goes to."""
    def child(which: int) -> Column:
        at = F.pmod(F.xxhash64(path, F.lit(which)), F.lit(SAMPLES)).cast("int")
        return F.xxhash64(path, at, F.get(samples, at))

    second = F.pmod(F.xxhash64(path), F.lit(1 << 20)) < int((1 / similarity - 1) * (1 << 20))
    return F.when(second, F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1)))


def _relatives(sets: DataFrame, similarity: float, recall: float, bucket: int, depth: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets that may be similar."""
    runs = F.explode(F.array(*(F.lit(r).cast("long") for r in range(runs_needed(similarity, depth, recall)))))
    at = sets.select("set_id", "samples", runs.alias("path"))
    edges, small = [], []
    for level in range(1, depth + 1):
        at = kept(at.select("set_id", F.explode(_next_paths(F.col("path"), "samples", similarity)).alias("path")),
                  "paths")
        sizes = at.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("b")).where("n > 1")
        shared = kept(at.join(sizes, "path"), "shared-paths")
        small.append(shared.where(F.col("n") <= bucket).select("path", "set_id"))
        large = shared.where(F.col("n") > bucket)
        if large.isEmpty():
            break
        if level == depth:
            # Sets that shared this many sampled members are taken for relatives.
            edges.append(large.select(F.col("set_id").alias("a"), "b"))
        at = large.select("set_id", "path").join(sets, "set_id")
    groups = small[0]
    for more in small[1:]:
        groups = groups.unionByName(more)
    # Runs find the same groups again and again; each is compared once.
    groups = (groups.groupBy("path").agg(F.array_sort(F.collect_list("set_id")).alias("ids"))
              .select("ids").distinct().select(F.xxhash64("ids").alias("g"), F.explode("ids").alias("set_id")))
    margin = 3.5 * math.sqrt(similarity * (1 - similarity) / SAMPLES)
    found = (groups.join(sets, "set_id").groupBy("g")
             .agg(F.collect_list(F.struct("set_id", "samples")).alias("m"))
             .select(F.col("m.set_id").alias("ids"), F.col("m.samples").alias("samples"))
             .mapInArrow(_alike(similarity - margin), "a long, b long").distinct())
    for more in edges:
        found = found.unionByName(more)
    return found


def _likely_in(frame: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``frame`` without most rows whose ``column`` is not in ``wanted``, before a shuffle.

    Hashes of the wanted values set bits in a map of 16 bits a value and 16 MB at most,
    which every task gets. It only saves work: a join has to follow.
    """
    page = 8 * 4096
    pages = min(4096, -(-16 * wanted.count() // page) or 1)
    slot = F.pmod(F.xxhash64(F.col(column), F.lit(7)), F.lit(pages * page)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (frame.withColumn("page", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "page")
            .where(F.getbit(byte, at % 8) == 1).drop("page", "bits"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                    bucket: int = 64, depth: int = 6, tile: int = 256) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents are linked if
    the Jaccard similarity of their shingle sets is at least ``similarity``. ``n_links``
    counts the other rows a document is linked to, copies included; ``class_id`` is the
    smallest id among all that links connect. Texts of fewer than five words are one shingle.
    Null and blank texts are linked to nothing and form a class each. Repeated rows are copies.

    Equal sets are joined once, whatever their number. Groups of relatives of more than
    ``tile`` sets are compared in tiles, each a task's work of bounded size.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = kept(rows.mapInArrow(_describe, "doc_id long, set_id long, samples array<int>"), "shingle-samples")
    sets = kept(known.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("samples").alias("samples")),
        "shingle-sets")
    edges = kept(_relatives(sets.select("set_id", "samples"), similarity, recall, bucket, depth), "relatives")
    groups = components(edges, "a", "b")
    sizes = groups.groupBy("label").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
    placed = groups.join(sizes, "label").join(sets.drop("samples"), F.col("node") == F.col("set_id")).select(
        "set_id", "label", "copies", F.col("first_doc").alias("doc_id"), "blocks",
        F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("blocks")).cast("int").alias("block"))
    placed = kept(placed, "placed-sets")
    # One document stands for all with the same set.
    members = rows.mapInArrow(_members, "doc_id long, set_id long, members binary")
    whole = _likely_in(members, placed, "set_id").join(placed, ["set_id", "doc_id"])
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))))
    tiles = (whole.select("label", pairs.alias("t"), F.struct("set_id", "block", "copies", "members").alias("s"))
             .groupBy("label", "t.i", "t.j").agg(F.collect_list("s").alias("sets")))
    links = kept(tiles.select("i", "j", "sets").mapInArrow(_links(similarity), "a long, b long, links long"), "links")
    classes = components(links, "a", "b").withColumnRenamed("node", "set_id")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    named = (sets.drop("samples").join(classes, "set_id", "left").join(counts, "set_id", "left")
             .withColumn("label", F.coalesce("label", "set_id")))
    firsts = named.groupBy("label").agg(F.min("first_doc").alias("class_id"))
    verdict = named.join(firsts, "label").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return known.drop("samples").join(verdict, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def group_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
