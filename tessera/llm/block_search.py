"""Exact nearest neighbours by blocks: a coarse product first, exact scores for what is left.

Vectors are packed into blocks, and every block of queries meets every block of candidates
in one matrix product of 8-bit integers. What rounding can change is bounded per vector, so
only pairs that may still be among the nearest are scored again from the original numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.kept import kept
from tessera.shipping import ship

_PAIRS = "query_id long, query_key long, vec_id long, score double"


def _unit(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integer form, scale and rounding error (a length) of the rows brought to length 1."""
    unit = block / np.linalg.norm(block, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    ints = np.rint(unit / scale[:, None]).astype(np.int8)
    return ints, scale, np.linalg.norm(unit - ints * scale[:, None], axis=1)


def _tile(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
          ) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query its ``k`` best candidates of a block as ``(-score, id)``, best first."""
    (qi, qs, qe), (ri, rs, re) = _unit(queries), _unit(rows)
    # Products of 8-bit integers are exact in double precision.
    rough = (qi.astype(float) @ ri.T.astype(float)) * qs[:, None] * rs
    # |a.b - a'.b'| <= |b - b'| + |a - a'| |b'| for unit vectors a, b and rounded a', b'.
    slack = re + qe[:, None] * (1 + re) + 1e-9
    rough[own[:, None] == ids] = -np.inf
    sure = rough - slack
    at = max(0, len(ids) - k)
    floor = np.partition(sure, at, axis=1)[:, at]
    lengths, row_lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    for q in range(len(queries)):
        left = np.flatnonzero((rough[q] + slack[q] >= floor[q]) & (rough[q] > -np.inf))
        scores = (rows[left] * queries[q]).sum(1) / (row_lengths[left] * lengths[q])
        yield q, heapq.nsmallest(k, zip((-scores).tolist(), ids[left].tolist(), strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest cosines for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query is
    never compared with rows of its own id. Ties go to the smaller id. Rows with a null id, and
    vectors that are null, empty, zero or hold a null or non-finite number take no part;
    vectors of different lengths are never compared. Repeated rows count once. A query gets
    fewer rows if there are fewer candidates.

    Of candidates with equal vectors only the ``k + 1`` smallest ids can be among the
    nearest, so the others are set aside first, however often a vector is repeated. Each
    tile returns at most ``k`` rows per query, and the rest of the merge is a top-k per query.
    """
    ship(vectors.sparkSession)

    def usable(frame: DataFrame) -> DataFrame:
        v = F.transform("embedding", lambda x: x.cast("double"))
        fit = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return (frame.where("vec_id is not null and embedding is not null")
                .select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
                .where(fit & F.exists("v", lambda x: x != 0)).withColumn("key", F.xxhash64("v")))

    def packed(frame: DataFrame, side: str) -> DataFrame:
        """Rows in blocks of about ``block``, never of mixed lengths."""
        rows = kept(frame.select("vec_id", "key", "v", F.size("v").alias("dims")), side)
        blocks = max(1, -(-rows.count() // block))
        return kept(rows.groupBy("dims", F.pmod(F.xxhash64("vec_id", "key"), F.lit(blocks)).alias(side))
                    .agg(F.collect_list("vec_id").alias(f"{side}_ids"), F.collect_list("key").alias(f"{side}_keys"),
                         F.flatten(F.collect_list("v")).alias(f"{side}_v")), f"{side}-blocks")

    same = Window.partitionBy("key").orderBy("vec_id")
    rows = usable(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    left, right = packed(usable(queries).distinct(), "q"), packed(rows, "c")
    numbers = left.select("dims", "q")
    tiles = (right.join(numbers, "dims").repartition("dims", "q", "c")
             .join(left, ["dims", "q"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in range(batch.num_rows):
                get = lambda name: batch.column(name)[t].values.to_numpy(zero_copy_only=False)
                dims = batch.column("dims")[t].as_py()
                own, keys, ids = get("q_ids"), get("q_keys"), get("c_ids")
                asked, against = get("q_v").reshape(-1, dims), get("c_v").reshape(-1, dims)
                found = [(own[q], keys[q], i, -s) for q, best in _tile(asked, own, against, ids, k)
                         for s, i in best]
                yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "query_key", "vec_id", "score"])

    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInArrow(search, _PAIRS).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
