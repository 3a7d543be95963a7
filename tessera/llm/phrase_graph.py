"""Collocations: phrases of two and three words, mined from a weighted de Bruijn graph.

A node of the graph is a pair of neighbouring words, and an edge joins two nodes that overlap
in a word: it stands for three words in a row and weighs as much as they occur. Only edges are
counted. The count of a pair is the flow out of its node: its edges, plus the times a piece
ends there. A node whose flow mostly follows one edge, as on a path without branches, is
folded into that edge: the pair is then only a part of the longer phrase.

Texts are cut into edges with array operations, 4 MB at a time, and edges are counted within
each portion before they are shuffled, once, by node. A common pair therefore costs a row a
portion for each word that follows it, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.kept import kept
from tessera.llm.text_features import mix
from tessera.shipping import ship

PORTION = 1 << 22  # bytes of text cut at a time
END = 0  # stands for the end of a piece

_BASE = np.uint64(0x100000001B3)
_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: blank, 2: ends a piece
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_EDGES = "a long, b long, c long, n long, lang string, word string"


def _hashed(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, one step for every byte of the longest."""
    out = (ends - starts).astype(np.uint64)
    left = np.arange(len(starts))
    at = 0
    while len(left):
        out[left] = (out[left] ^ raw[starts[left] + at]) * _BASE
        at += 1
        left = left[ends[left] - starts[left] > at]
    return mix(out)


def _edges(text: bytes, lang: str) -> Iterator[pa.RecordBatch]:
    """Edges, words and the number of words of one portion in one language."""
    text = text.lower()
    raw = np.frombuffer(text, np.uint8)
    kind = _KIND[raw]
    inside = np.concatenate(([False], kind == 0, [False]))
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if not len(starts):
        return
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big"))
    names, first, word, times = np.unique(mix(_hashed(raw, starts, ends) ^ salt), return_index=True,
                                          return_inverse=True, return_counts=True)
    names = np.concatenate(([np.uint64(END)], names)).view(np.int64)
    word = np.concatenate((word + 1, [0, 0]))
    piece = np.concatenate((piece, [-1, -1]))
    second = np.where(piece[1:-1] == piece[:-2], word[1:-1], 0)
    third = np.where(piece[2:] == piece[:-2], word[2:], 0)
    size = len(names)
    pairs, pair = np.unique(word[:-2] * size + second, return_inverse=True)
    found, n = np.unique(pair * size + third, return_counts=True)
    pair = pairs[found // size]
    none = pa.nulls(len(found), pa.string())
    yield pa.record_batch([pa.array(names[pair // size]), pa.array(names[pair % size]), pa.array(names[found % size]),
                           pa.array(n), none, none], ["a", "b", "c", "n", "lang", "word"])
    texts = [text[i:j].decode("utf-8", "replace") for i, j in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    blank = pa.nulls(len(texts) + 1, pa.int64())
    yield pa.record_batch([pa.array([*names[1:].tolist(), None], pa.int64()), blank, blank,
                           pa.array([*times.tolist(), len(starts)], pa.int64()),
                           pa.array([lang] * (len(texts) + 1)), pa.array([*texts, None], pa.string())],
                          ["a", "b", "c", "n", "lang", "word"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            data = text.encode("utf-8", "replace")
            waiting.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data) + 1
            if sizes[lang] >= PORTION or sum(sizes.values()) >= 4 * PORTION:
                full = max(sizes, key=sizes.get)
                sizes.pop(full)
                yield from _edges(b"\n".join(waiting.pop(full)), full)
    for lang, texts in waiting.items():
        yield from _edges(b"\n".join(texts), lang)


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down, in exact arithmetic."""
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a.cast("decimal(15,0)") * a.cast("decimal(15,0)"),
                           left.cast("decimal(19,0)") * right.cast("decimal(19,0)"))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored, whatever their names. A null
    text is empty and a null language ``und``. A-Z count as a-z. Words are parted by blanks and
    tabs; punctuation and line breaks part pieces, which no phrase crosses. A phrase of two or
    three words counts from ``least`` occurrences (``a``) on. It is cut in two parts that occur
    ``l`` and ``r`` times, where its score a * a / (l * r) is lowest, and left out if a longer
    phrase that holds it occurs at least ``covered`` percent as often. ``n`` is the number of
    words of the language. Ties go to more occurrences, then to the phrase that sorts first.
    Repeated rows count each time. Without words there is no phrase: the result is empty.
    """
    ship(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)
    edge = F.struct("c", "n")
    nodes = kept(texts.mapInArrow(_cut, _EDGES).repartition("a", "b")
                 .groupBy("a", "b", "c", "lang", "word").agg(F.sum("n").alias("n"))
                 .groupBy("a", "b", "lang", "word").agg(
                     F.sum("n").alias("flow"),
                     F.collect_list(F.when((F.col("n") >= least) & (F.col("c") != END), edge)).alias("edges"))
                 .where((F.col("flow") >= least) | F.col("a").isNull()), "phrase-nodes")
    totals = nodes.where("a is null").groupBy("lang").agg(F.sum("flow").alias("n"))
    words = nodes.where("word is not null")
    pairs = nodes.where(F.col("b") != END).select("a", "b", "flow", "edges")
    triples = kept(pairs.select("a", "b", "flow", F.explode("edges").alias("e")).select(
        "a", "b", F.col("e.c").alias("c"), F.col("e.n").alias("n"), F.col("flow").alias("head")), "phrase-edges")

    def named(frame: DataFrame, column: str) -> DataFrame:
        """``frame`` with the text and count of the word in ``column``."""
        return frame.join(words.select(F.col("a").alias(column), F.col("word").alias(f"word_{column}"),
                                       F.col("flow").alias(f"count_{column}"),
                                       *(["lang"] if column == "a" else [])), column)

    into = triples.groupBy(F.col("b").alias("a"), F.col("c").alias("b")).agg(F.max("n").alias("before"))
    heaviest = F.greatest(F.coalesce(F.array_max("edges.n"), F.lit(0)), F.coalesce("before", F.lit(0)))
    short = (pairs.join(into, ["a", "b"], "left").where(100 * heaviest < covered * F.col("flow"))
             .select("a", "b", F.col("flow").alias("f")))
    short = named(named(short, "a"), "b").select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("f").alias("a"),
        F.col("count_a").alias("l"), F.col("count_b").alias("r"), _score(F.col("f"), F.col("count_a"), F.col("count_b")).alias("score"))
    tails = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("flow").alias("tail"))
    long = named(named(named(triples.join(tails, ["b", "c"]), "a"), "b"), "c")
    cut = F.least(*(F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                             F.col(left).alias("l"), F.col(right).alias("r"))
                    for k, left, right in ((1, "count_a", "tail"), (2, "head", "count_c"))))
    long = long.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
                       cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (short.unionByName(long).withColumn("rank", F.row_number().over(best).cast("long"))
              .where(F.col("rank") <= first))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
