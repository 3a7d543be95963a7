"""Token sequences written to binary shards in a keyed random order.

Every document becomes token ids, cut into sequences of fixed length. A keyed Feistel
permutation gives each sequence its place in the training order. Shards hold consecutive
places at a fixed stride, so a trainer reads them front to back and resumes at any
sequence by seeking to ``number * stride``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.shipping import ship
from tessera.sources import storage
from tessera.workspace import run_dir

#: Splits text into words, numbers, signs and white space before byte pairs are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_ROUNDS = 6


def permute(values: np.ndarray, domain: int, key: int) -> np.ndarray:
    """Keyed permutation of ``0 .. domain - 1``: a balanced Feistel network over the next
    even number of bits, applied again to the values that leave the domain until all are
    back inside (cycle-walking)."""
    half = max(1, ((domain - 1).bit_length() + 1) // 2)
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, _ROUNDS, dtype=np.uint64)
    out = values.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for k in keys:
            f = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((f >> np.uint64(32)) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= domain]
    return out.astype(np.int64)


@lru_cache(1)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={})


def byte_pair_ids(rank_file: str) -> tuple[Callable[[str], np.ndarray], int]:
    """Encoder of a byte-pair rank file, and the first free id, which ends a document.

    The file is read once, on the driver, and its bytes travel with the tasks.
    """
    filesystem, inner = storage.resolve(rank_file)
    ranks = storage.read_bytes(filesystem, inner)
    if ranks is None:
        raise FileNotFoundError(rank_file)

    def encode(text: str) -> np.ndarray:
        return _encoding(ranks).encode_to_numpy(text, disallowed_special=()).astype(np.uint16)

    return encode, _encoding(ranks).n_vocab


def numbered_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of a Parquet table with ``row_number``, unique and dense from 0.

    The number is the rows in earlier files plus the position in the file, so it needs no
    sort and stays the same when a lost task runs again.
    """
    rows = spark.read.parquet(path)
    files = [(r["file"], r["n"]) for r in rows.select(F.col("_metadata.file_path").alias("file"))
             .groupBy("file").agg(F.count("*").alias("n")).orderBy("file").toLocalIterator()]
    starts = np.concatenate(([0], np.cumsum([n for _, n in files]))).astype(int)
    bases = spark.createDataFrame([(f, int(s)) for (f, _), s in zip(files, starts, strict=False)],
                                  "file string, base long")
    return (rows.select(*columns, F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("at"))
            .join(F.broadcast(bases) if len(files) <= 1_000_000 else bases, "file")
            .select(*columns, (F.col("base") + F.col("at")).alias("row_number")))


def _open_shard(path: str, shard: int) -> tuple[pa.NativeFile, Callable[[], None]]:
    """Stream of a shard's file, and what closes it and gives it its name."""
    filesystem, target = storage.resolve(f"{path}/shard-{shard:07d}.bin")
    filesystem.create_dir(os.path.dirname(target), recursive=True)
    draft = f"{target}.{os.urandom(8).hex()}"
    out = filesystem.open_output_stream(draft)

    def finish() -> None:
        out.close()
        filesystem.move(draft, target)

    return out, finish


def write_shards(rows: DataFrame, path: str, encode: Callable[[str], np.ndarray], end_id: int,
                 key: int = 0, length: int = 256, shard_rows: int = 1 << 17) -> DataFrame:
    """Write the documents of ``rows`` as shards under ``path``; returns the index.

    ``rows`` has ``doc_id``, ``text`` and the unique, dense ``row_number``. A document's ids
    are followed by ``end_id`` and cut into sequences of ``length`` unsigned 16-bit ids; its
    last sequence is filled up with ``end_id``. A null or empty text is one sequence of
    ``end_id`` only, and repeated rows are written as often as they occur.

    A sequence is numbered ``row_number * most sequences of a document + part``. The
    permuted numbers are cut into equal ranges of about ``shard_rows`` sequences, one per
    output partition, which sorts its range and streams it into ``shard-N.bin``. Numbers
    that no sequence has leave no gap: a shard holds its sequences back to back, and ``slot``
    counts them over all shards. A file appears under its name only when complete, and a
    task that runs again writes the same bytes.

    The index has one row per sequence: ``slot``, ``shard``, ``shard_row``, ``doc_id``,
    ``part`` and ``n_ids`` (without the filling).
    """
    spark = rows.sparkSession
    ship(spark)
    n_rows, most, total = rows.agg(
        F.count("*"), F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    parts = (most or 0) // length + 1
    domain = max(1, n_rows * parts)
    shards = max(1, -(-((total or 0) // (2 * length) + n_rows) // shard_rows))
    span = -(-domain // shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids, numbers, part, n_ids, blobs = [], [], [], [], []
                for doc, text, row in zip(*(batch.column(c).to_pylist()
                                            for c in ("doc_id", "text", "row_number")), strict=True):
                    got = encode(text) if text else np.zeros(0, np.uint16)
                    full = np.full((len(got) // length + 1) * length, end_id, "<u2")
                    full[:len(got)] = got
                    data, n = full.tobytes(), len(full) // length
                    ids += [doc] * n
                    numbers += range(row * parts, row * parts + n)
                    part += range(n)
                    n_ids += [length] * (n - 1) + [len(got) + 1 - (n - 1) * length]
                    blobs += [data[i:i + 2 * length] for i in range(0, len(data), 2 * length)]
                place = permute(np.array(numbers, np.int64), domain, key)
                yield pa.record_batch([
                    pa.array((place // span).astype(np.int32)), pa.array(place),
                    pa.array(ids, pa.int64()), pa.array(part, pa.int32()),
                    pa.array(n_ids, pa.int32()), pa.array(blobs, pa.binary())],
                    ["shard", "place", "doc_id", "part", "n_ids", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, finish = None, 0, None
        for batch in batches:
            shard_of = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.diff(shard_of)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shard_of)], strict=True):
                run = batch.slice(start, end - start)
                if not run.num_rows:
                    continue
                if shard_of[start] != current:
                    if finish:
                        finish()
                    current, done = shard_of[start], 0
                    out, finish = _open_shard(path, current)
                out.write(b"".join(run.column("ids").to_pylist()))
                places = pa.array(np.arange(done, done + run.num_rows))
                done += run.num_rows
                yield pa.record_batch([run.column("shard"), places, run.column("doc_id"),
                                       run.column("part"), run.column("n_ids")],
                                      ["shard", "shard_row", "doc_id", "part", "n_ids"])
        if finish:
            finish()

    (rows.select("doc_id", "text", "row_number")
     .mapInArrow(cut, "shard int, place long, doc_id long, part int, n_ids int, ids binary")
     .repartitionById(shards, "shard").sortWithinPartitions("place")
     .mapInArrow(write, "shard int, shard_row long, doc_id long, part int, n_ids int")
     .write.parquet(f"{path}/index"))
    index = spark.read.parquet(f"{path}/index")
    sizes = index.groupBy("shard").agg(F.count("*").alias("n")).orderBy("shard").collect()
    firsts = np.concatenate(([0], np.cumsum([r["n"] for r in sizes]))).astype(int)
    first = spark.createDataFrame([(r["shard"], int(f)) for r, f in zip(sizes, firsts, strict=False)],
                                  "shard int, first long")
    return index.join(F.broadcast(first), "shard").select(
        (F.col("first") + F.col("shard_row")).alias("slot"), "shard", "shard_row", "doc_id",
        "part", "n_ids")


def read_shard(path: str, shard: int, start: int = 0, count: int | None = None,
               length: int = 256) -> np.ndarray:
    """Sequences ``start .. start + count`` of a shard, as one row of ids each."""
    filesystem, inner = storage.resolve(f"{path}/shard-{shard:07d}.bin")
    with filesystem.open_input_file(inner) as file:
        file.seek(start * length * 2)
        data = file.read(None if count is None else count * length * 2)
    return np.frombuffer(data, "<u2").reshape(-1, length)


def shuffle_documents_to_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-pair ids in 256-id sequences, in a keyed random order."""
    encode, end_id = byte_pair_ids(os.path.join(os.environ["TOKENIZER_DIR"],
                                                "byte_bpe_50k.tiktoken"))
    rows = numbered_rows(spark, f"{tables_dir}/documents.parquet", ["doc_id", "text"])
    return write_shards(rows, run_dir(spark, "training-order"), encode, end_id, key=20240101)
