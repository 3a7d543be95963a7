"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer is compiled once from a byte-pair model: the normaliser (a blank before the
text, and blanks written as their own symbol), one path per piece, and a path through byte
pieces for characters that no piece holds. Composing it with a text gives a lattice whose
arcs are the pieces found at each character. Weights come from the model's merge order:
following one piece by another costs nothing if merging leaves the two side by side, and
infinitely much if it would join across them. In the tropical semiring, where costs add along a
path and the least one wins, the path that is left is the model's own encoding. A lattice falls
apart where no piece can reach across, so all such words of thousands of texts are solved at
once, each distinct word a single time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_features import mix
from tessera.shipping import ship
from tessera.sources import storage

BLANK = "▁"
_NONE = np.iinfo(np.uint64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20


def _spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class _Table:
    """Hash table from whole numbers to values, looked up for whole arrays at once."""

    def __init__(self, entries: dict[int, float], missing: float, kind: type) -> None:
        keys, values = np.array(list(entries), np.uint64), np.array(list(entries.values()), kind)
        self.bits = (4 * len(keys)).bit_length()
        self.keys = np.full(1 << self.bits, _NONE)
        self.values = np.full(1 << self.bits, missing, kind)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == _NONE
            _, first = np.unique(slot, return_index=True)
            placed = first[free[first]]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)
        self.missing = missing

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        slot = self._slot(keys)
        seen, out = self.keys[slot], self.values[slot]
        again = np.flatnonzero(seen != keys)
        out[again] = self.missing
        again = again[seen[again] != _NONE]
        while len(again):
            slot[again] = (slot[again] + 1) & ((1 << self.bits) - 1)
            seen = self.keys[slot[again]]
            hit = seen == keys[again]
            out[again[hit]] = self.values[slot[again[hit]]]
            again = again[~hit & (seen != _NONE)]
        return out


def _last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merging completes ``piece``; None if merging never gets there."""
    parts = list(piece)
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == np.inf:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class PieceTransducer:
    """Compiled form of a byte-pair model with an identity normaliser and byte fallback.

    Ids equal those of the ``sentencepiece`` library, with one exception: a text that itself
    holds the blank symbol has it written as bytes, so that decoding restores it.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "a  ﬁ ① b "
        written = source.normalize(probe)
        self.prefix = written.startswith(BLANK)
        if written.removeprefix(BLANK) != probe.replace(" ", BLANK):
            raise ValueError("the model's normaliser changes texts; only identity is supported")
        ids = range(source.get_piece_size())
        pieces = {i: source.id_to_piece(i) for i in ids
                  if not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i) or source.is_byte(i))}
        if any(BLANK in p.lstrip(BLANK) for p in pieces.values()):
            raise ValueError("pieces that reach across a blank are not supported")
        if any(not source.get_score(i).is_integer() for i in pieces):
            raise ValueError("piece scores are no merge order; only byte-pair models are supported")
        data = {i: p.replace(BLANK, " ").encode() for i, p in pieces.items()}
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if source.is_byte(i):
                value = int(re.fullmatch(r"<0x(..)>", source.id_to_piece(i))[1], 16)
                self.byte_ids[value], data[i] = i, bytes([value])
        self.sizes = np.array([len(data.get(i, b"")) for i in ids])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(data.get(i, b"") for i in ids), np.uint8)
        self._compile(pieces, {p: -source.get_score(i) for i, p in pieces.items()})

    def _compile(self, pieces: dict[int, str], ranks: dict[str, float]) -> None:
        letters = sorted({c for p in pieces.values() for c in p})
        number = {c: i + 1 for i, c in enumerate(letters)}
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.symbol[32], self.symbol[ord(BLANK)] = self.symbol[ord(BLANK)], 0
        self.width = len(letters) + 1
        self.neighbours = _Table({number[a] * self.width + number[b]: True for p in pieces.values()
                                  for a, b in zip(p, p[1:], strict=False)}, False, bool)
        # A letter that is no piece gets a number after those of the pieces.
        self.n_pieces = len(self.sizes)
        node = {c: self.n_pieces + number[c] for c in letters} | {p: i for i, p in pieces.items()}
        self.left = np.arange(self.n_pieces + self.width)
        self.right = self.left.copy()
        self.made = np.full(len(self.left), -np.inf)
        merges, steps, final = {}, {}, {}
        for piece in sorted(pieces.values(), key=len):
            i = node[piece]
            if len(piece) > 1:
                parts = _last_merge(piece, ranks)
                if not parts:
                    continue
                self.left[i], self.right[i] = (node[p] for p in parts)
                self.made[i] = max(ranks[piece], *(self.made[node[p]] for p in parts))
            for cut in range(1, len(piece)):
                a, b = node.get(piece[:cut]), node.get(piece[cut:])
                if a is not None and b is not None:
                    merges[a * len(self.left) + b] = ranks[piece]
            state = 0
            for c in piece:
                state = steps.setdefault(state * self.width + number[c], len(steps) + 1)
            final[state] = i
        self.merges = _Table(merges, np.inf, float)
        self.steps = _Table(steps, -1, np.int32)
        self.longest = max(map(len, pieces.values()))
        self.final = np.full(len(steps) + 1, -1, np.int32)
        self.final[list(final)] = list(final.values())

    def _side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece of ``a`` next to that of ``b``.

        Both pieces are taken apart again, the later merge first. At each stage, the two parts
        that touch must not have been able to merge before the next merge of either side. Of
        equal ranks the one further left merges first.
        """
        out = np.ones(len(a), bool)
        left = np.arange(len(a))
        next_a, next_b = np.full(len(a), np.inf), np.full(len(a), np.inf)
        while len(left):
            rank = self.merges.get(a * len(self.left) + b)
            joined = (rank < next_a) & (rank <= next_b) & (rank < np.inf)
            out[left[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            undo_a = made_a > made_b
            more = ~joined & (np.maximum(made_a, made_b) > -np.inf)
            next_a, next_b = np.where(undo_a, made_a, next_a)[more], np.where(undo_a, next_b, made_b)[more]
            a, b, left = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more], left[more]
        return out

    def _solve(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the least-cost paths of all words, and how many each word has. ``codes``
        holds the words back to back."""
        n, whole = len(codes), starts
        symbols = self.symbol[codes]
        # No piece reaches across two letters that are neighbours in none.
        first = np.append(True, ~self.neighbours.get(symbols[:-1].astype(np.int64) * self.width + symbols[1:]))
        first[starts] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, n))
        word = np.repeat(np.arange(len(starts)), lengths)
        offset = np.arange(n) - starts[word]
        room = lengths[word] - offset
        # Composition: follow the transducer from every character at once.
        found = []
        at = np.flatnonzero(symbols)
        state = np.zeros(len(at), np.int32)
        single = np.zeros(n, bool)
        for size in range(1, self.longest + 1):
            inside = room[at] >= size
            at, state = at[inside], state[inside]
            state = self.steps.get(state.astype(np.int64) * self.width + symbols[at + size - 1])
            at, state = at[state >= 0], state[state >= 0]
            if not len(at):
                break
            piece = self.final[state]
            ends = piece >= 0
            found.append((at[ends], np.full(ends.sum(), size), piece[ends]))
            if size == 1:
                single[at[ends]] = True
        lone = np.flatnonzero(~single)
        found.append((lone, np.ones(len(lone), int), self.n_pieces + symbols[lone]))
        begin, size, piece = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
        # Shortest paths, from the arcs at the first character of each word to those at the last.
        place = offset[begin]
        order = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
        begin, size, piece = begin[order], size[order], piece[order]
        source = begin + word[begin]
        back = np.full(n + len(starts), -1)
        cuts = [0, *(np.flatnonzero(np.diff(offset[begin])) + 1), len(begin)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            arcs = np.arange(a, b)
            if a:
                before = back[source[a:b]]
                arcs, before = arcs[before >= 0], before[before >= 0]
                arcs = arcs[self._side_by_side(piece[before], piece[arcs])]
            back[source[arcs] + size[arcs]] = arcs
        used = np.zeros(n, bool)
        chosen = np.zeros(n, np.int64)
        here = starts + lengths + np.arange(len(starts))
        left = np.arange(len(starts))
        while len(left):
            arc = back[here]
            used[begin[arc]], chosen[begin[arc]] = True, piece[arc]
            here = source[arc]
            more = begin[arc] > starts[left]
            here, left = here[more], left[more]
        # Write the characters without a piece as their bytes.
        where = np.flatnonzero(used)
        ids = chosen[where]
        spelled = ids >= self.n_pieces
        if spelled.any():
            raw = [c.encode("utf-8", "replace") for c in map(chr, codes[where[spelled]])]
            times = np.ones(len(ids), np.int64)
            times[spelled] = [len(r) for r in raw]
            ids, where, spelled = (np.repeat(x, times) for x in (ids, where, spelled))
            ids[spelled] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = (np.cumsum(np.bincount(whole, minlength=n)) - 1)[where]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(whole))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and how many each text has."""
        lead = " " if self.prefix else ""
        texts = [lead + t if t else "" for t in texts]
        sizes = np.array([len(t) for t in texts], np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        symbols = self.symbol[codes]
        blank, lone = codes == 32, symbols == 0
        new = np.ones(len(codes), bool)
        new[1:] = (blank[1:] & ~blank[:-1]) | lone[1:] | lone[:-1]
        firsts = np.concatenate(([0], np.cumsum(sizes)))[:-1][sizes > 0]
        new[firsts] = True
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(codes)))
        # Solve each distinct word once.
        within = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
        mixed = mix((codes.astype(np.uint64) << np.uint64(32)) + within + np.uint64(1))
        _, first, which = np.unique(np.add.reduceat(mixed, starts), return_index=True, return_inverse=True)
        own = lengths[first]
        ids, counts = self._solve(_spread(codes, starts[first], own), np.cumsum(own) - own, own)
        per_word = counts[which]
        out = _spread(ids, (np.cumsum(counts) - counts)[which], per_word)
        text_of = np.repeat(np.arange(len(texts)), sizes)[starts]
        return out, np.bincount(text_of, per_word, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of the ids, the exact reverse of ``encode``."""
        sizes = self.sizes[ids]
        data = _spread(self.bytes, self.starts[ids], sizes).tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        skip = int(self.prefix)
        return [data[a + skip:b].decode("utf-8", "replace") if b > a else ""
                for a, b in zip(ends[:-1], ends[1:], strict=True)]


def load_transducer(path: str) -> PieceTransducer:
    filesystem, inner = storage.resolve(path)
    data = storage.read_bytes(filesystem, inner)
    if data is None:
        raise FileNotFoundError(path)
    return PieceTransducer(data)


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """``doc_id, n_ids, ids, restored`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows encoded
    each. A null text has null ids, an empty one none. ``restored`` tells whether decoding the
    ids gives the text again, character by character. Whole texts are encoded, in groups of
    about a million characters.
    """
    ship(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.cumsum(batch.column("text").fill_null("").to_pandas().str.len().to_numpy(np.int64))
            cuts = np.flatnonzero(np.diff(lengths // _SLICE, prepend=0))
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                if not part.num_rows:
                    continue
                texts = part.column("text").to_pylist()
                ids, counts = transducer.encode([t or "" for t in texts])
                again = transducer.decode(ids, counts)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32(),
                                   mask=np.array([*(t is None for t in texts), False]))
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(counts, pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    pa.array([t is None or t == u for t, u in zip(texts, again, strict=True)])],
                    ["doc_id", "n_ids", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_ids int, ids array<int>, restored boolean")


def encode_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    model = load_transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
