"""Near copies, collocations and shared conversation beginnings, against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from odd_rows import SCHEMA, documents, prose

from tessera.llm import bottom_sketches
from tessera.llm.bottom_sketches import near_copies, run_lengths
from tessera.llm.kept import kept
from tessera.llm.phrase_graph import collocations
from tessera.llm.prefix_trie import conversation_trie, gather_turns


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def linked_components(rows, width):
    """``doc_id, n_shingles, component_id, kept`` of rows with different ids, by comparing all pairs."""
    sets = {i: shingles(text, width) for i, text in rows}
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = sorted((label[i], label[j]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def edited_texts(seed):
    """Short and long texts in chains of edits around the threshold, and a large group of relatives."""
    rng = random.Random(seed)
    rows = []
    for length in (4, 5, 6, 7, 9, 13, 20, 45, 150, 600):
        words = [f"w{rng.randrange(400)}" for _ in range(length)]
        for step in range(9):
            rows.append(" ".join(words))
            for _ in range(max(1, length // 24)):
                words[rng.randrange(length)] = f"edit{rng.randrange(10**6)}"
    base = [f"b{i}" for i in range(120)]
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(120)] = f"own{rng.randrange(10**6)}"
        rows.append(" ".join(copy))
    return list(enumerate(rows))


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_equal_brute_force(spark, width):
    odd = [(i + 10_000, r[1]) for i, r in enumerate(documents(30))]
    rows = edited_texts(width) + odd
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), width, block=16).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == linked_components(rows, width)


def test_near_copies_list_no_pairs_of_doubtful_sets(spark, monkeypatch):
    """Copies of one text whose edits keep each just below the threshold to most others."""
    rng = random.Random(3)
    rows = []
    for i in range(240):
        copy = [f"b{k}" for k in range(150)]
        for at in rng.sample(range(150), 5):
            copy[at] = f"own{i}x{at}"
        rows.append((i, " ".join(copy)))
    pairs = []

    def counted(frame, name):
        table = kept(frame, name)
        if table.columns == ["a", "b"]:
            pairs.append(table.count())
        return table

    monkeypatch.setattr(bottom_sketches, "kept", counted)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 2, block=64).collect()
    assert {tuple(r) for r in got} == linked_components(rows, 2)
    assert max(pairs) < 20 * len(rows)


def test_near_copies_of_odd_tables(spark):
    rows = documents(20)
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_sets_always_have_a_run_in_common():
    for size in range(1, 40):
        for shared in range(1, size + 1):
            others = int(shared / 4 + 1e-9)
            if size > shared + others:
                continue
            spread = -(-shared // (others + 1))
            assert min(4, spread) in run_lengths(size, 0.8)


def phrases(rows, least=10, covered=50, first=2000):
    """What :func:`collocations` has to return, by counting every phrase of every piece."""
    out = set()
    for lang in {r[2] or "und" for r in rows}:
        count = Counter()
        for r in rows:
            if (r[2] or "und") == lang:
                for piece in re.split("[.,;:!?\n-\r]", lowered(r[1])):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    count.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        total = sum(n for p, n in count.items() if len(p) == 1)
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        parts = {part for p, n in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= covered * count[part]}
        ranked = []
        for p, a in found.items():
            if p not in parts:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total, -score))
    return out


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(4)
    rows = [r[:3] for r in documents(60)]
    rows += [(0, "New York City, new york city; the ü\tbig APPLE! " * 12 + prose(rng, "fr", 200), lang) for lang in ("fr", None)]
    got = collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {tuple(r) for r in got} == phrases(rows)
    few = collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 3, 90, 7).collect()
    assert {tuple(r) for r in few} == phrases(rows, 3, 90, 7)


def test_collocations_of_empty_tables_and_clashing_columns(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = documents(60)
    got = collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == phrases(rows)


def trie(rows):
    """Every node of the trie of ``(conv_id, turn, role, text)`` rows, by listing all beginnings."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in sorted(chats.items())}
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = Counter()
    for top, own in members.items():
        under = [n for n in members if n[:len(top)] == top]
        children = [n for n in under if len(n) == len(top) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in under if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in own if chats[c] == top)
        out[own[0], len(top), members[top[:-1]][0] if top else None, len(own), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("shard", [1, 3, 1000])
def test_trie_equals_listed_beginnings(spark, shard):
    rng = random.Random(shard)
    # Made-up chats from few different turns, so that beginnings and whole chats repeat.
    rows = [(c, t, rng.choice(["user", "assistant"]) if t else "user", rng.choice(["", "hi", "hello there", "ü"]))
            for c in range(90) for t in range(rng.randrange(1, 5))]
    rows += [(c, 0, "user", "hi") for c in range(200, 260)]
    rows += [(300, None, None, None), (300, 0, None, "x"), (300, 0, None, "x"), (301, 5, "tool", "y" * 50_000), (-4, 1, "a b", "c")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = Counter(tuple(r) for r in conversation_trie(gather_turns(frame), shard).collect())
    assert got == trie(rows)


def test_trie_of_no_conversations_and_of_one_without_turns(spark):
    turns = "conv_id long, turns array<struct<key: string, chars: long>>, depth string"
    assert conversation_trie(spark.createDataFrame([], turns)).collect() == []
    got = conversation_trie(spark.createDataFrame([(5, [], "x")], turns)).collect()
    assert [tuple(r) for r in got] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
