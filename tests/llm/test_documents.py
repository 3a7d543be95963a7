"""Operators that judge, fingerprint, group or sample documents, against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest
from odd_rows import SCHEMA, documents, prose
from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.llm.fingerprints import fingerprint, likeness
from tessera.llm.graph import components
from tessera.llm.jaccard_join import near_duplicates
from tessera.llm.language_id import fit_languages, predict_languages
from tessera.llm.mixing import sample_to_targets
from tessera.llm.quality import estimate_accuracies, score_quality, vote


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_groups(rows, similarity=0.8):
    """``(doc_id, class_id, n_links)`` of all rows, by comparing every pair."""
    sets = [shingles(r[1]) for r in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for r, c in zip(rows, label, strict=True):
        least[c] = min((x for x in (least.get(c), r[0]) if x is not None), default=None)
    return Counter((r[0], least[c], n) for r, c, n in zip(rows, label, links, strict=True))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [r[:2] for r in documents(40)]
    # Chains of edits around the threshold, and many copies that differ in one word.
    for start in range(3):
        words = prose(rng, "en", 90).split()
        for step in range(12):
            rows.append((1000 + start * 100 + step, " ".join(words)))
            words[rng.randrange(90)] = f"edit{step}"
            words[rng.randrange(90)] = f"more{step}"
    base = prose(rng, "de", 200)
    rows += [(2000 + i, f"{base} {i}") for i in range(150)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket=16, tile=32).collect()
    assert Counter(map(tuple, got)) == brute_force_groups(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_hubs_and_loops(spark):
    number = random.Random(1).sample(range(10**9), 1000)
    edges = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 700)] + [(900, 900), (800, 799), (800, 799)]
    rows = [(number[a], number[b]) for a, b in edges] + [(None, 3), (4, None)]
    got = dict(map(tuple, components(spark.createDataFrame(rows, "x long, y long"), "x", "y").collect()))
    parts = [range(201), range(500, 700), [900], [799, 800]]
    assert got == {number[i]: min(number[j] for j in part) for part in parts for i in part}


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        other = words[:300 - 7 * i] + [f"v{rng.randrange(5000)}" for _ in range(7 * i)]
        rows.append((" ".join(words), " ".join(other)))
    found = spark.createDataFrame(rows, "a string, b string").select("*", likeness(
        fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = []
    for r in found:
        a, b = shingles(r["a"]), shingles(r["b"])
        errors.append(r["near"] - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.03


def test_fingerprints_of_odd_texts(docs):
    rows = docs.select("text", fingerprint(F.col("text")).alias("f")).collect()
    of = {}
    for r in rows:
        assert len(r["f"]) == 256
        assert of.setdefault((r["text"] or "").strip(), r["f"]) == r["f"]


def test_language_on_held_out_texts(docs):
    train = docs.where("doc_id % 4 <> 2 or doc_id is null")
    rng = random.Random(99)
    fresh = docs.sparkSession.createDataFrame(
        [(i, prose(rng, lang, 30), lang, None, "x", "y", "z") for i in range(20) for lang in ("en", "de", "fr", "es")],
        SCHEMA)
    found = predict_languages(fresh, fit_languages(train))
    assert found.columns == ["lang_pred", "score", "doc_id", "text", "lang", "source", "label", "tokens"]
    assert found.where("lang_pred = lang").count() >= 78
    assert found.where("score between 0 and 1").count() == 80


def test_language_of_odd_texts_and_without_examples(docs):
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, fit_languages(docs)).collect()}
    for text in (None, "", " \n\t ", "12 % 34"):
        assert got[text] == ("und", 0.0)
    unlearned = predict_languages(docs, fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in unlearned.select("lang_pred").distinct().collect()} == {"und"}


def test_labeller_accuracies_are_found_without_labels():
    rng = random.Random(4)
    right, counts = [0.9, 0.8, 0.7, 0.85], Counter()
    for _ in range(20_000):
        good = rng.random() < 0.8
        counts[tuple((1 if good else -1) if rng.random() < p or good else 1 for p in right)] += 1
    patterns = list(counts)
    table, _ = estimate_accuracies(np.array(patterns), np.array([counts[p] for p in patterns], float))
    assert all(abs(table[k, 0, 0] - p) < 0.05 for k, p in enumerate(right))


@pytest.mark.parametrize("clean", [200, 1000, 5000])
def test_a_clean_source_that_one_labeller_always_calls_bad_stays_good(clean):
    # Made-up counts: prose, two kinds of junk that several labellers see, and a source of lists.
    votes = {(1, 1, 1, 1, 1, 1, 1): 9000, (-1, 1, 1, -1, 1, 1, -1): 350, (-1, -1, 1, 1, 0, 1, -1): 250,
             (1, 1, -1, 1, -1, 1, 1): 100, (1, 1, -1, 1, -1, -1, 1): 50, (1, 1, 1, 1, 1, -1, 1): clean}
    _, good = estimate_accuracies(np.array(list(votes)), np.array(list(votes.values()), float))
    assert (good > 0.9).tolist() == [True, False, False, False, False, True]
    assert (good[1:5] < 0.1).all()


def test_quality_parts_prose_from_junk(spark):
    rng = random.Random(5)
    good = [(i, prose(rng, "en", 80), 1) for i in range(150)]
    junk = [(1000 + i, "".join(rng.choice("#$%&@!*<>{}|~^ab ") for _ in range(300)), 0) for i in range(30)]
    junk += [(2000 + i, " ".join([rng.choice(["BUY", "NOW", "WIN"])] * 80), 0) for i in range(30)]
    rows = spark.createDataFrame(good + junk + [(1, None, 0), (2, "", 0), (3, "  ", 0)],
                                 "doc_id long, text string, quality int")
    found = score_quality(rows.withColumnRenamed("quality", "truth")).collect()
    assert sum(r["keep"] == bool(r["truth"]) for r in found) >= 0.97 * len(found)
    assert {(r["quality"], r["keep"]) for r in found if not (r["text"] or "").strip()} == {(0.0, False)}


def test_quality_of_one_kind_and_of_an_empty_table(docs):
    assert vote(None) == vote(" ") == [0] * 7
    assert score_quality(docs.limit(0)).collect() == []
    only_prose = score_quality(docs.where("doc_id < 20"))
    assert only_prose.where("not keep").count() == 0


def test_mixing_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, "en", 50), "en" if rng.random() < 0.8 else "fr", "web" if rng.random() < 0.7 else "books")
            for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    share = lambda column, values: spark.createDataFrame(values, f"{column} string, share double")
    targets = {"source": share("source", [("web", 0.5), ("books", 0.5)]),
               "lang": share("lang", [("en", 0.6), ("fr", 0.4)])}
    found = sample_to_targets(table, targets=targets).where("sampled")
    mixed = F.sum(F.col("tokens") * F.col("copies"))
    total = found.agg(mixed).first()[0]
    for column, target in targets.items():
        got = dict(map(tuple, found.groupBy(column).agg(mixed / total).collect()))
        assert all(abs(got[r[0]] - r[1]) < 0.03 for r in target.collect())
    again = sample_to_targets(table, targets=targets).where("sampled").select("doc_id")
    assert again.exceptAll(found.select("doc_id")).isEmpty()


@pytest.mark.parametrize("small", [0, 50_000])
def test_raking_meets_a_target_far_from_the_present_share(spark, monkeypatch, small):
    monkeypatch.setattr(mixing, "_SMALL", small)
    cells = spark.createDataFrame(
        [("web", "en", "prose", 90_000), ("web", "fr", "prose", 9_000), ("rare", "en", "prose", 900),
         ("rare", "fr", "legal", 100), ("none", "en", "prose", 0)],
        "source string, lang string, topic string, tokens long")
    targets = {"source": {"web": 0.8, "rare": 0.2}, "lang": {"en": 0.7, "fr": 0.3}}
    frames = {m: spark.createDataFrame(list(t.items()), f"{m} string, share double") for m, t in targets.items()}
    found = mixing.rake(cells, frames).collect()
    total = sum(r["tokens"] * r["ratio"] for r in found)
    for margin, target in targets.items():
        for value, share in target.items():
            got = sum(r["tokens"] * r["ratio"] for r in found if r[margin] == value) / total
            assert got == pytest.approx(share, rel=0.011)


def test_raking_refuses_targets_that_cannot_be_met(spark):
    cells = spark.createDataFrame([("web", "prose", 900), ("rare", "prose", 50), ("rare", "legal", 50)],
                                  "source string, topic string, tokens long")
    source = spark.createDataFrame([("web", 0.8), ("rare", 0.2)], "source string, share double")
    # All legal texts are from the rare source, so they can't be more than it.
    for value, reason in (("legal", "contradict"), ("listing", "listing")):
        topic = spark.createDataFrame([(value, 0.5), ("prose", 0.5)], "topic string, share double")
        with pytest.raises(mixing.UnmetTargetsError, match=reason):
            mixing.rake(cells, {"source": source, "topic": topic})


def test_mixing_of_odd_rows(docs):
    found = sample_to_targets(docs)
    assert found.count() == docs.count()
    assert found.where("(text is null or trim(text) = '') and (sampled or tokens > 0)").isEmpty()
    assert found.where("probability not between 0 and 1").isEmpty()
    assert sample_to_targets(docs.limit(0)).collect() == []
