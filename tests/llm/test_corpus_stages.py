"""The stages from raw documents to token ids, each on rows made up for the test."""

import random

import pytest
from odd_rows import SCHEMA, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.mixing import sample_to_targets
from tessera.llm.quality import score_quality, vote

#: Names that the stages use for columns of their own.
CLASHING = ["score", "tokens", "copy", "copies", "chosen", "cell", "row", "u", "rest", "keep", "lang_pred", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(documents(), SCHEMA).drop("label", "tokens", "score")
    return rows.select("*", *(F.concat(F.lit(f"{name} of "), F.col("doc_id")).alias(name) for name in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_whole_rows_whatever_their_columns(spark, docs, name, stage):
    found = stage(spark, docs, "")
    assert found.schema.names == docs.schema.names
    assert found.distinct().exceptAll(docs.distinct()).isEmpty()
    clean = {r["doc_id"] for r in found.where("doc_id < 120").select("doc_id").collect()}
    # Two of the made-up rows repeat others; the mix may thin out any.
    assert len(clean) >= (60 if name == "mixing" else 119)
    if name in ("language", "quality"):
        assert found.where("text is null or trim(text) = ''").isEmpty()
    if name == "near duplicates":
        assert found.where("doc_id = 0").count() == 1
        assert found.where("doc_id = 126").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_of_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").collect() == []


def test_texts_stay_when_no_row_names_its_language(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.keep_known_languages(spark, unnamed, "")
    assert found.count() == docs.where(r"text rlike '\\p{L}'").count() > 120


def test_one_document_of_a_new_source_does_not_shrink_the_mix(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, "en", 20), "en", "web") for i in range(5000)]
    size = lambda r: sample_to_targets(spark.createDataFrame(r, "doc_id long, text string, lang string, source string")
                                       ).agg(F.sum("copies")).first()[0]
    before = size(rows)
    assert before == 5000
    assert abs(size([*rows, (5000, prose(rng, "en", 20), "en", "rare")]) - before) < 50


def test_a_budget_sets_the_size_of_the_mix(spark, docs):
    rows = docs.where("doc_id < 120")
    whole = rows.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    drawn = sample_to_targets(rows, budget=10 * whole).agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0]
    assert drawn == pytest.approx(10 * whole, rel=0.05)


@pytest.mark.parametrize("seed", range(3))
def test_junk_that_comes_as_copies_of_one_text_is_dropped(spark, seed):
    rng = random.Random(seed)
    junk = "".join(rng.choice("#$%&@!*<>{}|~^ab ") for _ in range(300))
    rows = [(i, prose(rng, "en", 60)) for i in range(3000)] + [(10_000 + i, junk) for i in range(5000)]
    found = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("keep").agg(
        F.min("doc_id"), F.max("doc_id"), F.count("*")).collect()
    assert sorted(map(tuple, found)) == [(False, 10_000, 14_999, 5000), (True, 0, 2999, 3000)]


@pytest.mark.parametrize("n", [1990, 2010, 30_000])
def test_a_text_of_few_words_is_seen_at_any_length(n):
    assert vote(" ".join(f"word{i % 100}" for i in range(n)))[4] == -1
