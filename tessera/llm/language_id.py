"""Language identification in two steps: the family first, then the language within it.

A multinomial logistic model names the family. Closely related languages are then told
apart by one linear support vector machine per pair, each of which casts a vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.kept import kept
from tessera.llm.text_features import code_points, hashed_ngrams, letters_only
from tessera.shipping import ship

#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
DIMS = 2048
ORDERS = (1, 2, 3)


def family_of(lang: str) -> str:
    code = lang.split("-")[0].lower()
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def _vector(text: str | None) -> np.ndarray | None:
    """Hashed letter n-grams of a whole text, or None if it has no letter."""
    letters = letters_only(code_points(text or ""))
    return hashed_ngrams(letters, DIMS, ORDERS) if len(letters) else None


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            vectors = [_vector(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("lang"), pa.array(vectors, pa.list_(pa.float64()))],
                                  ["lang", "x"])


class LanguageModel:
    """Weights of both steps; small, and sent along with the tasks that predict."""

    def __init__(self) -> None:
        self.families: dict[str, list[str]] = {}
        self.first: tuple[np.ndarray, np.ndarray] | None = None
        self.pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` for a text without a letter."""
        x = _vector(text)
        if x is None or not self.families:
            return "und", 0.0
        names = list(self.families)
        share = np.ones(1)
        if self.first:
            weights, bias = self.first
            z = weights @ x + bias
            share = np.exp(z - z.max())
            share /= share.sum()
        best = int(share.argmax())
        langs = self.families[names[best]]
        votes = dict.fromkeys(langs, 0.0)
        for (a, b), (weights, bias) in self.pairs.items():
            if a in votes:
                sure = 1 / (1 + np.exp(-np.clip(4 * (weights @ x + bias), -30, 30)))
                votes[a] += 1 - sure
                votes[b] += sure
        lang = max(langs, key=votes.get)
        return lang, float(share[best] * (votes[lang] / (len(langs) - 1) if len(langs) > 1 else 1))


def fit_languages(labelled: DataFrame, fit_rows: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null or has no letter are skipped.

    Each language is fitted on about ``fit_rows`` of its different texts, chosen by a hash of
    the text, and on all of them if there are fewer. Without a labelled row nothing is learned.
    """
    ship(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = {r["lang"]: max(r["n"], 1) for r in rows.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    wanted = F.lit(0)
    for lang, n in counts.items():
        wanted = F.when(F.col("lang") == lang, int(min(1.0, fit_rows / n) * 1_000_000)).otherwise(wanted)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < wanted)
    once = chosen.groupBy("lang", F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"))
    data = kept(once.mapInArrow(_features, "lang string, x array<double>").where("x is not null")
                .select("lang", array_to_vector("x").alias("features")), "language-examples")
    model = LanguageModel()
    for lang in sorted(r["lang"] for r in data.select("lang").distinct().collect()):
        model.families.setdefault(family_of(lang), []).append(lang)
    if len(model.families) > 1:
        fitted = LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial").fit(
            data.select("features", _index("lang", [*model.families.values()]).alias("label")))
        model.first = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    for langs in model.families.values():
        for a, b in combinations(langs, 2):
            fitted = LinearSVC(maxIter=20, regParam=1e-4).fit(
                data.where(F.col("lang").isin(a, b)).select(
                    "features", (F.col("lang") == b).cast("double").alias("label")))
            model.pairs[a, b] = fitted.coefficients.toArray(), fitted.intercept
    return model


def _index(column: str, groups: list[list[str]]) -> Column:
    """Number of the group that holds the column's value."""
    out = F.lit(None).cast("double")
    for i, group in enumerate(groups):
        out = F.when(F.col(column).isin(group), float(i)).otherwise(out)
    return out


def predict_languages(docs: DataFrame, model: LanguageModel,
                      columns: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in front of its other columns,
    or of those named by ``columns``.

    The prediction sees the whole ``text`` and nothing else. Null texts and texts without a
    letter get ``und`` and 0. Columns of ``docs`` with these two names are replaced.
    """
    ship(docs.sparkSession)
    rest = docs.drop("lang_pred", "score")
    names = rest.columns if columns is None else columns
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           *(rest.schema[n] for n in names)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), *(batch.column(c) for c in names)],
                ["lang_pred", "score", *names])

    return rest.mapInArrow(predict, schema)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast(
            "binary")), F.lit(4)) == 2, F.lit(False)).alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    found = predict_languages(docs, model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
