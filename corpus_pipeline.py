"""From raw documents to token ids: five stages, each a table that the next one reads.

Stages need the columns ``doc_id, text, lang, source``. Any other column comes through unchanged,
whatever its name. An empty table gives an empty one. Repeated rows are repeated documents until the
near-duplicate stage keeps one of each group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import near_duplicates
from tessera.llm.kept import kept
from tessera.llm.language_id import fit_languages, predict_languages
from tessera.llm.mixing import sample_to_targets
from tessera.llm.piece_transducer import encode_documents, load_transducer
from tessera.llm.quality import score_quality


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` as the columns that a stage works on, and the others in one struct ``rest``, where no
    name can clash with the stage's own."""
    return docs.select("text", *used, F.struct("*").dropFields("text").alias("rest"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language is a mere guess.

    Where no row names its language, nothing can be learned, and only texts without letters go.
    """
    model = fit_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(_packed(docs), model)
    return _unpacked(found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.3)), docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the quality scorer takes for junk, and null and blank ones."""
    return _unpacked(score_quality(_packed(docs)).where("keep"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that near-duplicate links connect, keep the one with the smallest id.

    Rows that repeat both id and text are one document; different texts under one id stay.
    """
    first = near_duplicates(docs.select("doc_id", "text")).where(F.col("class_id").eqNullSafe(F.col("doc_id")))
    chosen = first.select(F.col("doc_id").alias("chosen")).distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    rows = _packed(docs, "doc_id").join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    return _unpacked(rows.withColumn("copy", F.row_number().over(same)).where("copy = 1"), docs.columns)


def sample_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn for the target mix, each as often as it was drawn; about as many tokens as before."""
    drawn = sample_to_targets(_packed(docs, "doc_id", "source", "lang")).where("copies > 0")
    return _unpacked(drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, load_transducer(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", sample_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
