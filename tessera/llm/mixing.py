"""Sampling a corpus so that its tokens meet target shares by source, language and topic.

Token counts per cell (source, language, topic) are raked: scaled to the target of each
margin in turn until all fit. The ratio of raked to actual tokens says how often a document of
the cell is expected in the mix: common cells are thinned out, scarce ones repeated. Documents
only pass through DataFrame operations; so do the cells, unless there are few enough to be raked
in one process.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.kept import kept

MARGINS = ("source", "lang", "topic")
#: Cells up to this number, with names of bounded length, are raked in one process and sent to every task.
_SMALL = 50_000


class UnmetTargetsError(ValueError):
    """No weights of the cells give the target shares."""


def topic_of(text: Column) -> Column:
    """Coarse topic by typical content: legal, listing, contact or, failing these, prose."""
    return (F.when(F.contains(text, F.lit("icensed under")), "legal")
            .when(F.contains(text, F.lit(" | ")), "listing")
            .when(text.rlike(r"\w@\w"), "contact").otherwise("prose"))


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares proportional to the present ones raised to ``power``: 1 keeps them, 0
    makes all values of the margin equal."""
    now = cells.where("tokens > 0").groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("p"))
    whole = now.agg(F.sum("p")).first()[0] or 1.0
    return now.select(margin, (F.col("p") / whole).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """``cells`` with ``ratio``, by which to weight the tokens of each cell.

    ``targets`` maps a margin to its ``share`` per value; cells of values without a target
    get nothing and are left out. Fitting goes on until every margin is within ``tolerance``
    of its shares, however far that moves a rare cell. Targets that no weights can meet
    raise an ``UnmetTargetsError``: a value without tokens, or shares that contradict one another.
    """
    spark, shares = cells.sparkSession, [f"share_{m}" for m in targets]
    now = cells.where("tokens > 0")
    total = now.agg(F.sum("tokens")).first()[0]
    wanted = {m: t.where("share > 0").select(m, F.col("share").alias(f"share_{m}")) for m, t in targets.items()}
    for margin, target in wanted.items():
        now = now.join(target, margin)
    now = kept(now.select(*cells.columns, *shares, F.lit(1.0).alias("ratio")), "raking")
    if not total:
        return now.drop(*shares)
    for margin, target in wanted.items():
        absent = target.join(now, margin, "left_anti").first()
        if absent:
            raise UnmetTargetsError(f"target for {margin} {absent[0]!r} can't be met: it has no tokens to weight")
    if _is_small(now):
        table = now.toArrow()
        ratio, gap = _raked([table[m].to_numpy() for m in targets], [table[s].to_numpy() for s in shares],
                            table["tokens"].to_numpy(), total, tolerance)
        now = spark.createDataFrame(table.set_column(table.schema.get_field_index("ratio"), "ratio", pa.array(ratio)))
    else:
        gap, growth = 1.0, 1.0
        while _goes_on(gap, growth, tolerance):
            now = now.withColumns({"gap": F.lit(0.0), "growth": F.lit(1.0)})
            for margin in targets:
                sums = now.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("ratio")).alias("have"))
                f = F.col(f"share_{margin}") * total / F.col("have")
                # Written at each step, so that plans stay short.
                now = kept(now.join(sums, margin).select(
                    *cells.columns, *shares, (F.col("ratio") * f).alias("ratio"),
                    (F.col("gap") + F.abs(f - 1)).alias("gap"), (F.col("growth") * f).alias("growth")), "raking")
            gap, growth = now.agg(F.max("gap"), F.max("growth") - 1).first()
    if gap > tolerance:
        raise UnmetTargetsError(
            f"targets for {', '.join(targets)} contradict one another: shares stay up to {gap:.1%} off")
    return now.select(*cells.columns, "ratio")


def _is_small(cells: DataFrame) -> bool:
    """Whether a single process can hold the cells."""
    names = [m for m in MARGINS if m in cells.columns]
    n, widest = cells.agg(F.count("*"), F.max(F.length(F.concat(*names)))).first()
    return n <= _SMALL and (widest or 0) <= 1000


def _goes_on(gap: float, growth: float, tolerance: float) -> bool:
    """Whether another pass can help. While targets can still be met, the cells that lack
    tokens grow on each pass; where none does, the same gaps would come back for ever."""
    return gap > tolerance and growth > 1e-4 * gap


def _raked(values: list[np.ndarray], shares: list[np.ndarray], tokens: np.ndarray, total: int,
           tolerance: float) -> tuple[np.ndarray, float]:
    """Ratio per cell and the largest gap left, from each margin's value and share per cell."""
    keys = [np.unique(v.astype(str), return_inverse=True)[1] for v in values]
    ratio, gap, growth = np.ones(len(tokens)), 1.0, 1.0
    while _goes_on(gap, growth, tolerance):
        gaps, grown = np.zeros(len(tokens)), np.ones(len(tokens))
        for key, share in zip(keys, shares, strict=True):
            f = share * total / np.bincount(key, tokens * ratio)[key]
            ratio, gaps, grown = ratio * f, gaps + np.abs(f - 1), grown * f
        gap, growth = gaps.max(), grown.max() - 1
    return ratio, float(gap)


def rake_flattened(cells: DataFrame, power: float) -> DataFrame:
    """``cells`` raked to margins flattened by ``power``.

    Margins flattened one by one can contradict one another, as when a source and a language
    only occur together. Then the power goes half the way to 1 until they fit, with a warning;
    at 1 they are the present shares, which always fit.
    """
    while True:
        try:
            return rake(cells, {m: kept(tempered_targets(cells, m, power), "mixing-targets") for m in MARGINS})
        except UnmetTargetsError as error:
            gentler = (1 + power) / 2
            warnings.warn(f"power {power:g} gives way to {gentler:g}: {error}", stacklevel=2)
            power = gentler


def sample_to_targets(docs: DataFrame, power: float = 0.5, seed: int = 1,
                      targets: Mapping[str, DataFrame] | None = None, budget: int | None = None) -> DataFrame:
    """``docs`` with ``topic, tokens, weight, probability, sampled`` and ``copies`` added.

    Tokens are runs of non-blank characters. Without ``targets`` each margin is flattened by
    ``power``. The mix holds about ``budget`` tokens, by default as many as ``docs``. ``weight`` is
    how many copies of a document the mix should hold on average, and ``copies`` how many it
    does hold: the whole part of the weight, and one more if a hash of id and text falls within the
    rest, which gives the same mix on every run. So the expected shares of the mix are the raked ones, and a
    scarce cell is repeated instead of shrinking all others. ``probability`` is the chance of at
    least one copy and ``sampled`` tells whether there is one. A null
    source or language is the value ``unknown``; null and blank texts have no tokens and
    are never sampled. Columns of ``docs`` with the added names are replaced.
    """
    added = ("topic", "tokens", "weight", "probability", "sampled", "copies")
    rows = docs.drop(*added)
    keys = {m: F.coalesce(topic_of(F.col("text")) if m == "topic" else F.col(m), F.lit("unknown"))
            for m in MARGINS}
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    cells = (rows.select(*(c.alias(m) for m, c in keys.items()), tokens.alias("tokens"))
             .groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    cells = kept(cells, "mixing-cells")
    raked = rake(cells, targets) if targets else rake_flattened(cells, power)
    whole = raked.agg(F.sum(F.col("tokens") * F.col("ratio"))).first()[0]
    scale = budget / whole if budget is not None and whole else 1.0
    ratios = raked.select(F.struct(*(F.col(m) for m in MARGINS)).alias("cell"), (F.col("ratio") * scale).alias("weight"))
    if _is_small(raked):
        ratios = F.broadcast(ratios)
    u = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    # The caller's columns go along in one struct, out of the way of those used here.
    wide = rows.select(F.struct("*").alias("row"), F.struct(*(c.alias(m) for m, c in keys.items())).alias("cell"),
                       tokens.alias("tokens"), u.alias("u"))
    weight = F.when(F.col("tokens") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    drawn = wide.join(ratios, "cell", "left").withColumn("weight", weight).withColumn(
        "copies", F.floor(F.col("weight") + 1 - F.col("u")).cast("long"))
    return drawn.select("row.*", F.col("cell.topic").alias("topic"), "tokens", "weight",
                        F.least("weight", F.lit(1.0)).alias("probability"), (F.col("copies") > 0).alias("sampled"), "copies")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, chance and copies in the mix of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return sample_to_targets(docs.select("doc_id", "text", "source", "lang")).drop("text")
