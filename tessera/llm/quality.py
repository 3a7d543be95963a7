"""Document quality from overlapping heuristics whose accuracies are estimated, not set.

Heuristic labellers vote good, bad or nothing on each text. Expectation-maximisation over
the counts of vote patterns estimates how often each labeller is right, without any true
label. The posteriors then teach a linear scorer on hashed character n-grams, which judges
every text, also where no labeller speaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.kept import kept
from tessera.llm.text_features import code_points, hashed_ngrams
from tessera.shipping import ship

LABELLERS = ("symbols", "capitals", "stutter", "bars", "variety", "sentences", "marked_words")
DIMS = 1024
#: Variety is measured over windows of at most this many words, since long texts repeat words anyway.
WINDOW = 2000
#: Character classes of the scorer: it sees the shape of a text, not its words.
_SPACE, _LOWER, _UPPER, _DIGIT, _STOP = range(1, 6)


def _shape(codes: np.ndarray) -> np.ndarray:
    """Character class of each code point; signs other than full stops stay themselves."""
    low = (codes >= 97) & (codes <= 122) | (codes >= 0xDF) & (codes != 0xF7)
    up = (codes >= 65) & (codes <= 90) | (codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7)
    out = np.where(low, _LOWER, codes + 16)
    out[up] = _UPPER
    out[codes <= 32] = _SPACE
    out[(codes >= 48) & (codes <= 57)] = _DIGIT
    out[(codes == 44) | (codes == 46)] = _STOP
    return out


def vote(text: str | None) -> list[int]:
    """Votes of the labellers: 1 good, -1 bad, 0 silent. All are silent on a blank text."""
    words = (text or "").split()
    if not words:
        return [0] * len(LABELLERS)
    shape = _shape(code_points(text))
    size, n = len(shape), len(words)
    letters = np.count_nonzero((shape == _LOWER) | (shape == _UPPER))
    sign = shape > 16
    symbols = np.count_nonzero(sign) / size
    marked = np.count_nonzero(sign[1:] & ~sign[:-1]) / n
    capitals = np.count_nonzero(shape == _UPPER) / max(letters, 1)
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    bars = text.count("|") / n
    # Windows of about equal length that cover the whole text.
    cuts = [n * i // -(-n // WINDOW) for i in range(-(-n // WINDOW) + 1)]
    variety = sum(len(set(words[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)) / n
    stops = text.count(". ") + text.count(".\n") + text.endswith((".", "!", "?"))

    def between(value: float, good: float, bad: float) -> int:
        """1 up to ``good``, -1 from ``bad`` on, silent between."""
        return 1 if value <= good else -1 if value >= bad else 0

    # Shares of a few words say little, so the alarms that need many words stay off there.
    return [
        between(symbols, 0.04, 0.07),
        between(capitals, 0.3, 0.5) if letters >= 20 else 1,
        between(repeats, 0.1, 0.2) if n >= 10 else 1,
        between(bars, 0.05, 0.2) if n >= 10 else 1,
        between(1 - variety, 0.75, 0.85) if n >= 50 else 1,
        between(n / max(stops, 1), 100, 200),
        between(marked, 0.15, 0.3) if n >= 10 else 1,
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, passes: int = 200,
                        false_alarms: float = 0.0005, prior_rows: float = 3000.0) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeller casts each vote on bad and on good texts, and the chance of
    good for each pattern.

    Labellers are taken as independent given the truth. Silence counts as a vote: a labeller
    that speaks up against bad texts only tells something by its silence too. The estimate
    starts from the belief that two votes of bad outweigh any number of votes for good, while
    a single one may be a mistake. How many good texts a labeller calls bad is
    estimated too, so a clean source that one labeller misjudges counts as its error.
    ``prior_rows`` good texts with a share of ``false_alarms`` are added to the count, so that
    a few texts of a rare kind of junk don't count as errors; many texts outweigh them. The first result is indexed by labeller, class
    (bad, good) and vote (bad, silent, good).
    """
    good = np.where((patterns == -1).sum(1) > 1, 0.1, 0.9)
    votes = patterns[:, :, None] == np.array([-1, 0, 1])
    table = np.zeros((patterns.shape[1], 2, 3))
    for _ in range(passes):
        for c, weight in enumerate((counts * (1 - good), counts * good)):
            table[:, c] = np.einsum("p,plv->lv", weight, votes) + 0.5
        table[:, 1] += prior_rows * np.array([false_alarms, 0, 1 - false_alarms])
        share = np.log(table / table.sum(2, keepdims=True))
        z = (np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
             + np.einsum("plv,lv->p", votes, share[:, 1] - share[:, 0]))
        new = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < 1e-6:
            break
    return table / table.sum(2, keepdims=True), good


def _vector(text: str | None) -> np.ndarray:
    return hashed_ngrams(_shape(code_points(text or "")), DIMS, (1, 2, 3)) + _stutter(text)


def _stutter(text: str | None) -> np.ndarray:
    """One more feature, in bucket 0: the share of words that repeat the word before."""
    words = (text or "").split()
    out = np.zeros(DIMS)
    out[0] = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    return out


def score_quality(docs: DataFrame, fit_rows: int = 4000, threshold: float = 0.5,
                  columns: list[str] | None = None) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``keep`` in front of its other columns, or of
    those named by ``columns``.

    Vote patterns are counted over all texts. The scorer is fitted on about ``fit_rows``
    different texts, half of them from each class as far as it has enough, chosen by a hash and
    weighted by their posterior. It is applied to all whole texts. A null or blank text has quality 0 and is not kept. If the labellers see one class
    only, nothing can be learned and every other text is kept with quality 1. Columns of
    ``docs`` named ``quality`` or ``keep`` are replaced.
    """
    ship(docs.sparkSession)
    count = len(LABELLERS)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), batch.column("h")], ["votes", "h"])

    texts = docs.select("text", F.xxhash64("text").alias("h")).where(F.length(F.trim("text")) > 0)
    # At most 3 to the number of labellers patterns.
    rows = texts.mapInArrow(votes, "votes array<int>, h long").groupBy("votes").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("h").alias("texts")).collect()
    patterns = np.array([r["votes"] for r in rows]).reshape(-1, count)
    counts, different = (np.array([r[c] for r in rows], float) for c in ("rows", "texts"))
    _, good = estimate_accuracies(patterns, counts)
    posterior = {tuple(p): g for p, g in zip(patterns.tolist(), good, strict=True)}
    weights, bias = np.zeros(DIMS), 40.0
    if len(good) and good.min() < 0.5 < good.max():
        # Copies of a text share its hash, so shares go by different texts. A class with few is taken whole.
        share = {c: min(1.0, fit_rows / 2 / max(different[(good >= 0.5) == c].sum(), 1)) for c in (False, True)}

        def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for text, u in zip(*(batch.column(c).to_pylist() for c in ("text", "u")), strict=True):
                    p = posterior[tuple(vote(text))]
                    if u < share[p >= 0.5]:
                        found.append((p, _vector(text)))
                yield pa.record_batch([pa.array([p for p, _ in found], pa.float64()),
                                       pa.array([x for _, x in found], pa.list_(pa.float64()))],
                                      ["p", "x"])

        u = F.pmod("h", F.lit(1 << 52)) / float(1 << 52)
        data = kept(texts.withColumn("u", u).where(F.col("u") < max(share.values()))
                    .groupBy("h", "u").agg(F.first("text").alias("text"))
                    .mapInArrow(taught, "p double, x array<double>")
                    .select(array_to_vector("x").alias("features"), "p",
                            F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
                    .withColumn("w", F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")))
                    .where("w > 0.001"), "quality-examples")
        fitted = LogisticRegression(maxIter=25, regParam=1e-5, weightCol="w").fit(data)
        weights, bias = fitted.coefficients.toArray(), fitted.intercept

    rest = docs.drop("quality", "keep")
    names = rest.columns if columns is None else columns
    schema = T.StructType([T.StructField("quality", T.DoubleType()), T.StructField("keep", T.BooleanType()),
                           *(rest.schema[n] for n in names)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = np.array([weights @ _vector(t) + bias if t and not t.isspace() else -np.inf
                          for t in batch.column("text").to_pylist()], float)
            q = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            q[np.isneginf(z)] = 0
            yield pa.record_batch([pa.array(q), pa.array(q >= threshold), *(batch.column(c) for c in names)],
                                  ["quality", "keep", *names])

    return rest.mapInArrow(score, schema)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and the decision to keep it for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_quality(docs.select("doc_id", "text"), columns=["doc_id"]).select(
        "doc_id", "quality", "keep")
