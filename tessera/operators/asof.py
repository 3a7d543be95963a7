"""As-of join within a key: for each request the last row of its own key up to a time.

Rows and requests of a key are sorted together, and the last row is carried forward over the
requests. A busy key does not end in one task: the time axis is cut into spans, each key and
span is a group of its own, and the last row of each span is carried over to later ones. Spans
hold about equally many rows of all keys together, so they are short where rows are dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = 256


def last_within_key(rows: DataFrame, requests: DataFrame, key: list[str], time: str, at: str,
                    spans: int = SPANS) -> DataFrame:
    """``requests`` with the columns of the last of ``rows`` that has their ``key`` and a ``time`` up
    to ``at``; NULL where there is none. Of several rows at one time, any may be taken. Requests with
    a null key or time find nothing. ``key`` columns have the same names on both sides, and no
    other column of one side has a name of the other."""
    rows = rows.where(F.col(time).isNotNull())
    cuts = rows.select(F.percentile_approx(time_number(time), [i / spans for i in range(1, spans)])).first()[0]
    cuts = sorted(set(cuts or []))

    def span(column: str):
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= time_number(column))) if cuts else F.lit(0)

    usable = F.col(at).isNotNull()
    for column in key:
        usable = usable & F.col(column).isNotNull()
    own = [c for c in rows.columns if c not in key]
    held = rows.select(*key, span(time).alias("_span"), F.col(time).alias("_t"), F.lit(0).alias("_side"),
                       F.struct(*own).alias("_row"))
    asked = requests.where(usable).select(*key, span(at).alias("_span"), F.col(at).alias("_t"), F.lit(1).alias("_side"),
                                          F.struct(*[c for c in requests.columns if c not in key]).alias("_request"))
    # One row per key and span; the window over them sees at most ``spans`` rows of a key.
    before = Window.partitionBy(*key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ends = held.groupBy(*key, "_span").agg(F.max_by("_row", "_t").alias("_end"))
    places = ends.unionByName(asked.select(*key, "_span").distinct(), allowMissingColumns=True).groupBy(*key, "_span").agg(
        F.first("_end", ignorenulls=True).alias("_end"))
    carried = places.withColumn("_row", F.last("_end", ignorenulls=True).over(before)).where("_row is not null").select(
        *key, "_span", F.lit(None).cast(held.schema["_t"].dataType).alias("_t"), F.lit(0).alias("_side"), "_row")
    upto = Window.partitionBy(*key, "_span").orderBy(F.asc_nulls_first("_t"), "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = held.unionByName(carried).unionByName(asked, allowMissingColumns=True).withColumn(
        "_found", F.last("_row", ignorenulls=True).over(upto)).where("_side = 1")
    return found.select(*key, "_request.*", "_found.*").unionByName(requests.where(~usable), allowMissingColumns=True)


def time_number(column: str):
    """Microseconds of a timestamp without zone, or the number itself in any other unit."""
    return F.unix_micros(F.col(column).cast("timestamp"))
