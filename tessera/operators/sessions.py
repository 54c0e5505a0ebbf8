"""Ordered positions and idle-gap sessions per key, without one task per key.

The result worker counts each task's results in arrival order and forgets a
task after a stretch of inactivity. Spark's natural expression of that is a
window partitioned by task, but one task may hold a large share of all rows,
and such a window sends all of them to a single partition.

``sessionize`` splits every key into time buckets no wider than the gap:

1. A window over (key, bucket) numbers rows inside each bucket.
2. A per-(key, bucket) summary (count, first and last time) is small: at
   most one row per key and bucket, independent of volume, and it is
   combined map-side.
3. A window over the summary, partitioned by key, turns it into prefix
   sums: rows before each bucket, whether a session opens at the bucket's
   first event, the session number, and where the open session began.
4. Rows join their bucket's summary and get exact global positions.

The data rows are shuffled once, on (key, bucket); the join back reuses that
partitioning, and only the pre-aggregated summary is shuffled by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def sessionize(events: DataFrame, key: str | Sequence[str], ts: str, tiebreak: Sequence[str],
               gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               key_attributes: DataFrame | None = None) -> DataFrame:
    """Add ``seq``, ``session`` and ``count`` to every event.

    Per key, events are ordered by ``ts`` then ``tiebreak`` (which must make
    the order total). ``seq`` is the 1-based position within the key. A new
    session opens when an event comes more than ``gap_seconds`` after the
    previous one; ``session`` is 1-based and ``count`` is the 1-based position
    within the session. Events with a null ``ts`` are dropped.

    ``key_attributes`` (one row per key) is joined onto the small per-bucket
    summary rather than onto the events, so its columns reach every event
    without a join of raw events on the key alone; keys it lacks are dropped.

    Buckets are never wider than the gap, so no gap can fall inside a bucket:
    a session can only open at a bucket's first event. The per-bucket summary
    is then plain count, min and max, combined map-side before its shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    gap_us = int(gap_seconds) * 1_000_000
    bucket_us = min(int(bucket_seconds), int(gap_seconds)) * 1_000_000

    base = (events.filter(F.col(ts).isNotNull())
            .withColumn("_t", F.unix_micros(F.col(ts)))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long")))

    in_bucket = Window.partitionBy(*_cols(keys), F.col("_b")).orderBy(F.col(ts), *_cols(tiebreak))
    local = base.withColumn("_lp", F.row_number().over(in_bucket))

    summary = (base.groupBy(*keys, "_b")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t")))
    by_key = Window.partitionBy(*_cols(keys)).orderBy("_b")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = (summary
               .withColumn("_cum_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_opens", F.coalesce((F.col("_first_t") - F.lag("_last_t").over(by_key))
                                                > F.lit(gap_us), F.lit(True))))
    summary = (summary
               .withColumn("_session", F.sum(F.col("_opens").cast("long")).over(upto))
               .withColumn("_start", F.last(F.when(F.col("_opens"), F.col("_cum_before") + 1), ignorenulls=True)
                           .over(upto)))
    summary = summary.select(*keys, "_b", "_cum_before", "_session", "_start")
    if key_attributes is not None:
        summary = summary.join(key_attributes, on=keys, how="inner")

    joined = local.join(summary, on=[*keys, "_b"], how="inner")
    seq = F.col("_cum_before") + F.col("_lp")
    out = (joined
           .withColumn("seq", seq.cast("long"))
           .withColumn("session", F.col("_session").cast("int"))
           .withColumn("count", (seq - F.col("_start") + F.lit(1)).cast("long")))
    return out.drop("_t", "_b", "_lp", "_cum_before", "_session", "_start")


def session_totals(events: DataFrame, key: str | Sequence[str], ts: str, gap_seconds: int,
                   counts: dict[str, Column] | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per (key, session) with its first and last time, size and the
    number of events meeting each condition in ``counts``.

    Sessions are runs of buckets, so this needs no per-event order at all:
    events are counted per (key, bucket) with map-side combining, and only
    that summary is windowed by key and summed per session.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = counts or {}
    return sessions_of_buckets(bucket_totals(events, keys, ts, gap_seconds, counts, bucket_seconds), keys, gap_seconds,
                               list(counts))


def bucket_totals(events: DataFrame, keys: list[str], ts: str, gap_seconds: int, counts: dict[str, Column],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events per key and time bucket, with the bucket's first and last time."""
    bucket_us = min(int(bucket_seconds), int(gap_seconds)) * 1_000_000
    base = (events.filter(F.col(ts).isNotNull())
            .withColumn("_t", F.unix_micros(F.col(ts)))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long")))
    return (base.groupBy(*keys, "_b")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"),
                 *[F.count_if(cond).alias(name) for name, cond in counts.items()]))


def sessions_of_buckets(buckets: DataFrame, keys: list[str], gap_seconds: int, counts: list[str]) -> DataFrame:
    """Sessions from bucket totals; a key and bucket may have several rows, as
    when totals of separate batches are put together."""
    summary = (buckets.groupBy(*keys, "_b")
               .agg(F.sum("_n").alias("_n"), F.min("_first_t").alias("_first_t"), F.max("_last_t").alias("_last_t"),
                    *[F.sum(name).alias(name) for name in counts]))
    by_key = Window.partitionBy(*_cols(keys)).orderBy("_b")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_us = int(gap_seconds) * 1_000_000
    opens = F.coalesce((F.col("_first_t") - F.lag("_last_t").over(by_key)) > F.lit(gap_us), F.lit(True))
    summary = summary.withColumn("_opens", opens)
    summary = summary.withColumn("session", F.sum(F.col("_opens").cast("long")).over(upto).cast("int"))
    return (summary.groupBy(*keys, "session")
            .agg(F.timestamp_micros(F.min("_first_t")).alias("first_arrived_at"),
                 F.timestamp_micros(F.max("_last_t")).alias("last_arrived_at"),
                 F.sum("_n").alias("n_results"),
                 *[F.sum(name).alias(name) for name in counts]))
