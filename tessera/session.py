"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    (a local session) a fresh folder under the system temp directory is taken.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python inside tasks (Arrow batch functions, grouped maps)
    call this first; the package is zipped once per Spark context and added
    with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    shared = checkpoint_dir(spark)
    if shared.startswith("file:"):
        shared = shared[len("file:"):]
    if "://" not in shared and os.path.isdir(shared):
        out_dir = tempfile.mkdtemp(prefix="tessera-pkg-", dir=shared)
    else:
        # The zip is only the source addPyFile uploads from; Spark serves it to executors.
        out_dir = tempfile.mkdtemp(prefix="tessera-pkg-")
    zip_path = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(ident)


# Logical operators after which a plan already has shuffle-sized partitions.
_SHUFFLING_NODES = ("Join", "Aggregate", "Repartition", "RepartitionByExpression", "Window", "Sort",
                    "Deduplicate", "Distinct", "Expand")


def _has_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        node = line.lstrip(" :+-").split(" ", 1)[0]
        if node in _SHUFFLING_NODES:
            return True
    return False


def spread(df, min_partitions: int | None = None):
    """Round-robin rows over at least ``min_partitions`` partitions (default:
    the cluster's parallelism) when a plain scan yields fewer, so CPU-heavy
    Python work on a small table still uses every core.

    Plans that already shuffle are returned as they are; only scan-only plans
    are asked for their partition count, which runs no job.
    """
    if _has_shuffle(df):
        return df
    sc = df.sparkSession.sparkContext
    want = min_partitions or sc.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def deal(rows, source=None):
    """Deal ``rows`` out evenly, for work that takes long per row however small the row.

    Partitions of files are cut by bytes: one can hold hundreds of thousands of
    small images, or nothing, as a Parquet row group is never cut. ``source`` is
    the table that ``rows`` were picked from; with its partitions grows the
    number of tasks.
    """
    source, spark = rows if source is None else source, rows.sparkSession
    have = int(spark.conf.get("spark.sql.shuffle.partitions")) if _has_shuffle(source) else source.rdd.getNumPartitions()
    return rows.repartition(4 * max(have, spark.sparkContext.defaultParallelism))
