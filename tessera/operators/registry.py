"""The model registry: per-architecture config and the trainer's checks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only architecture the trainer can build.
SUPPORTED_ARCHITECTURES = ("xception",)

PARSED_CONFIG = T.StructType([
    T.StructField("architecture", T.StringType()),
    T.StructField("has_config", T.BooleanType()),
    T.StructField("has_model_file", T.BooleanType()),
    T.StructField("config_ok", T.BooleanType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("input_size", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])


def _parse_yaml(text):
    import yaml
    try:
        doc = yaml.safe_load(text)
    except Exception:
        return False, None
    return True, doc


def _get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def _as_int(v):
    return int(v) if isinstance(v, int) and not isinstance(v, bool) else None


def _as_float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for arch, text, has_model in zip(pdf["architecture"], pdf["config_yaml"], pdf["has_model_file"]):
            has_config = text is not None
            ok, doc = _parse_yaml(text) if has_config else (False, None)
            name = _get(doc, "model", "name") if ok else None
            rows.append({
                "architecture": arch, "has_config": has_config, "has_model_file": bool(has_model),
                "config_ok": ok, "model_name": None if name is None else str(name),
                "num_classes": _as_int(_get(doc, "model", "num_classes")) if ok else None,
                "input_size": _as_int(_get(doc, "model", "input_size")) if ok else None,
                "mean": _as_float(_get(doc, "preprocessing", "mean")) if ok else None,
                "std": _as_float(_get(doc, "preprocessing", "std")) if ok else None,
            })
        yield pd.DataFrame(rows, columns=[f.name for f in PARSED_CONFIG.fields])


def parse_registry(architectures: DataFrame) -> DataFrame:
    """One row per registry entry with its YAML config parsed (PyYAML on executors)."""
    from tessera.session import ship_package
    ship_package(architectures.sparkSession)
    return architectures.select("architecture", "config_yaml", "has_model_file").mapInPandas(
        _parse_batches, PARSED_CONFIG)


def validate_architectures(jobs: DataFrame, architectures: DataFrame) -> DataFrame:
    """The first failing registry check per job, in the trainer's order."""
    reg = parse_registry(architectures)
    j = jobs.select("training_job_id", "architecture").join(reg, "architecture", "left")
    kind = (F.when(F.col("has_config").isNull() | ~F.col("has_config"), F.lit("NO_CONFIG"))
            .when(~F.col("has_model_file"), F.lit("NO_MODEL"))
            .when(~F.col("config_ok"), F.lit("BAD_CONFIG"))
            .when(F.col("model_name").isNull() | (F.col("model_name") != F.col("architecture")),
                  F.lit("NAME_MISMATCH"))
            .when(~F.col("architecture").isin(*SUPPORTED_ARCHITECTURES), F.lit("UNSUPPORTED")))
    return j.select("training_job_id", "architecture", kind.alias("error_kind"),
                    F.when(F.coalesce(F.col("config_ok"), F.lit(False)), F.col("num_classes")).alias("num_classes"),
                    kind.isNull().alias("valid"))
