"""Shaping result envelopes from scored inference requests.

Every request yields exactly one envelope. Missing objects, undecodable bytes,
unserved models and non-finite outputs become FAILED envelopes with an error
message instead of failing the job. Model weights are small and of fixed
shape, so they travel inside the scoring closure; encoded images are dealt out
evenly, and decoded, reduced and scored in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X


def result_envelopes(scored: DataFrame) -> DataFrame:
    """One SUCCESS or FAILED result message per request.

    ``scored`` carries task_id, model_name, filename, num_image, logits,
    error (first failure reason or null) and produced_epoch.
    """
    l0 = F.try_element_at("logits", F.lit(1))
    l1 = F.try_element_at("logits", F.lit(2))
    finite = F.coalesce((F.size("logits") == 2) & X.is_finite(l0) & X.is_finite(l1), F.lit(False))
    error = F.coalesce(F.col("error"), F.when(~finite, F.lit("model output is not two finite logits")))
    verdict = X.verdict("logits")
    ok = error.isNull()
    keys = [c for c in ("outbox_id",) if c in scored.columns]
    return scored.select(
        *keys, "task_id", "model_name", "filename",
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, verdict).alias("result"),
        "num_image",
        F.when(~ok, error).alias("error_msg"),
        F.col("produced_epoch").alias("timestamp"),
    )
