"""Answers do not depend on how many partitions the shuffles use."""

import numpy as np
import pytest
from tessera.plans import jobs, outbox, results


@pytest.mark.parametrize("fn", [results.task_transitions, results.collect_results, results.duplicate_deliveries,
                                results.tenant_daily_usage, outbox.relay_passes, jobs.current_training_jobs],
                         ids=lambda f: f.__name__)
def test_same_answer_for_any_partition_count(spark, sf001, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    answers = []
    try:
        for n in (3, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            answers.append(sorted(str(tuple(r)) for r in fn(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert answers[0] == answers[1]
