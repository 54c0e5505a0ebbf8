"""Approximate jobs stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from tessera.plans import results
from tessera.sources.messages import valid_results
from tessera.sources.tables import read_table


def test_distinct_images_per_tenant_error(spark, sf001):
    approx = {r.tenant_id: r.approx_images for r in results.approx_distinct_images_per_tenant(spark, sf001).collect()}
    res = valid_results(read_table(spark, sf001, "result_messages"), dedupe=False)
    tasks = read_table(spark, sf001, "tasks").select("task_id", "tenant_id")
    exact = {r.tenant_id: r.n for r in res.join(tasks, "task_id")
             .groupBy("tenant_id").agg(F.count_distinct("task_id", F.coalesce("filename", F.lit("\u0001"))).alias("n"))
             .collect()}
    assert set(approx) == set(exact)
    for tenant, n in exact.items():
        tol = 0.02 if n < 1000 else 0.05
        assert abs(approx[tenant] - n) <= tol * n, (tenant, n, approx[tenant])


def test_latency_quantiles_rank_error(spark, sf001):
    res = valid_results(read_table(spark, sf001, "result_messages"))
    delays = {}
    for r in (res.filter(F.col("produced_epoch").isNotNull() & ~F.isnan("produced_epoch"))
              .select("model_name", (F.unix_micros("arrived_at") / 1e6 - F.col("produced_epoch")).alias("d"))
              .collect()):
        delays.setdefault(r.model_name, []).append(r.d)
    out = results.result_latency_quantiles(spark, sf001).collect()
    assert {r.model_name for r in out} == set(delays)
    for r in out:
        ds = sorted(delays[r.model_name])
        n = len(ds)
        assert r.n_results == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for d in ds if d < v)
            hi = sum(1 for d in ds if d <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.model_name, q, v)
