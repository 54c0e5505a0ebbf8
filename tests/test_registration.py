"""Registered rows get ids of their own, and a repeated registration adds nothing."""

from pyspark.sql import functions as F

from tessera.operators import jobs as J
from tessera.operators.ids import with_ids
from tessera.plans.pipelines import append_registered

NOW = "2026-05-01T00:00:00Z"


def test_clashing_ids_are_drawn_again(spark):
    # 60 requests and 50 ids in use share 256 possible ids.
    requests = spark.range(60).select(F.concat(F.lit("r"), "id").alias("request_key"))
    taken = spark.range(50).select(F.format_string("t-%02x", "id").alias("task_id"))
    ids = {r.request_key: r.task_id for r in with_ids(requests, "t", "task_id", taken, digits=2).collect()}
    assert len(ids) == len(set(ids.values())) == 60
    assert not set(ids.values()) & {r.task_id for r in taken.collect()}
    again = with_ids(requests.repartition(7), "t", "task_id", taken, digits=2).collect()
    assert {r.request_key: r.task_id for r in again} == ids


def test_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "request_key string")
    first, second, none = sorted((r.task_id for r in with_ids(rows, "t", "task_id").collect()), key=lambda i: i is None)
    assert first == second and none is None


def test_second_registration_adds_only_new_requests(spark, tmp_path):
    table = str(tmp_path / "tasks")
    requests = spark.createDataFrame([(f"r{i}", "t", "m", 3) for i in range(6)],
                                     "request_key string, tenant_id string, model_id string, num_image int")
    first = append_registered(requests.where("request_key < 'r4'"), J.register_tasks, table, NOW).collect()
    assert len(first) == 4
    both = append_registered(requests, J.register_tasks, table, "2026-06-01T00:00:00Z").collect()
    assert len(both) == len({r.task_id for r in both}) == 6 and set(first) <= set(both)
    assert set(append_registered(requests, J.register_tasks, table, NOW).collect()) == set(both)
