import math

from pyspark.sql import functions as F

from tessera.functions import expressions as X


def test_softmax_and_verdict_edge_cases(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([1000.0, 1001.0],), ([2.0, -1.0],)], "logits array<double>")
    rows = df.select(X.verdict("logits").alias("v"), X.cross_entropy("logits", F.lit(0)).alias("ce")).collect()
    tie, big, real = rows
    assert tie.v.label == "REAL" and tie.v.probabilities == [0.5, 0.5]
    assert math.isclose(tie.ce, math.log(2), rel_tol=1e-12)
    assert big.v.label == "FAKE"
    assert math.isclose(big.v.probabilities[0], 0.268941, abs_tol=1e-6)
    assert math.isclose(big.v.probabilities[1], 0.731059, abs_tol=1e-6)
    assert real.v.label == "REAL"
    assert math.isclose(sum(real.v.probabilities), 1.0, rel_tol=1e-12)


def test_softmax_ignores_shifts(spark):
    df = spark.createDataFrame([([0.3, -1.2, 4.0],)], "l array<double>")
    a = df.select(X.softmax("l")).first()[0]
    b = df.select(X.softmax(F.transform("l", lambda x: x + 123.0))).first()[0]
    assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))


def test_clamp_box_example(spark):
    df = spark.createDataFrame([(-3.7, 1.9, 20.2, 5.5, 8, 8)], "x1 double, y1 double, x2 double, y2 double, h int, w int")
    r = df.select(X.clamp_box(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("h"), F.col("w"))).first()[0]
    assert (r.left, r.top, r.right, r.bottom) == (0, 1, 8, 5)


def test_largest_box_first_wins_ties(spark):
    df = spark.createDataFrame(
        [([(0.0, 0.0, 2.0, 2.0, 0.9), (5.0, 5.0, 7.0, 7.0, 0.8), (0.0, 0.0, 1.0, 1.0, 0.7)],), ([],), (None,)],
        "boxes array<struct<x1 double, y1 double, x2 double, y2 double, prob double>>")
    assert [r[0] for r in df.select(X.largest_box_index("boxes")).collect()] == [0, None, None]


def test_keys_and_ids(spark):
    df = spark.createDataFrame([("tenants/acme/tasks/t1/input/a b(1).JPG", "seed-1")], "k string, s string")
    r = df.select(X.basename("k"), X.extension("k"), X.tenant_of_key("k"), X.make_id("task", "s"),
                  X.result_url(F.lit("t1"))).first()
    assert r[0] == "a b(1).JPG" and r[1] == ".jpg" and r[2] == "acme"
    assert r[3].startswith("task-") and len(r[3]) == 17 and all(c in "0123456789abcdef" for c in r[3][5:])
    assert r[4] == "inference-results-demo/results/t1/result.json"


def test_memory_error_flag(spark):
    df = spark.createDataFrame([("CUDA Out Of Memory",), ("cannot ALLOCATE",), ("OOMKilled",), ("timeout",), (None,)],
                               "e string")
    assert [r[0] for r in df.select(X.memory_error("e")).collect()] == [True, True, True, False, False]


def test_is_json_object(spark):
    vals = ['{"a": NaN}', '{"a": 1', "[1, 2]", "null", "{}", '"x"', "nope", None]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    assert [r[0] for r in df.select(X.is_json_object("p")).collect()] == [True, False, False, False, True, False,
                                                                         False, False]


def test_payload_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("t1", None, 3)], "task_id string, input_key string, num_image int")
    text = df.select(X.encode_payload(F.struct("task_id", "input_key", "num_image")).alias("j")).first().j
    assert text == '{"task_id":"t1","input_key":null,"num_image":3}'
    back = spark.createDataFrame([(text,)], "j string").select(X.decode_payload("j", "inference-request").alias("p"))
    assert tuple(back.first().p) == ("t1", None, 3)
