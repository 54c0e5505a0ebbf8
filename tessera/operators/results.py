"""Per-task views of the inference-result topic.

Inputs are the task table and usable results (``sources.messages.valid_results``).
Aggregations run on results first, with map-side partial aggregation, and join
the task table afterwards, so a task that receives a large share of results
never reaches a join or shuffle as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.sessions import session_totals, sessionize
from tessera.sources.messages import ARRIVAL_ORDER

GAP = X.RESULT_STATE_TTL_SECONDS


def _per_task_counts(results: DataFrame) -> DataFrame:
    return (results.groupBy("task_id")
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.count_if(F.col("status") == "SUCCESS").alias("n_success"),
                 F.count_if(F.col("status") == "FAILED").alias("n_failed"),
                 F.count_if(F.col("label") == "FAKE").alias("n_fake")))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def task_fake_summary(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Whether each task is finished and how many of its scored images are fake."""
    agg = _per_task_counts(results)
    j = tasks.select("task_id", "tenant_id", "num_image").join(agg, "task_id", "left")
    n_results = F.coalesce(F.col("n_results"), F.lit(0))
    n_scored = F.coalesce(F.col("n_success"), F.lit(0))
    n_fake = F.coalesce(F.col("n_fake"), F.lit(0))
    finished = (n_results >= 1) & (n_results >= F.col("num_image"))
    return j.select(
        "task_id", "tenant_id",
        F.coalesce(finished, F.lit(False)).alias("finished"),
        n_results.cast("long").alias("n_results"),
        n_scored.cast("long").alias("n_scored"),
        n_fake.cast("long").alias("n_fake"),
        F.try_divide(n_fake.cast("double"), F.when(n_scored > 0, n_scored.cast("double"))).alias("fake_share"),
    )


def _status_from_count(n, num_image, stored):
    return (F.when((n >= 1) & (n >= num_image), F.lit("COMPLETED"))
            .when(n >= 1, F.lit("RUNNING"))
            .otherwise(stored))


def task_progress(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Result counts per task, without expiry, and the status they imply."""
    agg = _per_task_counts(results)
    j = tasks.select("task_id", "num_image", "status").join(agg, "task_id", "left")
    n = F.coalesce(F.col("n_results"), F.lit(0))
    return j.select("task_id", "num_image", _zero("n_results"), _zero("n_success"), _zero("n_failed"),
                    _status_from_count(n, F.col("num_image"), F.col("status")).alias("status"))


def latest_per_image(results: DataFrame) -> DataFrame:
    """One row per image (task_id, filename): its last result by arrival order."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct("model_name", "status", "label", "probabilities", "arrived_at"), order)
    return (results.groupBy("task_id", "filename")
            .agg(latest.alias("_last"), F.count(F.lit(1)).alias("n_deliveries")))


def deduplicated_task_progress(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Progress counting each (task_id, filename) image once, by its latest result."""
    images = latest_per_image(results)
    per_task = (images.groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("n_images"),
                     F.count_if(F.col("_last.status") == "FAILED").alias("n_failed_images")))
    j = tasks.select("task_id", "num_image", "status").join(per_task, "task_id", "left")
    n = F.coalesce(F.col("n_images"), F.lit(0))
    return j.select("task_id", "num_image", _zero("n_images"), _zero("n_failed_images"),
                    _status_from_count(n, F.col("num_image"), F.col("status")).alias("status"))


def sessioned_results(results: DataFrame, task_attributes: DataFrame | None = None) -> DataFrame:
    """Each result with its position, session and count within the session,
    plus the columns of ``task_attributes`` (one row per task; results of
    tasks it lacks are dropped)."""
    return sessionize(results, "task_id", "arrived_at", ["partition", "offset"], GAP,
                      key_attributes=task_attributes)


def task_transitions(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Per known task, each result numbered in arrival order with the status
    transitions it causes in the result worker."""
    s = sessioned_results(results.drop("num_image"), tasks.select("task_id", "num_image"))
    completes = F.col("count") >= F.col("num_image")
    return s.select(
        "task_id", "partition", "offset", "seq", "session", "count",
        (F.col("count") == 1).alias("starts"),
        completes.alias("completes"),
        (completes & (F.col("count") > F.greatest(F.col("num_image"), F.lit(1)))).alias("recompletes"),
    )


def sessions(results: DataFrame) -> DataFrame:
    """One row per (task_id, session) with its bounds, size and failures."""
    return session_totals(results, "task_id", "arrived_at", GAP,
                          counts={"n_failed": F.col("status") == "FAILED"})


def result_sessions(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Sessions of every task id, known or not, and whether each reached num_image."""
    s = sessions(results.drop("num_image")).join(tasks.select("task_id", "num_image"), "task_id", "left")
    return s.select("task_id", "session", "first_arrived_at", "last_arrived_at", "n_results",
                    F.when(F.col("num_image").isNotNull(), F.col("n_results") >= F.col("num_image"))
                    .alias("reached"))


def task_session_state(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Per known task with results: the result worker's final state.

    Columns: task_id, num_image, n_sessions, last session size and failures,
    completed_sessions, first and last arrival of the last session,
    last_arrived_at and lost_results (results of earlier sessions).
    """
    s = sessions(results.drop("num_image")).join(tasks.select("task_id", "num_image"), "task_id", "inner")
    last = F.max_by(F.struct("n_results", "n_failed", "first_arrived_at", "last_arrived_at"), F.col("session"))
    return (s.groupBy("task_id", "num_image")
            .agg(F.max("session").alias("n_sessions"),
                 last.alias("_last"),
                 F.count_if(F.col("n_results") >= F.col("num_image")).alias("completed_sessions"),
                 F.max("last_arrived_at").alias("last_arrived_at"),
                 F.sum("n_results").alias("_all_results"))
            .select("task_id", "num_image", "n_sessions", "completed_sessions", "last_arrived_at",
                    F.col("_last.n_results").alias("n_last_session"),
                    F.col("_last.n_failed").alias("n_failed_last_session"),
                    F.col("_last.first_arrived_at").alias("last_session_started_at"),
                    (F.col("_all_results") - F.col("_last.n_results")).alias("lost_results")))


def collect_results(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Final status, last-session counts and document location per known task."""
    st = task_session_state(tasks, results)
    completed_last = F.col("n_last_session") >= F.col("num_image")
    return st.select(
        "task_id",
        F.when(completed_last, F.lit("COMPLETED")).otherwise(F.lit("RUNNING")).alias("status"),
        F.col("n_last_session").alias("n_results"),
        F.col("n_failed_last_session").alias("n_failed"),
        F.col("completed_sessions").cast("long").alias("completed_sessions"),
        "last_arrived_at",
        F.when(F.col("completed_sessions") > 0, X.result_url("task_id")).alias("result_url"),
    )


def current_tasks(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """The task table after the result worker's writes, last writer winning.

    Within the last session the first result writes RUNNING and every result
    whose count reaches num_image writes COMPLETED, so the final status and
    update time follow from the last session alone.
    """
    st = task_session_state(tasks, results).select(
        "task_id", "n_last_session", "completed_sessions", "last_arrived_at", "last_session_started_at",
        F.col("num_image").alias("_num_image"))
    j = tasks.join(st, "task_id", "left")
    written = F.col("n_last_session").isNotNull()
    completed_last = F.col("n_last_session") >= F.col("_num_image")
    status = (F.when(~written, F.col("status"))
              .when(completed_last, F.lit("COMPLETED"))
              .otherwise(F.lit("RUNNING")))
    updated = (F.when(~written, F.col("updated_at"))
               .when(completed_last, F.col("last_arrived_at"))
               .otherwise(F.col("last_session_started_at")))
    url = F.when(F.coalesce(F.col("completed_sessions") > 0, F.lit(False)), X.result_url("task_id")) \
        .otherwise(F.col("result_url"))
    return j.select("task_id", "tenant_id", "model_id", "num_image", status.alias("status"),
                    url.alias("result_url"), "meta", "created_at", updated.alias("updated_at"))


def expired_incomplete_tasks(tasks: DataFrame, results: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Known tasks whose last session is short of num_image and idle past the TTL,
    measured from the latest arrival over all results. ``arrivals`` may give the
    results before copies are removed, which don't change the latest arrival."""
    as_of = (results if arrivals is None else arrivals).select(F.max("arrived_at")).scalar()
    st = task_session_state(tasks, results)
    idle = F.unix_micros(as_of) - F.unix_micros(F.col("last_arrived_at"))
    j = (st.filter((F.col("n_last_session") < F.col("num_image")) & (idle > F.lit(GAP * 1_000_000)))
         .join(tasks.select("task_id", "tenant_id"), "task_id", "inner"))
    return j.select("task_id", "tenant_id", "num_image", "n_last_session",
                    F.col("lost_results").cast("long").alias("lost_results"), "last_arrived_at")


def orphan_results(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose task id matches no task exactly.

    Orphans are found among the distinct pairs of task and arrival hour; results
    meet them on both, so a task with a large share of them is spread over its
    hours.
    """
    hour = F.coalesce(F.floor(F.unix_micros("arrived_at") / F.lit(3_600_000_000)), F.lit(-1))
    timed = results.withColumn("_hour", hour)
    orphans = timed.select("task_id", "_hour").distinct().join(tasks.select("task_id"), "task_id", "left_anti")
    return (timed.join(orphans, ["task_id", "_hour"], "left_semi")
            .select("partition", "offset", "arrived_at", "task_id", "model_name", "filename", "status"))


def duplicate_deliveries(valid_records: DataFrame) -> DataFrame:
    """How each task's results were duplicated.

    ``valid_records`` are usable records before de-duplication. Aggregation
    goes record -> (task, filename, value) -> (task, filename) -> task, each
    step map-side combined.
    """
    records = (valid_records.groupBy("task_id", "topic", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value"),
                    F.first("filename").alias("filename")))
    by_value = (records.groupBy("task_id", "filename", "value")
                .agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_records")))
    by_file = (by_value.groupBy("task_id", "filename")
               .agg(F.sum("_copies").alias("_copies"), F.sum("_records").alias("_records"),
                    F.count(F.lit(1)).alias("_values")))
    per_task = (by_file.groupBy("task_id")
                .agg(F.sum("_copies").alias("n_records"), F.sum("_records").alias("n_results"),
                     F.count(F.lit(1)).alias("n_images"), F.sum("_values").alias("_values")))
    n_identical = F.col("n_results") - F.col("_values")
    return per_task.select(
        "task_id",
        F.col("n_records").cast("long").alias("n_records"),
        (F.col("n_records") - F.col("n_results")).cast("long").alias("n_landed_repeats"),
        F.col("n_results").cast("long").alias("n_results"),
        F.col("n_images").cast("long").alias("n_images"),
        n_identical.cast("long").alias("n_identical"),
        (F.col("n_results") - F.col("n_images") - n_identical).cast("long").alias("n_rescored"),
    )


def verdict_consistency(results: DataFrame) -> DataFrame:
    """Recompute each successful result's verdict from its logits."""
    r = results.filter(F.col("status") == "SUCCESS")
    l0 = F.try_element_at(F.col("logits"), F.lit(1))
    l1 = F.try_element_at(F.col("logits"), F.lit(2))
    finite = F.coalesce((F.size("logits") == 2) & X.is_finite(l0) & X.is_finite(l1), F.lit(False))
    p_fake = X.two_class_p_fake(l0, l1)
    expected = X.verdict_label(F.lit(1.0) - p_fake, p_fake)
    pr0 = F.try_element_at(F.col("probabilities"), F.lit(1))
    pr1 = F.try_element_at(F.col("probabilities"), F.lit(2))
    prob_error = F.greatest(F.abs(pr0 - (F.lit(1.0) - p_fake)), F.abs(pr1 - p_fake))
    return r.select(
        "partition", "offset", "task_id",
        finite.alias("finite"),
        F.when(finite, p_fake).alias("p_fake"),
        F.when(finite, expected).alias("expected_label"),
        F.when(finite, F.col("label").eqNullSafe(expected)).alias("label_ok"),
        F.when(finite, prob_error).alias("prob_error"),
    )


def model_daily_outcomes(results: DataFrame) -> DataFrame:
    """Per model and UTC arrival day: outcomes, verdicts and distinct tasks."""
    return (results.withColumn("day", X.utc_day("arrived_at"))
            .groupBy("model_name", "day")
            .agg(F.count_if(F.col("status") == "SUCCESS").alias("n_success"),
                 F.count_if(F.col("status") == "FAILED").alias("n_failed"),
                 F.count_if(F.col("label") == "REAL").alias("n_real"),
                 F.count_if(F.col("label") == "FAKE").alias("n_fake"),
                 F.count_distinct("task_id").alias("n_tasks")))


def tenant_daily_usage(tasks: DataFrame, outbox: DataFrame, results: DataFrame) -> DataFrame:
    """Per tenant and UTC day: tasks created, requests queued, results received."""
    t = tasks.select("task_id", "tenant_id")
    created = (tasks.filter(F.col("created_at").isNotNull())
               .groupBy("tenant_id", X.utc_day("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_tasks")))
    req = (outbox.filter((F.col("type") == "inference-request") & F.col("created_at").isNotNull())
           .groupBy("task_id", X.utc_day("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_requests"))
           .join(t, "task_id", "inner")
           .groupBy("tenant_id", "day").agg(F.sum("n_requests").alias("n_requests")))
    res = (results.groupBy("task_id", X.utc_day("arrived_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_results"),
                F.count_if(F.col("status") == "FAILED").alias("n_failed"))
           .join(t, "task_id", "inner")
           .groupBy("tenant_id", "day")
           .agg(F.sum("n_results").alias("n_results"), F.sum("n_failed").alias("n_failed")))
    out = (created.join(req, ["tenant_id", "day"], "full")
           .join(res, ["tenant_id", "day"], "full"))
    return out.select("tenant_id", "day", _zero("n_tasks"), _zero("n_requests"), _zero("n_results"),
                      _zero("n_failed"))


def result_latency_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles per model; rank error at most n / accuracy."""
    delay = X.to_epoch("arrived_at") - F.col("produced_epoch")
    r = results.filter(F.col("produced_epoch").isNotNull() & ~F.isnan("produced_epoch")) \
        .withColumn("_delay", delay)
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("model_name")
            .agg(F.count(F.lit(1)).alias("n_results"), q.alias("_q"))
            .select("model_name", "n_results", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_images_per_tenant(tasks: DataFrame, results: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct (task_id, filename) images per tenant.

    Each task's images are first folded into a mergeable HLL sketch, so only
    one small sketch per task crosses the join with the task table, and the
    tenant level unions sketches instead of raw keys.
    """
    # JSON keeps a null filename apart from any text, so the key is unambiguous.
    image = F.to_json(F.struct("task_id", "filename"), {"ignoreNullFields": "false"})
    per_task = (results.groupBy("task_id")
                .agg(F.hll_sketch_agg(image, lg_k).alias("_sketch")))
    per_tenant = (per_task.join(tasks.select("task_id", "tenant_id"), "task_id", "inner")
                  .groupBy("tenant_id")
                  .agg(F.hll_union_agg("_sketch", True).alias("_sketch")))
    return per_tenant.select("tenant_id", F.hll_sketch_estimate("_sketch").cast("long").alias("approx_images"))


def latest_result_per_image(results: DataFrame) -> DataFrame:
    """Each image's most recent result and its number of deliveries."""
    return latest_per_image(results).select(
        "task_id", "filename",
        F.col("_last.model_name").alias("model_name"),
        F.col("_last.status").alias("status"),
        F.col("_last.label").alias("label"),
        F.try_element_at(F.col("_last.probabilities"), F.lit(2)).alias("p_fake"),
        F.col("_last.arrived_at").alias("arrived_at"),
        "n_deliveries",
    )


def pending_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Per model: requests sent and requests still without a matching result.

    ``requests`` carries outbox_id, task_id, model_id and file (null when the
    payload gave no input key).
    """
    answered = (results.select("task_id", F.col("filename").alias("file"), F.col("model_name").alias("model_id"))
                .filter(F.col("task_id").isNotNull() & F.col("file").isNotNull() & F.col("model_id").isNotNull())
                .distinct().withColumn("_answered", F.lit(True)))
    j = requests.join(answered, ["task_id", "file", "model_id"], "left")
    return (j.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("_answered").isNull()).alias("n_pending")))


def memory_error_triage(results: DataFrame) -> DataFrame:
    """Failed results flagged when their error text signals memory exhaustion."""
    return (results.filter(F.col("status") == "FAILED")
            .select("partition", "offset", "task_id", "model_name", X.memory_error("error_msg").alias("memory_error")))


def top_tenants_by_results(tasks: DataFrame, results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tenants with the most results; ties by tenant id (code point)."""
    per_task = results.groupBy("task_id").agg(F.count(F.lit(1)).alias("_n"))
    per_tenant = (per_task.join(tasks.select("task_id", "tenant_id"), "task_id", "inner")
                  .groupBy("tenant_id").agg(F.sum("_n").alias("n_results")))
    top = per_tenant.orderBy(F.col("n_results").desc(), F.col("tenant_id").asc()).limit(n)
    w = Window.orderBy(F.col("n_results").desc(), F.col("tenant_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tenant_id",
                      F.col("n_results").cast("long").alias("n_results"))


def lookup_tasks(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Every task id seen in the result topic resolved against the task table."""
    ids = results.select("task_id").distinct()
    t = tasks.select("task_id", "tenant_id", "model_id", "status", "result_url", F.lit(True).alias("_found"))
    j = ids.join(t, "task_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return j.select("task_id", found.alias("found"), "tenant_id", "model_id", "status", "result_url",
                    F.when(~found, F.lit("task not found")).alias("error"))


def assemble_results(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Rows of each known task's result document, in arrival order.

    The document of a task is the results of its last completed session
    (the worker rewrites it at every completion, so the last version holds the
    whole session). Rows carry ``seq`` within the session; a document is the
    rows of one task ordered by ``seq``, so a task with millions of results is
    written by many tasks rather than gathered into one value.
    """
    r = results.drop("num_image")
    done = (sessions(r).join(tasks.select("task_id", "num_image"), "task_id", "inner")
            .filter(F.col("n_results") >= F.col("num_image"))
            .groupBy("task_id", "num_image").agg(F.max("session").alias("_done_session")))
    rows = sessioned_results(r, done).filter(F.col("session") == F.col("_done_session"))
    result = F.struct("label", "logits", "probabilities")
    return rows.select(
        "task_id", "num_image", F.col("count").alias("seq"), "model_name", "filename", "status",
        F.when(F.col("status") == "SUCCESS", result).alias("result"), "error_msg",
        F.col("produced_epoch").alias("timestamp"), "label", "logits", "probabilities")


def serving_coverage(tasks: DataFrame, outbox: DataFrame, results: DataFrame, architectures: DataFrame) -> DataFrame:
    """Per model named by tasks: tasks, requests queued, results and failures
    received, and whether the registry holds that exact architecture with a
    model file. Shows requests sent to models nobody serves."""
    t = tasks.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_tasks"))
    r = (outbox.filter(F.col("type") == "inference-request").groupBy("model_id")
         .agg(F.count(F.lit(1)).alias("n_requests")))
    s = (results.groupBy(F.col("model_name").alias("model_id"))
         .agg(F.count(F.lit(1)).alias("n_results"), F.count_if(F.col("status") == "FAILED").alias("n_failed")))
    reg = architectures.select(F.col("architecture").alias("model_id"), F.lit(True).alias("_registered"),
                               "has_model_file")
    j = t.join(r, "model_id", "left").join(s, "model_id", "left").join(reg, "model_id", "left")
    return j.select("model_id", "n_tasks", _zero("n_requests"), _zero("n_results"), _zero("n_failed"),
                    F.coalesce(F.col("_registered"), F.lit(False)).alias("in_registry"),
                    F.coalesce(F.col("has_model_file"), F.lit(False)).alias("has_model_file"))


def first_answers(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Per request: model_id, asked_at and answered_at, when the first result for the same
    task, file and model landed at or after it (null: none).

    ``requests``: model_id, task_id, file, created_at. The first later result
    is found with a window over (task, file, model) on the union of requests
    and results (an as-of lookup), so no request is paired with every result.
    """
    req = requests.select("task_id", "file", "model_id", F.col("created_at").alias("_t"), F.lit(0).alias("_kind"))
    res = results.select("task_id", F.col("filename").alias("file"), F.col("model_name").alias("model_id"),
                         F.col("arrived_at").alias("_t"), F.lit(1).alias("_kind"))
    # A result that lacks part of the key answers no request; left in, such results would share one window.
    res = res.dropna(subset=["task_id", "file", "model_id", "_t"])
    events = req.unionByName(res)
    w = (Window.partitionBy("task_id", "file", "model_id").orderBy(F.col("_t").asc_nulls_last(), "_kind")
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(w)
    return (events.withColumn("_answer", nxt).filter(F.col("_kind") == 0)
            .select("model_id", F.col("_t").alias("asked_at"), F.when(F.col("_t").isNotNull(), F.col("_answer")).alias("answered_at")))


def request_turnaround(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Per model: requests, requests answered, and mean and longest seconds
    from a request to its first answer (see ``first_answers``)."""
    asked = first_answers(requests, results)
    secs = (F.unix_micros("answered_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    return (asked.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count("answered_at").alias("n_answered"),
                 F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds")))


def peak_in_flight(answers: DataFrame, per_consumer: int = 100) -> DataFrame:
    """Per model and UTC day: the most requests in flight at one moment, the first such
    moment, and how many consumers that takes at ``per_consumer`` requests each.

    ``answers`` are rows of ``first_answers``. A request is in flight from when it
    is asked until just before its answer; unanswered ones don't count. Requests
    are first added up by moment and hour. Running totals within an hour start
    from the sum of earlier hours, so a busy model is spread over many groups.
    """
    done = answers.where("answered_at > asked_at")
    change = lambda at, by: done.select("model_id", F.col(at).alias("t"), F.lit(by).alias("n"))
    changes = change("asked_at", 1).unionByName(change("answered_at", -1))
    # What is in flight as a day starts counts for that day.
    starts = changes.select("model_id", F.date_trunc("day", "t").alias("t"), F.lit(0).alias("n")).distinct()
    moments = (changes.unionByName(starts).groupBy("model_id", "t").agg(F.sum("n").alias("n"))
               .withColumn("hour", F.date_trunc("hour", "t")))

    hours = moments.groupBy("model_id", "hour").agg(F.sum("n").alias("n"))
    by_hour = Window.partitionBy("model_id").orderBy("hour")
    before = hours.select("model_id", "hour", (F.sum("n").over(by_hour) - F.col("n")).alias("before"))
    within = Window.partitionBy("model_id", "hour").orderBy("t")
    running = moments.withColumn("n", F.sum("n").over(within)).join(before, ["model_id", "hour"])
    level = F.col("before") + F.col("n")
    days = running.groupBy("model_id", F.to_date("t").alias("day")).agg(
        F.max(F.struct(level.alias("peak"), (-F.unix_micros("t")).alias("at"))).alias("top"), F.max_by(level, "t").alias("left"))

    # On days without any change, what the last day left is in flight throughout.
    following = F.lead("day").over(Window.partitionBy("model_id").orderBy("day"))
    quiet = (days.withColumn("next", following).where("left > 0 AND next > date_add(day, 1)")
             .select("model_id", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"),
                     F.col("left").alias("peak")).withColumn("peak_at", F.col("day").cast("timestamp")))
    busy = days.select("model_id", "day", "top.peak", F.timestamp_micros(-F.col("top.at")).alias("peak_at"))
    return busy.where("peak > 0").unionByName(quiet).withColumn(
        "consumers", F.ceil(F.col("peak") / per_consumer).cast("long"))
