"""Training-set preparation: archives to labelled, checked, cropped images.

The work is planned so that bytes move as little as possible: archives are
narrowed to those a queued job names before they are opened, member bytes
are read only for labelled image names, and decoding happens in the stage
that unpacks them. Only small per-item facts (label, decodable, crop
outcome) reach the per-job aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.faces import crop_rectangles
from tessera.operators.narrowing import narrow
from tessera.operators.requests import preprocess_requests
from tessera.session import spread
from tessera.sources import archives as A

# Share of skipped images at or above which a dataset is rejected.
SKIP_THRESHOLD = 0.5


def skip_gate(total, skipped, threshold: float = SKIP_THRESHOLD):
    """True when a dataset must be rejected: skipped / total >= threshold.
    An empty dataset is not gated."""
    return (total > 0) & (skipped.cast("double") / F.greatest(total, F.lit(1)).cast("double") >= F.lit(threshold))


def labelled_images(archives: DataFrame) -> DataFrame:
    """Image members matched to their root label by base name, listed in
    one pass per archive without reading member bytes."""
    items = A.archive_items(archives, decode=False).filter(F.col("member_index").isNotNull())
    return items.select("object_key", X.job_of_key("object_key").alias("training_job_id"), "path", "filename",
                        "label")


def label_file_issues(archives: DataFrame) -> DataFrame:
    """Per archive with a valid label file: how labels and image members disagree.

    Each archive is opened once; label keys and member base names meet in a
    grouping by (archive, name) and are then counted per archive, with no join.
    """
    e = A.label_file_entries(archives)
    per_name = (e.filter(F.col("kind") != "archive")
                .groupBy("object_key", "name")
                .agg(F.max(F.col("kind") == "label").alias("_labelled"),
                     F.count_if((F.col("kind") == "label")
                                & ~F.coalesce(F.col("label").isin("real", "fake"), F.lit(False))).alias("_other"),
                     F.count_if(F.col("is_image")).alias("_images"),
                     F.count_if(F.col("ignored")).alias("_ignored")))
    per_archive = (per_name.groupBy("object_key")
                   .agg(F.count_if(F.col("_labelled")).alias("n_labels"),
                        F.count_if(F.col("_labelled") & (F.col("_images") == 0)).alias("n_unmatched_labels"),
                        F.sum(F.when(~F.col("_labelled"), F.col("_images")).otherwise(0)).alias("n_unlabelled_images"),
                        F.sum("_other").alias("n_other_labels"),
                        F.sum("_ignored").alias("n_ignored_members"),
                        (F.sum("_images") - F.count_if(F.col("_images") > 0)).alias("n_repeated_names")))
    valid = e.filter(F.col("kind") == "archive").select("object_key")
    j = valid.join(per_archive, "object_key", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select("object_key", z("n_labels"), z("n_unmatched_labels"), z("n_unlabelled_images"),
                    z("n_other_labels"), z("n_ignored_members"), z("n_repeated_names"))


def queued_jobs(jobs: DataFrame, outbox: DataFrame) -> DataFrame:
    """Jobs named by a preprocess request; the earliest request gives zip_path
    and face_based (absent: false)."""
    req = preprocess_requests(outbox)
    first = (req.groupBy("training_job_id")
             .agg(F.min_by(F.struct("zip_path", "face_based"), F.col("outbox_id")).alias("_r")))
    j = jobs.join(first, "training_job_id", "inner")
    return j.select("training_job_id", "tenant_id", "architecture", "epochs", "batch_size", "lr",
                    F.col("_r.zip_path").alias("zip_path"),
                    F.coalesce(F.col("_r.face_based"), F.lit(False)).alias("face_based"))


def dataset_rows(queued: DataFrame, archives: DataFrame, detections: DataFrame) -> DataFrame:
    """For every queued job a row with its archive's ``state`` (null: no such
    archive), and a row per labelled image member with its label, its crop key
    and whether it is ``skipped``.

    Archives no job names are passed over and the others opened once, where
    they are read; only these facts are joined.
    """
    facts = A.archive_items(narrow(spread(archives.select("object_key", "content")), "object_key", queued, "zip_path"))
    rows = (queued.withColumnRenamed("zip_path", "object_key")
            .join(facts.select("object_key", "state", "member_index", "filename", "label", "decodable"), "object_key", "left"))
    rows = rows.join(crop_rectangles(detections).select("training_job_id", "filename", "outcome"),
                     ["training_job_id", "filename"], "left")
    bad_face = F.col("face_based") & ~F.coalesce(F.col("outcome") == "CROP", F.lit(False))
    return (rows.withColumn("skipped", ~F.col("decodable") | bad_face)
            .withColumn("key", X.crop_key("tenant_id", "training_job_id", "label", "filename")))


def dataset_outcomes(rows: DataFrame, threshold: float, *more) -> DataFrame:
    """Per job of ``dataset_rows``: PREPARED, or FAILED with the reason, item
    counts, and the aggregates ``more``."""
    item = F.col("member_index").isNotNull()
    kept = item & ~F.col("skipped")
    j = rows.groupBy("training_job_id").agg(
        F.max("state").alias("_state"), F.count("member_index").alias("total"),
        F.count_if(kept & (F.col("label") == "real")).alias("real"),
        F.count_if(kept & (F.col("label") == "fake")).alias("fake"),
        F.count_if(kept & ~F.coalesce(F.col("label").isin("real", "fake"), F.lit(False))).alias("other"),
        F.count_if(item & F.col("skipped")).alias("skipped"), *more)
    labels_ok = F.coalesce(F.col("_state") == A.ARCHIVE_OK, F.lit(False))
    reason = (F.when(F.col("_state").isNull() | (F.col("_state") == A.UNREADABLE), F.lit("NO_ARCHIVE"))
              .when(~labels_ok, F.lit("NO_LABELS"))
              .when(skip_gate(F.col("total"), F.col("skipped"), threshold), F.lit("TOO_MANY_SKIPPED")))
    j = j.withColumns({"reason": reason, "status": F.when(reason.isNull(), F.lit("PREPARED")).otherwise(F.lit("FAILED"))})
    return j.withColumns({c: F.when(labels_ok, F.col(c)) for c in ("total", "real", "fake", "other", "skipped")})


def prepare_datasets(jobs: DataFrame, outbox: DataFrame, archives: DataFrame, detections: DataFrame,
                     threshold: float = SKIP_THRESHOLD) -> DataFrame:
    """Per queued job: PREPARED, or FAILED with the reason, and item counts."""
    rows = dataset_rows(queued_jobs(jobs, outbox), archives, detections)
    return dataset_outcomes(rows, threshold).select("training_job_id", "status", "reason", "total", "real", "fake",
                                                    "other", "skipped")


def training_requests(jobs: DataFrame, outbox: DataFrame, archives: DataFrame, detections: DataFrame,
                      threshold: float = SKIP_THRESHOLD) -> DataFrame:
    """Per prepared job: hyperparameters with its real and fake crop keys.

    Keys are listed in archive order; a job whose lists are both empty is
    rejected. Lists are bounded by the archive's member count.
    """
    settings = ["tenant_id", "architecture", "epochs", "batch_size", "lr"]

    def keys(label: str):
        kept = F.col("member_index").isNotNull() & ~F.col("skipped") & (F.col("label") == label)
        return F.sort_array(F.collect_list(F.when(kept, F.struct("member_index", "key")))).alias(f"_{label}")
    rows = dataset_rows(queued_jobs(jobs, outbox), archives, detections)
    j = dataset_outcomes(rows, threshold, F.first(F.struct(*settings)).alias("_job"), keys("real"), keys("fake"))
    accepted = (F.size("_real") + F.size("_fake")) > 0
    return j.filter(F.col("status") == "PREPARED").select(
        "training_job_id", *(F.col(f"_job.{c}").alias(c) for c in settings),
        F.col("_real.key").alias("real_keys"), F.col("_fake.key").alias("fake_keys"), accepted.alias("accepted"),
        F.when(~accepted, F.lit("no real or fake images")).alias("reject_reason"))


def labelled_samples(requests: DataFrame) -> DataFrame:
    """Training samples of each request: real keys (class 0) then fake keys
    (class 1), with their position; duplicates are kept."""
    real = requests.select("training_job_id", F.posexplode("real_keys").alias("pos", "key")) \
        .withColumn("label", F.lit(0).cast("long")).withColumn("part", F.lit(0))
    fake = requests.select("training_job_id", F.posexplode("fake_keys").alias("pos", "key")) \
        .withColumn("label", F.lit(1).cast("long")).withColumn("part", F.lit(1))
    return real.unionByName(fake)


CROP_KEY_PATTERN = r"^tenants/([^/]+)/training-jobs/([^/]+)/cropped/(real|fake)/([^/]+)$"


def list_labelled_objects(objects: DataFrame) -> DataFrame:
    """Crops in an object listing whose folder names the label (real or fake)."""
    o = objects.select("key").filter(F.col("key").rlike(CROP_KEY_PATTERN))
    return o.select("key", F.regexp_extract("key", CROP_KEY_PATTERN, 2).alias("training_job_id"),
                    F.regexp_extract("key", CROP_KEY_PATTERN, 3).alias("label"))
