"""Records of a landed topic taken over once, however late or often they arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import expressions as X
from tessera.sources import storage
from tessera.sources.messages import LANDED_KEY


def landed_on(spark: SparkSession, folder: str, days: Iterable[dt.date], schema: T.StructType) -> DataFrame:
    """What has been taken over under ``folder`` of the records that arrived on ``days``.
    Only the folders of these days are listed and read."""
    schema = T.StructType([*schema.fields, T.StructField("arrival_day", T.DateType()), T.StructField("batch", T.LongType())])
    paths = [path for path in (f"{folder}/arrival_day={day}" for day in sorted(days)) if storage.exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def take_over(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Keep the batch's records that no earlier batch brought, and log them under ``folder``.

    A copy of a record lands with the same arrival time, so only the arrival
    days of the batch are searched. There is no limit to how late a record may
    be. A replayed batch replaces its own log.
    """
    spark, schema = rows.sparkSession, rows.schema
    rows = rows.dropDuplicates(LANDED_KEY).withColumn("arrival_day", X.utc_day("arrived_at").cast("date"))
    days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
    seen = landed_on(spark, folder, days, schema).where(F.col("batch") < batch_id)
    fresh = rows.join(seen.select(*LANDED_KEY), LANDED_KEY, "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
    (fresh.select(*schema.names, "arrival_day", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_day", "batch").parquet(folder))
    return landed_on(spark, folder, days, schema).where(F.col("batch") == batch_id).select(*schema.names)
