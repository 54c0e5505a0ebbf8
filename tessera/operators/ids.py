"""Ids that are short, repeatable and never shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.session import checkpoint_dir


def with_ids(requests: DataFrame, prefix: str, name: str, taken: DataFrame | None = None, digits: int = 12) -> DataFrame:
    """Add the column ``name``: an id per ``request_key``, distinct among ``requests``
    and from the ids in ``taken`` (same column name).

    Where requests draw the same id, one keeps it and the others draw again: the
    one with fewer draws, then with the smaller key. The same requests therefore
    always get the same ids. Rows that share a key share its id; a null key has
    none. Only requests that drew again are kept apart, which are very few.
    """
    def drawn(again: Column) -> Column:
        seed = F.concat(F.col("request_key").cast("string"), F.when(again > 0, F.concat(F.lit("#"), again)).otherwise(""))
        return F.substring(X.make_id(prefix, seed), 1, len(prefix) + 1 + digits)

    spark = requests.sparkSession
    checkpoint_dir(spark)
    keys = requests.select("request_key").where("request_key IS NOT NULL")
    moved = spark.createDataFrame([], f"request_key {keys.schema[0].dataType.simpleString()}, again int")
    holder = F.struct("again", "request_key")
    while True:
        ids = keys.join(moved, "request_key", "left").withColumn("again", F.coalesce("again", F.lit(0)))
        ids = ids.withColumn(name, drawn(F.col("again")))
        held = ids if taken is None else ids.unionByName(taken.select(name, F.lit(-1).alias("again")), True)
        clashes = (held.groupBy(name).agg(F.min(holder).alias("_first"), F.max(holder).alias("_last"))
                   .where("NOT _first <=> _last").select(name, "_first"))
        losers = (ids.join(clashes, name).where(~holder.eqNullSafe(F.col("_first")))
                  .select("request_key", (F.col("again") + 1).alias("again")).distinct().checkpoint())
        if losers.isEmpty():
            break
        moved = moved.join(losers, "request_key", "left_anti").unionByName(losers).checkpoint()
    return requests.join(moved, "request_key", "left").withColumn(name, drawn(F.coalesce("again", F.lit(0)))).drop("again")
