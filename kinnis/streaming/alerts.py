"""Alerts to users when a listing that they saved gets cheaper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinnis.sources.tables import Tables, read_log
from kinnis.streaming.common import Versions, read_stream, start_batches

PRICE_PARTS = 64
LAST_PRICES = "change_id bigint, property_id bigint, price decimal(12,0), changed_at timestamp_ntz"
ALERTS = ("change_id bigint, user_id bigint, email string, property_id bigint, old_price decimal(12,0), "
          "new_price decimal(12,0), changed_at timestamp_ntz")


def compared_prices(changes: DataFrame, last: DataFrame) -> DataFrame:
    """New price changes and the ``last`` earlier one of each listing, with the price before and whether a later one follows."""
    rows = (changes.select(*last.columns, F.lit(True).alias("new"))
            .unionByName(last.withColumn("new", F.lit(False))))
    along = Window.partitionBy("property_id").orderBy("new", "change_id")
    return (rows.withColumn("old_price", F.lag("price").over(along))
            .withColumn("latest", F.lead("new").over(along).isNull()))


def price_drops(compared: DataFrame) -> DataFrame:
    """The new prices below the one logged before for the same listing."""
    return (compared.where(F.col("new") & (F.col("price") < F.col("old_price")))
            .select("change_id", "property_id", "old_price", F.col("price").alias("new_price"), "changed_at"))


def alerts_for(drops: DataFrame, favorites: DataFrame, users: DataFrame) -> DataFrame:
    """One row per drop and user who had saved the listing by then.  The few drops look up the favorites."""
    savers = (favorites.join(drops, "property_id").where("created_at <= changed_at")
              .select(*drops.columns, "user_id").distinct())
    return savers.join(users.select("user_id", "email"), "user_id").select(*[c.split(" ")[0] for c in ALERTS.split(", ")])


def price_drop_alerts_stream(spark: SparkSession, landing: str, root: str, result: str, checkpoint: str,
                             max_files_per_trigger: int | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert per price drop and interested user while price changes arrive in the order of logging.

    The checkpoint folder holds every listing's last price, so a drop is found whichever
    micro-batches the two prices came in.  The prices are split by a hash of the listing,
    and a micro-batch replaces the parts that it touches.  Its alerts go to a folder of their own
    below ``result``.  A micro-batch that is repeated after a stop starts from the same last prices,
    finds the same drops and replaces what it had written.
    """
    tables = Tables(spark, root)
    prices = Versions(spark, f"{checkpoint}/last_prices", LAST_PRICES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("part", F.pmod(F.xxhash64("property_id"), F.lit(PRICE_PARTS)))
        touched = changes.select("part").distinct()
        last = prices.current(before=batch_id).join(F.broadcast(touched), "part", "left_semi").select(*prices.columns, "part")
        compared = compared_prices(changes, last).checkpoint(eager=True)
        (alerts_for(price_drops(compared), tables.favorites, tables.users)
         .write.mode("overwrite").parquet(f"{result}/batch={batch_id}"))
        prices.write(compared.where("latest").select(*prices.columns, "part").repartition("part"), batch_id)

    return start_batches(read_stream(spark, landing, "asking_prices", max_files_per_trigger), handle,
                         checkpoint, "price_drop_alerts", trigger)


def sent_alerts(spark: SparkSession, result: str) -> DataFrame:
    """All alerts so far."""
    return read_log(spark, result, f"{ALERTS}, batch bigint").drop("batch")
