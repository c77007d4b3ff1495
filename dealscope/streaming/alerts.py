"""Price alerts from the stream of wishlist price checks, at most one per player and
app in any 24 hours.

A check qualifies with the wishlist alert rules (all-time low, else BUY with a deep cut,
else a big sale). Per (steam_id, appid), qualifying checks in time order emit when no
alert was *emitted* in the previous 24 hours; suppressed checks do not restart the clock.
That is neither ``lag`` (previous event) nor a session window: each pair's checks are folded
in time order with ``aggregate`` over a sorted array.

The stream appends qualifying checks to a log, exactly once per input file. Alerts are what
the fold makes of the log, so a check takes its place by time however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.schemas import WISHLIST_CHECKS

COOLDOWN_HOURS = 24
ALERT_COLUMNS = ["steam_id", "appid", "ts", "alert_type", "current_price", "discount_pct"]


def check_alert_type(low_ratio: float = 1.05, deep_cut: int = 50) -> F.Column:
    """Alert class of one price check, NULL when it does not qualify."""
    cur, low, cut = F.col("current_price"), F.col("all_time_low"), F.col("discount_pct")
    at_low = (cur > 0) & (low > 0) & (cur <= low * low_ratio)
    buy = F.coalesce(F.col("signal") == "BUY", F.lit(False))
    return (F.when(F.coalesce(at_low, F.lit(False)), "all_time_low")
            .when(buy & F.coalesce(cut >= deep_cut, F.lit(False)), "buy_signal")
            .when(F.coalesce(cut >= deep_cut, F.lit(False)), "big_sale"))


def qualifying_checks(checks: DataFrame) -> DataFrame:
    """Checks that qualify for an alert, with their class (identical rows kept once)."""
    return (checks.dropDuplicates().withColumn("alert_type", check_alert_type())
            .filter(F.col("alert_type").isNotNull()).select(*ALERT_COLUMNS))


def cooldown_batch(qualifying: DataFrame, hours: int = COOLDOWN_HOURS) -> DataFrame:
    """Emitted alerts: fold each pair's qualifying checks in time order."""
    gap = F.make_dt_interval(hours=F.lit(hours))
    per = qualifying.groupBy("steam_id", "appid").agg(F.array_sort(F.collect_list(F.struct(
        "ts", "alert_type", "current_price", "discount_pct"))).alias("checks"))
    start = F.struct(F.lit(None).cast("timestamp").alias("last"),
                     F.array().cast("array<struct<ts:timestamp,alert_type:string,current_price:double,"
                                    "discount_pct:int>>").alias("out"))
    folded = F.aggregate("checks", start, lambda acc, x: F.when(
        acc["last"].isNull() | (x["ts"] >= acc["last"] + gap),
        F.struct(x["ts"].alias("last"), F.array_append(acc["out"], x).alias("out"))).otherwise(acc))
    return per.select("steam_id", "appid", F.explode(folded["out"]).alias("a")).select(
        "steam_id", "appid", "a.ts", "a.alert_type", "a.current_price", "a.discount_pct")


def run_alert_cooldown(spark: SparkSession, source: str, log: str, checkpoint: str,
                       hours: int = COOLDOWN_HOURS, max_files: int | None = None) -> DataFrame:
    """Log the qualifying checks of all new Parquet files under ``source``, resuming from
    ``checkpoint``, and return every alert that follows from the log."""
    reader = spark.readStream.schema(WISHLIST_CHECKS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    checks = (reader.parquet(source).withColumn("alert_type", check_alert_type())
              .filter(F.col("alert_type").isNotNull()))
    query = (checks.writeStream.format("parquet").option("path", log)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    logged = spark.read.schema(checks.schema).parquet(log)
    return cooldown_batch(qualifying_checks(logged.drop("alert_type")), hours)
