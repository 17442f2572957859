"""Stream of commute requests answered as they are submitted, each request answered once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.operators.requests import request_deadline, request_rejects
from railreach.plans.commute import COMMUTE_COLUMNS, ORIGIN_KEYS, best_commute_per_origin, located_train_rows, \
    request_origins
from railreach.sources.sinks import table_exists
from railreach.streaming.common import DEFAULT_FILES_PER_TRIGGER, file_stream, run_available

ANSWER_COLUMNS = [c for c in COMMUTE_COLUMNS if c != "rank"]
OUTCOME_SCHEMA = (
    "request_id bigint, Station string, Line string, Drive_Min double, Drive_Km double, Train_Travel_Min double, "
    "Scheduled_Departure string, Scheduled_Arrival string, Total_Travel_Min double, kind string, reason string, "
    "submit_day date")
OUTCOME_COLUMNS = [field.split()[0] for field in OUTCOME_SCHEMA.split(", ")]


def prepare_recommendations(spark: SparkSession, train_times: DataFrame, stops: DataFrame, gazetteer: DataFrame,
                            legs: DataFrame, path: str) -> DataFrame:
    """Best option per geocoded origin, written once to ``path`` so every micro-batch only joins to it."""
    origins = gazetteer.select(F.lit(0).cast("long").alias("request_id"), F.col("lat_e6").alias("origin_lat_e6"),
                               F.col("lon_e6").alias("origin_lon_e6"))
    best = best_commute_per_origin(origins, legs, located_train_rows(train_times, stops), k=1).drop("rank")
    best.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_commute_stream(spark: SparkSession, source_dir: str, train_times: DataFrame, stops: DataFrame,
                        gazetteer: DataFrame, legs: DataFrame, out_dir: str, checkpoint: str,
                        glob: str = "*.parquet", max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> tuple[DataFrame, DataFrame]:
    """Answer requests as their files land; returns (answers, rejects) read from the outcome table.

    Each batch drops requests already in the outcome table (a semi-join on the batch's submission days, so
    only those partitions are read; a resent copy has the same submission time), then writes answers and rejects together
    in one append, so a batch is either fully recorded or not at all.
    """
    outcomes_path = f"{out_dir}/outcomes"
    best = prepare_recommendations(spark, train_times, stops, gazetteer, legs, f"{out_dir}/best_by_origin")
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = batch.select("request_id", "address", "target_date", "target_time", "submitted_at").distinct() \
            .withColumn("submit_day", F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int")))
        if batch.isEmpty():
            return
        days = fresh.select("submit_day").distinct()
        if table_exists(spark, outcomes_path):
            seen = spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path).join(
                days, "submit_day", "left_semi").select("request_id")
            fresh = fresh.join(seen, "request_id", "left_anti")
        fresh = fresh.dropDuplicates(["request_id"])
        day_of = fresh.select("request_id", "submit_day")
        deadlines = request_deadline(fresh)
        rejects = request_rejects(deadlines, gazetteer).select("request_id", F.lit("reject").alias("kind"), "reason")
        origins = request_origins(deadlines, gazetteer, require_valid_time=True)
        answers = origins.join(best, ORIGIN_KEYS).select(
            *ANSWER_COLUMNS, F.lit("answer").alias("kind"), F.lit(None).cast("string").alias("reason"))
        outcome = answers.unionByName(rejects, allowMissingColumns=True).join(day_of, "request_id").select(
            *OUTCOME_COLUMNS)
        outcome.write.mode("append").partitionBy("submit_day").parquet(outcomes_path)

    run_available(stream, handle, checkpoint)
    if not table_exists(spark, outcomes_path):
        empty = spark.createDataFrame([], "request_id long, reason string")
        return best.limit(0).select(*ANSWER_COLUMNS), empty
    out = spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)
    return (out.where(F.col("kind") == "answer").select(*ANSWER_COLUMNS),
            out.where(F.col("kind") == "reject").select("request_id", "reason"))
