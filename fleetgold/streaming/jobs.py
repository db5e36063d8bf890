"""Streaming jobs over file feeds: each reads a folder of Parquet files as a
stream with the input's declared schema, keeps its result current in a target
folder, and checkpoints its progress so a restart resumes.

``feed`` is the folder new files arrive in; ``work`` is a folder owned by the
job, holding ``target/`` (the result) and ``checkpoint/`` (stream progress and
state). Each function runs until the files present are consumed and returns
the current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.config import DEFAULT, FleetParams
from fleetgold.functions import fingerprint, fixed_point, rounded_ratio, sorted_distinct_join
from fleetgold.operators.aggregates import max_struct, newest_key
from fleetgold.plans.reports import LANDING_COLS
from fleetgold.plans.staging import catch_lines, registry
from fleetgold.schemas import CATCH_AGG_COLS, EVENT_COLS, INPUT_SCHEMAS
from fleetgold.streaming.upsert import read_upserted, run_upsert_stream


def file_stream(spark: SparkSession, name: str, feed: str,
                files_per_batch: int | None = 30) -> DataFrame:
    """Input ``name`` read from ``feed`` as a file stream, oldest files first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(feed)


def _paths(work: str) -> tuple[str, str]:
    w = work.rstrip("/")
    return f"{w}/target", f"{w}/checkpoint"


# ---------------------------------------------------------------------------

CROSSWALK_STREAM_COLS = ["mmsino", "callsign", "first_file", "n_files"]


def callsign_crosswalk_stream(spark: SparkSession, feed: str, work: str) -> DataFrame:
    """MMSI to call sign pairs over every radio station file seen so far:
    the first file (by name) holding each pair and how many files hold it."""
    target, ckpt = _paths(work)
    rows = file_stream(spark, "nsr", feed).where(F.col("callsign").isNotNull())
    run_upsert_stream(
        rows, ["mmsino", "callsign"],
        [F.min("source_file").alias("first_file"),
         F.collect_set("source_file").alias("_files")],
        lambda b: b.select("mmsino", "callsign", "first_file",
                           F.size("_files").cast("long").alias("n_files")),
        target, ckpt)
    return read_upserted(spark, target, ["mmsino", "callsign"], CROSSWALK_STREAM_COLS)


LIVE_COLS = ["mmsi", "latitude", "longitude", "sog", "nav_status", "captured_at"]


def live_position_upsert(spark: SparkSession, feed: str, work: str) -> DataFrame:
    """Last position per transmitter: the newest report by capture time, ties
    to the greatest latitude, then longitude; older reports change nothing."""
    target, ckpt = _paths(work)
    rows = file_stream(spark, "live_positions", feed)
    best = F.max(F.struct(*[F.col(c) for c in
                            ("captured_at", "latitude", "longitude", "sog", "nav_status")]))
    run_upsert_stream(
        rows, ["mmsi"], [best.alias("_r")],
        lambda b: b.select("mmsi", *[F.col(f"_r.{c}").alias(c) for c in LIVE_COLS[1:]]),
        target, ckpt)
    return read_upserted(spark, target, ["mmsi"], LIVE_COLS)


LEDGER_COLS = ["event_id", "orgnr", "data_source", "summary", "valid_time", "file_date"]


def first_copy() -> Column:
    """Aggregate: the copy of an event from its earliest daily file; within a
    file the greatest valid time (NULLs last), then the greatest summary."""
    return F.max(F.struct(
        (-F.unix_date("file_date")).alias("_neg_day"),
        *newest_key("valid_time", "summary"),
        F.col("orgnr"), F.col("data_source"), F.col("file_date")))


def ledger_dedup_merge(spark: SparkSession, feed: str, work: str) -> DataFrame:
    """One row per event id: the copy from its earliest daily file; within a
    file the greatest valid time (NULLs last), then the greatest summary.
    Later copies never replace it. Processed files are recorded in the
    stream checkpoint, so a rerun skips them."""
    target, ckpt = _paths(work)
    rows = file_stream(spark, "ledger", feed)
    run_upsert_stream(
        rows, ["event_id"], [first_copy().alias("_r")],
        lambda b: b.select("event_id", F.col("_r.orgnr").alias("orgnr"),
                           F.col("_r.data_source").alias("data_source"),
                           F.col("_r._tiebreak").alias("summary"),
                           F.col("_r._time").alias("valid_time"),
                           F.col("_r.file_date").alias("file_date")),
        target, ckpt)
    return read_upserted(spark, target, ["event_id"], LEDGER_COLS)


ALERT_COLS = ["event_id", "orgnr", "summary", "valid_time", "file_date"]
# An event as a delivery brought it; ``news`` is NULL unless it is an announcement.
ARRIVAL_SCHEMA = ("event_id long, news struct<orgnr: string, summary: string, "
                  "valid_time: timestamp_ntz, file_date: date>, delivery long")


def borrower_alert_stream(spark: SparkSession, feed: str, work: str, banks: DataFrame,
                          params: FleetParams = DEFAULT) -> DataFrame:
    """One alert per public announcement about a debtor of the focal lender.

    An event counts as it first arrived: the copy of the earliest daily file, in
    it the one with the latest time, then the greatest summary. Files should come
    in order of their date; all that wait are taken together.

    Each delivery is first reduced to one row per event, stored under
    ``arrivals/``. A second stream reads these, keeps the ids seen so far in its
    state and appends alerts through the sink's commit log. A delivery is done once
    its alerts are out; one taken up again after a stop brings the same rows, so
    neither a restart nor a repeated file raises an alert twice.
    """
    target, ckpt = _paths(work)
    arrivals = f"{work.rstrip('/')}/arrivals"
    debtors = banks.where("is_dnb = 1").select("orgnr", "dnb_belop")

    # The folder exists, if empty, before anything is delivered.
    spark.createDataFrame([], ARRIVAL_SCHEMA).write.mode("ignore").partitionBy("delivery").parquet(arrivals)
    new = (spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arrivals)
           .dropDuplicates(["event_id"]).where("news IS NOT NULL").select("event_id", "news.*"))
    alerts = new.join(debtors, "orgnr").select(*ALERT_COLS, "dnb_belop")

    def raise_alerts() -> None:
        (alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{ckpt}/alerts").trigger(availableNow=True).start(target).awaitTermination())

    def take_delivery(batch: DataFrame, batch_id: int) -> None:
        news = F.struct("_r.orgnr", F.col("_r._tiebreak").alias("summary"),
                        F.col("_r._time").alias("valid_time"), "_r.file_date")
        (batch.groupBy("event_id").agg(first_copy().alias("_r"))
         .select("event_id", F.when(F.col("_r.data_source") == params.announcement_source, news).alias("news"),
                 F.lit(batch_id).cast("long").alias("delivery"))
         .write.mode("append").partitionBy("delivery").parquet(arrivals))
        raise_alerts()

    raise_alerts()
    query = (file_stream(spark, "ledger", feed, None).writeStream.foreachBatch(take_delivery)
             .option("checkpointLocation", f"{ckpt}/deliveries").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(target)


def latest_events_stream(spark: SparkSession, feed: str, work: str,
                         params: FleetParams = DEFAULT) -> DataFrame:
    """Each company's newest event per upstream register over every ledger
    file streamed so far, in the latest-events layout."""
    target, ckpt = _paths(work)
    rows = file_stream(spark, "ledger", feed).where(
        F.col("orgnr").isNotNull() & F.col("data_source").isin(params.event_source_names))
    order = newest_key("valid_time", "summary")
    named = [(s, stem) for s, stem in params.event_sources if stem]
    aggs = [max_struct(order, [], F.col("data_source") == s).alias(f"_{stem}")
            for s, stem in named]
    aggs.append(F.max(F.when(F.col("data_source") == params.announcement_source, 1)
                      .otherwise(0)).cast("long").alias("kunngj_count_60d"))

    def finalize(b: DataFrame) -> DataFrame:
        cols = ["orgnr"]
        for _, stem in named:
            cols += [F.col(f"_{stem}._tiebreak").alias(f"latest_{stem}_event"),
                     F.col(f"_{stem}._time").alias(f"latest_{stem}_event_ts")]
        return b.select(*cols, "kunngj_count_60d")

    run_upsert_stream(rows, ["orgnr"], aggs, finalize, target, ckpt)
    return read_upserted(spark, target, ["orgnr"], ["orgnr", *EVENT_COLS])


REGISTRY_FIELDS = ["orgnr", "name", "radio_call_sign", "municipality_code", "length",
                   "engine_power_kw", "tonnage_gt", "build_year", "rebuild_year"]
REGISTRY_MERGE_COLS = ["vessel_id", *REGISTRY_FIELDS, "first_seen", "last_seen", "is_active"]


def registry_current_merge(spark: SparkSession, feed: str, work: str) -> DataFrame:
    """Every vessel ever registered with the fields of its newest snapshot
    (NULLs included), first and last snapshot seen, and whether it is in the
    newest snapshot of all. Vessels are never deleted."""
    target, ckpt = _paths(work)
    rows = file_stream(spark, "vessels", feed)
    newest = F.max(F.struct(F.col("snapshot_date"), *[F.col(c) for c in REGISTRY_FIELDS]))
    run_upsert_stream(
        rows, ["vessel_id"],
        [newest.alias("_r"), F.min("snapshot_date").alias("first_seen")],
        lambda b: b.select("vessel_id", *[F.col(f"_r.{c}").alias(c) for c in REGISTRY_FIELDS],
                           "first_seen", F.col("_r.snapshot_date").alias("last_seen")),
        target, ckpt)
    current = read_upserted(spark, target, ["vessel_id"], REGISTRY_MERGE_COLS[:-1])
    newest_day = current.select(F.max("last_seen")).scalar()
    return (current.withColumn("is_active", F.col("last_seen") == newest_day)
            .select(*REGISTRY_MERGE_COLS))


def catch_agg_incremental(spark: SparkSession, feed: str, work: str, vessels: DataFrame,
                          params: FleetParams = DEFAULT) -> DataFrame:
    """The vessel-year catch roll-up kept current as landing lines stream in,
    late lines included: the same filter, call-sign join to the current
    registry (a fixed table) and fourteen columns as the batch roll-up."""
    target, ckpt = _paths(work)
    lines = catch_lines(file_stream(spark, "landings", feed), params)
    cs = "radiokallesignal_seddel"
    reg = registry(vessels).select(F.col("radio_call_sign").alias(cs), "orgnr",
                                               F.col("name").alias("_reg_name"))
    joined = lines.join(reg, cs, "left")
    keys = ["fartoy_id", "orgnr", "_y", cs]
    aggs = [
        F.sum(fixed_point(F.col("rundvekt"), 3)).alias("_grams"),
        F.sum(F.when(F.col("fangstverdi") > 0, fixed_point(F.col("fangstverdi"), 2))
              .otherwise(F.lit(0).cast("long"))).alias("_ore"),
        F.max(F.coalesce(F.col("_reg_name"), F.col("fartoynavn"))).alias("vessel_name"),
        F.max("lengdegruppe").alias("length_group"),
        F.collect_set("redskap_hovedgruppe").alias("_gears"),
        F.max("redskap_hovedgruppe").alias("primary_gear"),
        F.collect_set("siste_fangstdato").alias("_dates"),
        F.collect_set("art").alias("_species"),
        F.max("besetning").alias("max_crew"),
        F.max("bruttotonnasje_annen").alias("gt"),
    ]

    def finalize(b: DataFrame) -> DataFrame:
        return b.select(
            "fartoy_id", "orgnr", F.col("_y").alias("year"), F.col(cs).alias("callsign"),
            "vessel_name", "length_group",
            sorted_distinct_join(F.col("_gears"), "/").alias("gear_types"), "primary_gear",
            rounded_ratio(F.col("_grams"), 1_000_000, 1).alias("catch_tonnes"),
            rounded_ratio(F.col("_ore"), 100_000, 0).alias("catch_value_knok"),
            F.size("_dates").cast("long").alias("landing_days"),
            F.size("_species").cast("long").alias("n_species"), "max_crew", "gt")

    run_upsert_stream(joined, keys, aggs, finalize, target, ckpt)
    return read_upserted(spark, target, ["fartoy_id", "orgnr", "year", "callsign"],
                         CATCH_AGG_COLS)


def landings_dedup_stream(spark: SparkSession, feed: str, work: str) -> DataFrame:
    """Landing lines appended once each to a clean table: a line delivered
    again, equal in all sixteen columns, is dropped; lines sharing an id but
    differing anywhere are all kept. The file sink's commit log and the
    dedup state, a fingerprint for each line, make restarts and replays exactly-once."""
    target, ckpt = _paths(work)
    rows = (file_stream(spark, "landings", feed).withColumn("_row", fingerprint(LANDING_COLS))
            .dropDuplicates(["_row"]).drop("_row"))
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.schema(INPUT_SCHEMAS["landings"]).parquet(target).select(*LANDING_COLS)


def ledger_event_windows(spark: SparkSession, feed: str, work: str,
                         lateness_days: int = 30, files_per_batch: int = 30) -> DataFrame:
    """Events per upstream source and valid day, counted as ledger files
    stream in. An event is too late, and dropped, if its daily file came more than
    ``lateness_days`` after the day it became valid. Each file carries this watermark
    itself, so counts depend neither on batches nor on the order of files. The
    state holds one number per source and day."""
    target, ckpt = _paths(work)
    rows = (file_stream(spark, "ledger", feed, files_per_batch)
            .withColumn("valid_day", F.to_date("valid_time"))
            .where(F.date_diff("file_date", "valid_day") <= lateness_days))
    run_upsert_stream(rows, ["valid_day", "data_source"], [F.count(F.lit(1)).alias("n_events")],
                      lambda b: b, target, ckpt)
    return read_upserted(spark, target, ["valid_day", "data_source"],
                         ["valid_day", "data_source", "n_events"])
