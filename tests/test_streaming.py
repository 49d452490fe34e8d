import os

from pyspark.sql import functions as F

from hourtally.sources.listing import origins_frame
from hourtally.streaming.events import (
    StreamTargets,
    event_file_stream,
    hourly_counts_stream,
    process_event_batch,
    read_rejected_files,
    read_stream_lake,
    run_event_stream,
)

from tests.golden import FILE_A, FILE_B, FOLDER, write_lines


def test_stream_restarts_reject_bad_files_and_quarantine(spark, workdir):
    landing = os.path.join(workdir, "landing")
    targets = StreamTargets(
        lake_root=os.path.join(workdir, "lake"),
        quarantine_root=os.path.join(workdir, "quarantine"),
        rejected_root=os.path.join(workdir, "rejected"),
        rollup_stage_root=os.path.join(workdir, "stage"),
    )
    checkpoint = os.path.join(workdir, "checkpoint")
    origins = origins_frame(spark)

    write_lines(landing, f"{FOLDER}/a.json.gz", FILE_A)
    run_event_stream(spark, landing, origins, checkpoint, targets)
    assert read_stream_lake(spark, targets.lake_root).count() == 6

    # A restart with nothing new adds nothing.
    run_event_stream(spark, landing, origins, checkpoint, targets)
    assert read_stream_lake(spark, targets.lake_root).count() == 6

    # Next wave: a good file and a made-up broken upload, which is rejected whole.
    write_lines(landing, f"{FOLDER}/b.json.gz", FILE_B)
    write_lines(landing, f"{FOLDER}/c.json.gz", [FILE_B[0], "{oops", '{"a_unique_identifier":"x"}'])
    run_event_stream(spark, landing, origins, checkpoint, targets)
    lake = read_stream_lake(spark, targets.lake_root)
    assert lake.count() == 8
    assert lake.where(F.col("occurred_at_hour_utc") == "2024-01-01 10:00:00").count() == 6

    rejected = read_rejected_files(spark, targets.rejected_root).collect()
    assert [tuple(r) for r in rejected] == [(f"{FOLDER}/c.json.gz", "prod-app", FOLDER[-10:], 3, 2, 2, "not_json")]
    quarantine = spark.read.parquet(targets.quarantine_root).collect()
    assert sorted((r.line_no, r.reason) for r in quarantine) == [(2, "not_json"), (3, "bad_id")]

    # The rollup of touched slices was recomputed: hour 10 now counts the second file too.
    roll = spark.read.parquet(targets.rollup_stage_root)
    hour10 = roll.where(F.col("occurred_at_hour_utc") == "2024-01-01 10:00:00")
    assert hour10.agg(F.sum("event_count")).first()[0] == 6


def test_rewritten_file_is_not_read_again(spark, workdir):
    landing = os.path.join(workdir, "landing")
    targets = StreamTargets(lake_root=os.path.join(workdir, "lake"))
    checkpoint = os.path.join(workdir, "checkpoint")
    origins = origins_frame(spark)
    write_lines(landing, f"{FOLDER}/a.json.gz", FILE_A)
    run_event_stream(spark, landing, origins, checkpoint, targets)
    write_lines(landing, f"{FOLDER}/a.json.gz", FILE_A + FILE_B)
    run_event_stream(spark, landing, origins, checkpoint, targets)
    assert read_stream_lake(spark, targets.lake_root).count() == 6


def test_windowed_counts_close_with_watermark_and_drop_late_events(spark, workdir):
    landing = os.path.join(workdir, "landing")
    out, checkpoint = os.path.join(workdir, "counts"), os.path.join(workdir, "checkpoint")
    origins = origins_frame(spark)

    def run():
        stream = hourly_counts_stream(spark, landing, origins, watermark="2 hours")
        q = (stream.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    write_lines(landing, f"{FOLDER}/a.json.gz", FILE_A)
    run()
    # Made-up events much later advance the watermark past 2024-01-01 and close its windows.
    write_lines(landing, "some-partition/prod-app/2024-01-03/d.json.gz",
                ['{"a_unique_identifier":9,"event_type":"click","occurred_at":"2024-01-03T12:00:00Z"}'])
    run()
    # A made-up event for a closed window arrives afterwards and is dropped.
    write_lines(landing, "some-partition/prod-app/2024-01-03/e.json.gz",
                ['{"a_unique_identifier":9,"event_type":"click","occurred_at":"2024-01-01T10:30:00Z"}'])
    run()
    run()
    got = {(r.occurred_at_hour_utc, r.event_type): r.events for r in spark.read.parquet(out).collect()}
    assert got[("2024-01-01 10:00:00", "click")] == 3
    assert got[("2024-01-01 10:00:00", "view")] == 1
    assert got[("2024-01-01 11:00:00", "view")] == 1
    assert got[("2023-12-31 22:00:00", "view")] == 1
    assert ("2024-01-03 12:00:00", "click") not in got


def test_replayed_batch_replaces_what_a_crash_left(spark, workdir):
    landing, lake = os.path.join(workdir, "landing"), os.path.join(workdir, "lake")
    paths = [write_lines(landing, f"{FOLDER}/{name}.json.gz", lines) for name, lines in (("a", FILE_A), ("b", FILE_B))]
    batch = spark.read.text(paths).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"))
    targets, origins = StreamTargets(lake_root=lake), origins_frame(spark)

    def replay():
        process_event_batch(batch, origins, landing, targets)
        return sorted(map(str, read_stream_lake(spark, lake).collect()))

    whole = replay()
    assert len(whole) == 8
    # As after a crash in the middle of a commit: one folder holds a single row of its file.
    hour = next(path for path, _, files in os.walk(lake) if "10%3A00" in path and any(f.endswith(".parquet") for f in files))
    one = spark.read.parquet(hour).limit(1)
    spark.createDataFrame(one.collect(), one.schema).write.mode("overwrite").parquet(hour)
    assert read_stream_lake(spark, lake).count() < 8
    assert replay() == whole


def test_future_dated_events_do_not_close_windows(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "counts")
    event = '{{"a_unique_identifier":1,"event_type":"click","occurred_at":"{0}"}}'
    # Made-up events; the first file's clock is two days ahead of its delivery.
    for n, times in enumerate((["2024-01-03T12:00:00Z"], ["2024-01-01T10:30:00Z"], ["2024-01-01T20:00:00Z"], ["2024-01-01T20:01:00Z"])):
        path = write_lines(landing, f"{FOLDER}/{n}.json.gz", [event.format(t) for t in times])
        at = 1_704_141_000 + n  # 2024-01-01 20:30 UTC
        os.utime(path, (at, at))
        stream = hourly_counts_stream(spark, landing, origins_frame(spark), watermark="2 hours")
        (stream.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", os.path.join(workdir, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    assert [(r.occurred_at_hour_utc, r.events) for r in spark.read.parquet(out).collect()] == [("2024-01-01 10:00:00", 1)]


def test_future_dated_events_are_counted_in_their_own_hour(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "counts")
    # Made-up events; the first file's clock is 45 minutes ahead of its delivery at 20:30 UTC.
    files = [("2024-01-01T21:15:00Z", 0), ("2024-01-01T21:20:00Z", 3600), ("2024-01-02T12:00:00Z", 86_400), ("2024-01-02T12:01:00Z", 86_400)]
    for n, (time, after) in enumerate(files):
        path = write_lines(landing, f"{FOLDER}/{n}.json.gz", [f'{{"a_unique_identifier":1,"event_type":"click","occurred_at":"{time}"}}'])
        os.utime(path, (1_704_141_000 + after,) * 2)
        stream = hourly_counts_stream(spark, landing, origins_frame(spark), watermark="2 hours")
        (stream.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", os.path.join(workdir, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    assert [(r.occurred_at_hour_utc, r.events) for r in spark.read.parquet(out).collect()] == [("2024-01-01 21:00:00", 2)]


def test_files_are_listed_by_folder_not_one_by_one(spark, workdir):
    landing = os.path.join(workdir, "landing")
    for n in range(40):
        write_lines(landing, f"{FOLDER}/{n}.json.gz", FILE_A[:1])
    # Spark starts a job of its own to list more than 32 paths.
    spark.sparkContext.setJobGroup("one-folder", "listing a folder of 40 files")
    try:
        event_file_stream(spark, landing)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("one-folder")) == []
