"""hourtally: an hourly event-activity pipeline on Spark.

Gzipped newline-delimited JSON events from several origins are validated and
written to a Parquet lake partitioned by UTC day, UTC hour and origin, rolled up
into hourly activity counts, staged as one Parquet file per (hour, origin)
slice, and loaded into a table once per file version.  Every step is a
DataFrame transformation that works on any set of slices at once, so one hour,
a backfill range, or a Structured Streaming micro-batch run the same code.
"""

__version__ = "0.1.0"
