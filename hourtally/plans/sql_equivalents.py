"""The same results stated as DuckDB SQL, over the input tables registered as views.

Each constant computes what the job of the same name in ``queries`` returns,
written independently with DuckDB's JSON and time functions, so the Spark jobs
can be checked against a second engine.  Jobs whose output includes the
processing time, or that are estimates, have no constant here.
"""

# Event-file lines of configured origins, parsed and checked (shared by many statements).
PARSED_LINES_CTE = r"""
WITH ev_lines AS (
    SELECT l.object_key, l.line_no, l.body, o.origin AS event_origin,
           regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS folder_day
    FROM activity_lines l
    JOIN data_origins o
      ON regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) = o.listing_prefix
    WHERE l.object_key LIKE '%.json.gz'
),
ev_dated AS (
    SELECT * FROM ev_lines
    WHERE folder_day <> '' AND strftime(try_strptime(folder_day, '%Y-%m-%d'), '%Y-%m-%d') = folder_day
),
ev_valid_text AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS json_body FROM ev_dated
),
ev_json AS (
    SELECT *, coalesce(json_type(json_body) = 'OBJECT', false) AS is_obj FROM ev_valid_text
),
ev_obj AS (
    SELECT *, CASE WHEN is_obj THEN json_body END AS obj FROM ev_json
),
ev_fields AS (
    SELECT *,
        json_type(obj, '$.a_unique_identifier') AS a_type,
        json_extract_string(obj, '$.a_unique_identifier') AS a_text,
        json_type(obj, '$.another_id') AS b_type,
        json_extract_string(obj, '$.another_id') AS b_text,
        json_type(obj, '$.occurred_at') AS t_type,
        json_extract_string(obj, '$.occurred_at') AS t_text
    FROM ev_obj
),
ev_checked AS (
    SELECT *,
        (a_type IS NOT NULL AND a_type <> 'NULL'
            AND NOT coalesce(regexp_full_match(a_text, '-?[0-9]{1,10}')
                 AND try_cast(a_text AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) AS a_bad,
        (b_type IS NOT NULL AND b_type <> 'NULL'
            AND NOT coalesce(regexp_full_match(b_text, '-?[0-9]{1,10}')
                 AND try_cast(b_text AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) AS b_bad,
        CASE WHEN t_type = 'VARCHAR'
                  AND regexp_full_match(t_text,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_cast(CASE WHEN regexp_matches(t_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN t_text
                                ELSE t_text || 'Z' END AS TIMESTAMPTZ)
        END AS t_parsed
    FROM ev_fields
),
parsed AS (
    SELECT object_key, line_no, body, event_origin, folder_day,
        CASE WHEN NOT is_obj THEN 'not_json'
             WHEN a_bad OR b_bad THEN 'bad_id'
             WHEN t_type IS NOT NULL AND t_type <> 'NULL' AND t_parsed IS NULL THEN 'bad_time'
        END AS reason,
        CAST(CASE WHEN a_type IS NOT NULL AND a_type <> 'NULL' THEN a_text END AS INTEGER) AS a_int,
        CAST(CASE WHEN b_type IS NOT NULL AND b_type <> 'NULL' THEN b_text END AS INTEGER) AS b_int,
        CASE WHEN json_type(obj, '$.event_type') <> 'NULL' THEN json_extract_string(obj, '$.event_type') END
            AS event_type,
        CASE WHEN json_type(obj, '$.source') <> 'NULL' THEN json_extract_string(obj, '$.source') END AS source,
        CASE WHEN json_type(obj, '$.raw') <> 'NULL' THEN CAST(json_extract(obj, '$.raw') AS VARCHAR) END AS raw,
        CAST(timezone('UTC', t_parsed) AS TIMESTAMP) AS occurred_at
    FROM ev_checked
),
valid AS (
    SELECT *, strftime(occurred_at, '%Y-%m-%d') AS occurred_at_date_utc,
              strftime(occurred_at, '%Y-%m-%d %H:00:00') AS occurred_at_hour_utc
    FROM parsed WHERE reason IS NULL
),
failed_units AS (
    SELECT DISTINCT event_origin, folder_day FROM parsed WHERE reason IS NOT NULL
),
lake AS (
    SELECT a_int AS a_unique_identifier, b_int AS another_id, event_type, occurred_at, source, raw,
           occurred_at_date_utc, occurred_at_hour_utc, event_origin
    FROM valid v
    WHERE folder_day BETWEEN '2024-01-01' AND '2024-03-31'
      AND occurred_at IS NOT NULL
      AND occurred_at_date_utc BETWEEN '2024-01-01' AND '2024-03-31'
      AND NOT EXISTS (SELECT 1 FROM failed_units f
                      WHERE f.event_origin = v.event_origin AND f.folder_day = v.folder_day)
)
"""

TAG_ORIGIN_SQL = PARSED_LINES_CTE + "SELECT object_key, line_no, event_origin FROM ev_dated"

QUARANTINE_BAD_LINES_SQL = PARSED_LINES_CTE + """
SELECT object_key, line_no, event_origin, reason, body FROM parsed WHERE reason IS NOT NULL
"""

EVENT_TIME_BUCKETS_SQL = PARSED_LINES_CTE + """
SELECT object_key, line_no, occurred_at, occurred_at_date_utc, occurred_at_hour_utc
FROM valid WHERE occurred_at IS NOT NULL
"""

LAKE_ROWS_SQL = PARSED_LINES_CTE + "SELECT * FROM lake"

HOURLY_ACTIVITY_COUNTS_SQL = PARSED_LINES_CTE + """
SELECT occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier, another_id, event_type, event_origin,
       count(*) AS event_count
FROM lake GROUP BY ALL
"""

FILTER_SLICE_SQL = PARSED_LINES_CTE + """
SELECT * FROM lake
WHERE occurred_at_date_utc = '2024-01-02' AND occurred_at_hour_utc = '2024-01-02 10:00:00'
  AND event_origin = 'prod-app'
"""

HOURLY_ORIGIN_VOLUME_SQL = PARSED_LINES_CTE + """
SELECT occurred_at_hour_utc, event_origin, count(*) AS events,
       count(DISTINCT a_unique_identifier) AS distinct_ids,
       count(*) FILTER (WHERE a_unique_identifier IS NULL) AS null_id_events,
       count(DISTINCT event_type) AS event_types
FROM lake GROUP BY ALL
"""

DAILY_ACTIVITY_TOTALS_SQL = PARSED_LINES_CTE + """
SELECT occurred_at_date_utc, event_origin, event_type, count(*) AS event_count,
       count(DISTINCT a_unique_identifier) AS distinct_ids, count(DISTINCT occurred_at_hour_utc) AS active_hours
FROM lake GROUP BY ALL
"""

SOURCE_BREAKDOWN_SQL = PARSED_LINES_CTE + """
SELECT occurred_at_date_utc, event_origin, source, count(*) AS events FROM lake GROUP BY ALL
"""

TOP_IDENTIFIERS_DAILY_SQL = PARSED_LINES_CTE + """
, totals AS (SELECT occurred_at_date_utc, event_origin, count(*) AS total FROM lake GROUP BY ALL),
per_id AS (
    SELECT occurred_at_date_utc, event_origin, a_unique_identifier, count(*) AS events
    FROM lake WHERE a_unique_identifier IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY occurred_at_date_utc, event_origin
                                 ORDER BY events DESC, a_unique_identifier ASC) AS rank
    FROM per_id
)
SELECT r.occurred_at_date_utc, r.event_origin, CAST(r.rank AS INTEGER) AS rank, r.a_unique_identifier, r.events,
       r.events / t.total AS share
FROM ranked r JOIN totals t USING (occurred_at_date_utc, event_origin)
WHERE r.rank <= 10
"""

DUPLICATE_EVENT_LINES_SQL = PARSED_LINES_CTE + """
SELECT event_origin, body, count(*) AS copies, count(DISTINCT object_key) AS files
FROM valid GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVING_EVENTS_SQL = PARSED_LINES_CTE + """
SELECT object_key, line_no, event_origin, folder_day, occurred_at_date_utc,
       CAST(date_diff('day', CAST(folder_day AS DATE), CAST(occurred_at_date_utc AS DATE)) AS INTEGER) AS days_off
FROM valid WHERE occurred_at IS NOT NULL AND occurred_at_date_utc <> folder_day
"""

_FILE_TIMES = """
, timed AS (
    SELECT v.*, CAST(timezone('UTC', o.last_modified) AS TIMESTAMP) AS last_modified
    FROM valid v JOIN object_listing o USING (object_key)
    WHERE v.occurred_at IS NOT NULL
)
"""

FUTURE_DATED_EVENTS_SQL = PARSED_LINES_CTE + _FILE_TIMES + """
SELECT object_key, line_no, occurred_at, last_modified,
       CAST(floor(date_diff('microsecond', last_modified, occurred_at) / 1e6) AS BIGINT) AS ahead_seconds
FROM timed WHERE occurred_at > last_modified
"""

ARRIVAL_LAG_PROFILE_SQL = PARSED_LINES_CTE + _FILE_TIMES + """
, lags AS (
    SELECT event_origin, folder_day,
           CAST(floor(date_diff('microsecond', occurred_at, last_modified) / 1e6) AS BIGINT) AS lag
    FROM timed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_origin, folder_day ORDER BY lag) AS rn,
           count(*) OVER (PARTITION BY event_origin, folder_day) AS n
    FROM lags
)
SELECT event_origin, folder_day, count(*) AS events,
       min(lag) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_lag_s,
       min(lag) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_lag_s,
       max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 7200) AS late_events
FROM ranked GROUP BY ALL
"""

LATE_FILE_AFFECTED_SLICES_SQL = PARSED_LINES_CTE + _FILE_TIMES + """
SELECT occurred_at_hour_utc, event_origin, count(*) AS late_events, count(DISTINCT object_key) AS late_files,
       max(last_modified) AS last_arrival
FROM timed
WHERE last_modified > CAST(occurred_at_hour_utc AS TIMESTAMP) + INTERVAL 1 HOUR
GROUP BY ALL
"""

UNKNOWN_FIELD_REPORT_SQL = PARSED_LINES_CTE + """
, keys AS (
    SELECT DISTINCT object_key, line_no, event_origin, folder_day, unnest(json_keys(obj)) AS field_name
    FROM ev_obj WHERE is_obj
)
SELECT event_origin, field_name, count(*) AS lines, min(folder_day) AS first_day, max(folder_day) AS last_day
FROM keys
WHERE field_name NOT IN ('a_unique_identifier', 'another_id', 'event_type', 'occurred_at', 'source', 'raw')
GROUP BY ALL
"""

_LISTED_FOLDERS = """
WITH listed AS (
    SELECT l.*, o.origin AS event_origin,
           regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS folder_day
    FROM object_listing l
    JOIN data_origins o
      ON regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) = o.listing_prefix
),
listed_dated AS (
    SELECT * FROM listed
    WHERE folder_day <> '' AND strftime(try_strptime(folder_day, '%Y-%m-%d'), '%Y-%m-%d') = folder_day
)
"""

LIST_SOURCE_FILES_SQL = _LISTED_FOLDERS + """
SELECT object_key, event_origin, folder_day, size_bytes, CAST(timezone('UTC', last_modified) AS TIMESTAMP) AS last_modified,
       (object_key LIKE '%.json.gz' AND size_bytes > 0) AS is_event_file
FROM listed_dated
"""

REDELIVERED_FILES_SQL = """
SELECT etag, count(*) AS copies, list_sort(list(object_key)) AS object_keys,
       CAST(timezone('UTC', min(last_modified)) AS TIMESTAMP) AS first_modified,
       CAST(timezone('UTC', max(last_modified)) AS TIMESTAMP) AS last_modified
FROM object_listing
WHERE object_key LIKE '%.json.gz' AND size_bytes > 0
GROUP BY etag HAVING count(*) >= 2
"""

_UNIT_GRID = """
, days AS (
    SELECT strftime(d, '%Y-%m-%d') AS folder_day
    FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
),
grid AS (SELECT o.origin AS event_origin, d.folder_day FROM data_origins o CROSS JOIN days d)
"""

EMPTY_INPUT_RUNS_SQL = _LISTED_FOLDERS + _UNIT_GRID + """
SELECT g.event_origin, g.folder_day, CAST(0 AS BIGINT) AS total_target_files
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM listed_dated l WHERE l.event_origin = g.event_origin AND l.folder_day = g.folder_day)
"""

FILE_VALIDATION_STATUS_SQL = PARSED_LINES_CTE + """
, listed AS (
    SELECT l.object_key, o.origin AS event_origin,
           regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS folder_day
    FROM object_listing l
    JOIN data_origins o
      ON regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) = o.listing_prefix
    WHERE l.object_key LIKE '%.json.gz'
),
files AS (
    SELECT * FROM listed
    WHERE folder_day <> '' AND strftime(try_strptime(folder_day, '%Y-%m-%d'), '%Y-%m-%d') = folder_day
),
per_file AS (
    SELECT object_key, count(*) AS lines, count(reason) AS invalid_lines FROM parsed GROUP BY object_key
),
status AS (
    SELECT f.object_key, f.event_origin, f.folder_day, coalesce(p.lines, 0) AS lines,
           coalesce(p.invalid_lines, 0) AS invalid_lines
    FROM files f LEFT JOIN per_file p USING (object_key)
)
SELECT object_key, event_origin, folder_day, CAST(lines AS BIGINT) AS lines,
       CAST(invalid_lines AS BIGINT) AS invalid_lines,
       bool_or(invalid_lines > 0) OVER (PARTITION BY event_origin, folder_day) AS unit_failed
FROM status
"""

_UNIT_METRICS_CTE = PARSED_LINES_CTE + """
, listed AS (
    SELECT l.*, o.origin AS event_origin,
           regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS folder_day
    FROM object_listing l
    JOIN data_origins o
      ON regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) = o.listing_prefix
),
listing_stats AS (
    SELECT event_origin, folder_day, count(*) AS total_target_files,
           count(*) FILTER (WHERE object_key LIKE '%.json.gz' AND size_bytes > 0) AS event_files
    FROM listed
    WHERE folder_day <> '' AND strftime(try_strptime(folder_day, '%Y-%m-%d'), '%Y-%m-%d') = folder_day
    GROUP BY ALL
),
line_stats AS (
    SELECT p.event_origin, p.folder_day, count(*) AS lines, count(p.reason) AS invalid_lines,
           count(*) FILTER (WHERE p.reason IS NULL AND p.occurred_at IS NOT NULL
                            AND strftime(p.occurred_at, '%Y-%m-%d') BETWEEN '2024-01-01' AND '2024-03-31') AS rows_written,
           count(*) FILTER (WHERE p.reason IS NULL AND p.occurred_at IS NULL) AS rows_null_time,
           count(*) FILTER (WHERE p.reason IS NULL AND p.occurred_at IS NOT NULL
                            AND strftime(p.occurred_at, '%Y-%m-%d') NOT BETWEEN '2024-01-01' AND '2024-03-31') AS rows_out_of_range
    FROM parsed p GROUP BY ALL
),
days AS (
    SELECT strftime(d, '%Y-%m-%d') AS folder_day
    FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
),
grid AS (SELECT o.origin AS event_origin, d.folder_day FROM data_origins o CROSS JOIN days d),
m AS (
    SELECT g.event_origin, g.folder_day,
           coalesce(ls.total_target_files, 0) AS total_target_files, coalesce(ls.event_files, 0) AS event_files,
           coalesce(li.lines, 0) AS lines, coalesce(li.invalid_lines, 0) AS invalid_lines,
           coalesce(li.rows_written, 0) AS rows_written, coalesce(li.rows_null_time, 0) AS rows_null_time,
           coalesce(li.rows_out_of_range, 0) AS rows_out_of_range
    FROM grid g
    LEFT JOIN listing_stats ls USING (event_origin, folder_day)
    LEFT JOIN line_stats li USING (event_origin, folder_day)
),
s AS (
    SELECT *, CASE WHEN total_target_files = 0 THEN 'empty' WHEN invalid_lines > 0 THEN 'failed' ELSE 'ok' END AS status
    FROM m
)
"""

RUN_METRICS_SQL = _UNIT_METRICS_CTE + """
SELECT event_origin, folder_day, CAST(total_target_files AS BIGINT) AS total_target_files,
       CAST(event_files AS BIGINT) AS event_files, CAST(lines AS BIGINT) AS lines,
       CAST(invalid_lines AS BIGINT) AS invalid_lines, status,
       CAST(CASE WHEN status = 'ok' THEN rows_written ELSE 0 END AS BIGINT) AS rows_written,
       CAST(CASE WHEN status = 'ok' THEN rows_null_time ELSE 0 END AS BIGINT) AS rows_null_time,
       CAST(CASE WHEN status = 'ok' THEN rows_out_of_range ELSE 0 END AS BIGINT) AS rows_out_of_range
FROM s
"""

SLICE_GRID_SQL = """
WITH hours AS (
    SELECT h FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00' + INTERVAL 1 HOUR,
                        INTERVAL 1 HOUR) t(h)
)
SELECT strftime(h, '%Y-%m-%d') AS occurred_at_date_utc, strftime(h, '%Y-%m-%d %H:00:00') AS occurred_at_hour_utc,
       o.origin AS event_origin, strftime(h + INTERVAL 1 HOUR, '%Y-%m-%d-%H:00') AS partition_key
FROM hours CROSS JOIN data_origins o
"""

SLICE_EXPORT_PATHS_SQL = """
WITH hours AS (
    SELECT h FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00' + INTERVAL 1 HOUR,
                        INTERVAL 1 HOUR) t(h)
)
SELECT strftime(h, '%Y-%m-%d %H:00:00') AS occurred_at_hour_utc, o.origin AS event_origin,
       'stage/aggregates/rollups/' || strftime(h + INTERVAL 1 HOUR, '%Y-%m-%d-%H:00') || '/' || o.origin || '.parquet'
           AS export_path
FROM hours CROSS JOIN data_origins o
"""

SLICE_COVERAGE_GAPS_SQL = _UNIT_METRICS_CTE + """
, hours AS (
    SELECT h FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00' + INTERVAL 1 HOUR,
                        INTERVAL 1 HOUR) t(h)
),
slices AS (
    SELECT strftime(h, '%Y-%m-%d') AS day, strftime(h, '%Y-%m-%d %H:00:00') AS occurred_at_hour_utc,
           o.origin AS event_origin
    FROM hours CROSS JOIN data_origins o
),
gaps AS (
    SELECT * FROM slices sl
    WHERE NOT EXISTS (SELECT 1 FROM lake k WHERE k.occurred_at_hour_utc = sl.occurred_at_hour_utc
                                             AND k.event_origin = sl.event_origin)
)
SELECT g.occurred_at_hour_utc, g.event_origin,
       CASE WHEN coalesce(m.invalid_lines, 0) > 0 THEN 'unit_failed'
            WHEN coalesce(m.total_target_files, 0) = 0 THEN 'no_files'
            ELSE 'no_events' END AS cause
FROM gaps g LEFT JOIN s m ON m.event_origin = g.event_origin AND m.folder_day = g.day
"""

# ---- stage versions and load history ----------------------------------------------------------

_VERSIONS = """
WITH versions AS (
    SELECT stage_path, file_md5, max(file_modified) AS file_modified, count(*) AS rows
    FROM rollup_stage_rows GROUP BY stage_path, file_md5
),
current_versions AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY stage_path ORDER BY file_modified DESC, file_md5 DESC) = 1
),
loaded AS (
    SELECT DISTINCT stage_path, content_md5 AS file_md5 FROM load_history WHERE status = 'LOADED'
)
"""

LOAD_NEW_FILES_ONLY_SQL = _VERSIONS + """
SELECT c.stage_path, c.file_md5, CAST(timezone('UTC', c.file_modified) AS TIMESTAMP) AS file_modified,
       CAST(c.rows AS BIGINT) AS rows
FROM current_versions c
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.stage_path = c.stage_path AND l.file_md5 = c.file_md5)
"""

STAGE_LOAD_RECONCILIATION_SQL = _VERSIONS + """
, hist AS (SELECT DISTINCT * FROM load_history),
per AS (
    SELECT stage_path, content_md5 AS file_md5, count(*) AS load_records,
           arg_max(row_count, last_load_time) FILTER (WHERE status = 'LOADED') AS loaded_rows,
           count(*) FILTER (WHERE status = 'LOADED') AS loaded_records
    FROM hist GROUP BY ALL
)
SELECT v.stage_path, v.file_md5, CAST(v.rows AS BIGINT) AS stage_rows,
       CAST(coalesce(p.load_records, 0) AS BIGINT) AS load_records,
       CAST(p.loaded_rows AS BIGINT) AS loaded_rows,
       CASE WHEN coalesce(p.loaded_records, 0) = 0 THEN 'not_loaded'
            WHEN p.loaded_rows IS DISTINCT FROM v.rows THEN 'mismatch'
            ELSE 'ok' END AS state
FROM versions v LEFT JOIN per p USING (stage_path, file_md5)
"""

LOAD_HISTORY_SUMMARY_SQL = """
WITH hist AS (SELECT DISTINCT * FROM load_history)
SELECT strftime(timezone('UTC', last_load_time), '%Y-%m-%d') AS load_day, status,
       count(DISTINCT (stage_path, content_md5)) AS files,
       CAST(sum(coalesce(row_count, 0)) AS BIGINT) AS rows_loaded,
       min(first_error_message) AS first_error
FROM hist GROUP BY ALL
"""

DOUBLE_LOADED_SLICES_SQL = _VERSIONS + """
, appended AS (
    SELECT r.stage_path, r.file_md5, max(r.file_modified) AS file_modified,
           sum(try_cast(r.event_count AS BIGINT)) AS events
    FROM rollup_stage_rows r JOIN loaded l USING (stage_path, file_md5)
    GROUP BY ALL
)
SELECT stage_path, CAST(count(*) AS BIGINT) AS versions,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS appended_events,
       CAST(coalesce(arg_max(events, (file_modified, file_md5)), 0) AS BIGINT) AS correct_events
FROM appended GROUP BY stage_path HAVING count(*) >= 2
"""

SURROGATE_KEY_COLLISIONS_SQL = _VERSIONS + """
SELECT r.stage_path, r._surrogate_key, count(*) AS rows, count(DISTINCT r.another_id) AS another_ids
FROM rollup_stage_rows r JOIN current_versions c USING (stage_path, file_md5)
GROUP BY ALL HAVING count(*) >= 2
"""

# ---- scheduler runs -------------------------------------------------------------------------------

RESOLVE_PARTITION_KEYS_SQL = """
WITH keys AS (SELECT DISTINCT partition_key FROM run_requests),
parsed AS (
    SELECT partition_key,
           CASE WHEN regexp_full_match(partition_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}')
                THEN try_strptime(partition_key, '%Y-%m-%d-%H:%M') END AS t
    FROM keys
)
SELECT partition_key, t IS NOT NULL AS valid,
       strftime(date_trunc('hour', t) - INTERVAL 1 HOUR, '%Y-%m-%d') AS target_date,
       strftime(date_trunc('hour', t) - INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS target_hour
FROM parsed
"""

_JOB_RUNS = """
WITH runs AS (
    SELECT DISTINCT r.*,
           strftime(date_trunc('hour', try_strptime(r.partition_key, '%Y-%m-%d-%H:%M')) - INTERVAL 1 HOUR,
                    '%Y-%m-%d %H:00:00') AS occurred_at_hour_utc
    FROM run_requests r
    WHERE r.job_name = 'hourly_rollup_job'
      AND regexp_full_match(r.partition_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}')
      AND try_strptime(r.partition_key, '%Y-%m-%d-%H:%M') IS NOT NULL
      AND r.data_origin IN (SELECT origin FROM data_origins)
),
per_slice AS (
    SELECT occurred_at_hour_utc, data_origin,
           arg_max(status, (start_time, run_id)) AS last_status,
           arg_max(run_id, (start_time, run_id)) AS last_run_id,
           count(DISTINCT run_id) AS runs,
           count(DISTINCT run_id) FILTER (WHERE status = 'SUCCESS') AS successes,
           arg_max(floor(date_diff('microsecond', start_time, end_time) / 1e6), (start_time, run_id))
               FILTER (WHERE end_time IS NOT NULL) AS last_duration_s
    FROM runs GROUP BY ALL
)
"""

RERUN_STOPPED_SLICES_SQL = _JOB_RUNS + """
SELECT occurred_at_hour_utc, data_origin,
       strftime(CAST(occurred_at_hour_utc AS TIMESTAMP) + INTERVAL 1 HOUR, '%Y-%m-%d-%H:00') AS partition_key,
       last_status, last_run_id, CAST(runs AS BIGINT) AS attempts
FROM per_slice WHERE last_status <> 'SUCCESS'
"""

SLICE_STATUS_BOARD_SQL = _JOB_RUNS + """
SELECT occurred_at_hour_utc, data_origin, last_status, CAST(runs AS BIGINT) AS runs,
       CAST(successes AS BIGINT) AS successes, CAST(last_duration_s AS BIGINT) AS last_duration_s
FROM per_slice
"""

INVALID_RUN_REQUESTS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_requests WHERE job_name = 'hourly_rollup_job'),
checked AS (
    SELECT r.*,
           CASE WHEN NOT coalesce(regexp_full_match(r.partition_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}')
                                  AND try_strptime(r.partition_key, '%Y-%m-%d-%H:%M') IS NOT NULL, false)
                THEN 'bad_partition_key'
                WHEN r.data_origin IS NULL OR r.data_origin NOT IN (SELECT origin FROM data_origins)
                THEN 'unknown_origin' END AS problem
    FROM runs r
)
SELECT run_id, job_name, partition_key, data_origin, status, launched_by,
       CAST(timezone('UTC', start_time) AS TIMESTAMP) AS start_time,
       CAST(timezone('UTC', end_time) AS TIMESTAMP) AS end_time, problem
FROM checked WHERE problem IS NOT NULL
"""

UNIT_QUALITY_SUMMARY_SQL = PARSED_LINES_CTE + """
, listed AS (
    SELECT l.*, o.origin AS event_origin,
           regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 2) AS folder_day
    FROM object_listing l
    JOIN data_origins o
      ON regexp_extract(l.object_key, '^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$', 1) = o.listing_prefix
),
listed_dated AS (
    SELECT * FROM listed
    WHERE folder_day <> '' AND strftime(try_strptime(folder_day, '%Y-%m-%d'), '%Y-%m-%d') = folder_day
),
shared AS (
    SELECT etag FROM object_listing WHERE object_key LIKE '%.json.gz' AND size_bytes > 0
    GROUP BY etag HAVING count(*) >= 2
),
files AS (
    SELECT event_origin, folder_day,
           count(*) FILTER (WHERE object_key LIKE '%.json.gz' AND size_bytes > 0) AS files,
           count(*) FILTER (WHERE object_key LIKE '%.json.gz' AND size_bytes > 0
                            AND etag IN (SELECT etag FROM shared)) AS redelivered_files
    FROM listed_dated GROUP BY ALL
),
timed_lines AS (
    SELECT p.*, CAST(timezone('UTC', o.last_modified) AS TIMESTAMP) AS last_modified,
           strftime(p.occurred_at, '%Y-%m-%d') AS day
    FROM parsed p LEFT JOIN object_listing o USING (object_key)
),
per_unit AS (
    SELECT event_origin, folder_day, count(*) AS lines, count(reason) AS invalid_lines,
           count(*) FILTER (WHERE reason IS NULL AND occurred_at IS NOT NULL AND day <> folder_day) AS late_lines,
           count(*) FILTER (WHERE reason IS NULL AND occurred_at IS NOT NULL AND occurred_at > last_modified)
               AS future_lines,
           count(*) FILTER (WHERE reason IS NULL AND occurred_at IS NULL) AS null_time_lines
    FROM timed_lines GROUP BY ALL
),
repeats AS (
    SELECT event_origin, folder_day, sum(n - 1) AS repeated_lines
    FROM (SELECT event_origin, folder_day, body, count(*) AS n FROM parsed WHERE reason IS NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT f.event_origin, f.folder_day,
       CAST(f.files AS BIGINT) AS files, CAST(f.redelivered_files AS BIGINT) AS redelivered_files,
       CAST(coalesce(u.lines, 0) AS BIGINT) AS lines, CAST(coalesce(u.invalid_lines, 0) AS BIGINT) AS invalid_lines,
       CAST(coalesce(r.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(u.late_lines, 0) AS BIGINT) AS late_lines,
       CAST(coalesce(u.future_lines, 0) AS BIGINT) AS future_lines,
       CAST(coalesce(u.null_time_lines, 0) AS BIGINT) AS null_time_lines
FROM files f
LEFT JOIN per_unit u USING (event_origin, folder_day)
LEFT JOIN repeats r USING (event_origin, folder_day)
"""

SALVAGED_LAKE_SQL = PARSED_LINES_CTE + """
SELECT a_int AS a_unique_identifier, b_int AS another_id, event_type, occurred_at, source, raw,
       occurred_at_date_utc, occurred_at_hour_utc, event_origin
FROM valid
WHERE folder_day BETWEEN '2024-01-01' AND '2024-03-31'
  AND occurred_at_date_utc BETWEEN '2024-01-01' AND '2024-03-31'
"""

DISTINCT_EVENTS_SQL = PARSED_LINES_CTE + """
SELECT a_int AS a_unique_identifier, b_int AS another_id, event_type, occurred_at, source, raw,
       occurred_at_date_utc, occurred_at_hour_utc, event_origin
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_origin, body ORDER BY object_key, line_no) AS copy
    FROM valid v
    WHERE folder_day BETWEEN '2024-01-01' AND '2024-03-31'
      AND NOT EXISTS (SELECT 1 FROM failed_units f
                      WHERE f.event_origin = v.event_origin AND f.folder_day = v.folder_day)
)
WHERE copy = 1 AND occurred_at_date_utc BETWEEN '2024-01-01' AND '2024-03-31'
"""

ERASED_LAKE_SQL = PARSED_LINES_CTE + "SELECT * FROM lake WHERE a_unique_identifier IS DISTINCT FROM 7000001"

_SESSIONS_CTE = PARSED_LINES_CTE + """
, gaps AS (
    SELECT event_origin, a_unique_identifier, event_type, occurred_at,
           occurred_at - lag(occurred_at) OVER who > INTERVAL 30 MINUTE AS starts
    FROM lake WHERE a_unique_identifier IS NOT NULL
    WINDOW who AS (PARTITION BY event_origin, a_unique_identifier ORDER BY occurred_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY event_origin, a_unique_identifier ORDER BY occurred_at
                                             RANGE UNBOUNDED PRECEDING) AS session
    FROM gaps
)
"""

ACTIVITY_SESSIONS_SQL = _SESSIONS_CTE + """
SELECT event_origin, a_unique_identifier, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS events
FROM numbered GROUP BY event_origin, a_unique_identifier, session
"""

CONVERSION_FUNNEL_SQL = _SESSIONS_CTE + """
, viewed AS (
    SELECT event_origin, a_unique_identifier, session, strftime(min(occurred_at), '%Y-%m-%d') AS session_day,
           min(occurred_at) FILTER (event_type = 'page_view') AS at
    FROM numbered GROUP BY ALL
),
filled AS (
    SELECT v.event_origin, v.a_unique_identifier, v.session, min(n.occurred_at) AS at
    FROM viewed v JOIN numbered n USING (event_origin, a_unique_identifier, session)
    WHERE n.event_type = 'add_to_cart' AND n.occurred_at > v.at GROUP BY ALL
),
bought AS (
    SELECT DISTINCT f.event_origin, f.a_unique_identifier, f.session
    FROM filled f JOIN numbered n USING (event_origin, a_unique_identifier, session)
    WHERE n.event_type = 'purchase' AND n.occurred_at > f.at
),
days AS (
    SELECT v.event_origin, v.session_day, count(*) AS n, count(v.at) AS one, count(f.session) AS two, count(b.session) AS three
    FROM viewed v LEFT JOIN filled f USING (event_origin, a_unique_identifier, session)
    LEFT JOIN bought b USING (event_origin, a_unique_identifier, session)
    GROUP BY ALL
)
SELECT event_origin, session_day, 1 AS step, 'page_view' AS event_type, one AS sessions, one / n AS share FROM days
UNION ALL SELECT event_origin, session_day, 2, 'add_to_cart', two, two / n FROM days
UNION ALL SELECT event_origin, session_day, 3, 'purchase', three, three / n FROM days
"""

ROLLING_ACTIVE_IDENTIFIERS_SQL = PARSED_LINES_CTE + """
, days AS (
    SELECT origin AS event_origin, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM data_origins
),
seen AS (
    SELECT DISTINCT event_origin, a_unique_identifier AS id, CAST(occurred_at_date_utc AS DATE) AS active_day
    FROM lake WHERE a_unique_identifier IS NOT NULL
)
SELECT d.event_origin, strftime(d.day, '%Y-%m-%d') AS activity_date,
       count(DISTINCT id) FILTER (active_day = d.day) AS active_1d,
       count(DISTINCT id) FILTER (active_day > d.day - 7) AS active_7d, count(DISTINCT id) AS active_30d
FROM days d LEFT JOIN seen s ON s.event_origin = d.event_origin AND active_day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
"""

IDENTIFIER_RETENTION_SQL = PARSED_LINES_CTE + """
, seen AS (
    SELECT DISTINCT event_origin, a_unique_identifier AS id, CAST(date_trunc('week', occurred_at) AS DATE) AS week
    FROM lake WHERE a_unique_identifier IS NOT NULL
),
firsts AS (SELECT event_origin, id, min(week) AS cohort FROM seen GROUP BY ALL),
cohorts AS (SELECT event_origin, cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL),
weeks AS (SELECT *, unnest(range(0, 14)) AS later FROM cohorts),
active AS (SELECT event_origin, cohort, week, count(*) AS n FROM seen JOIN firsts USING (event_origin, id) GROUP BY ALL)
SELECT w.event_origin, strftime(w.cohort, '%Y-%m-%d') AS cohort_week, CAST(later AS INTEGER) AS weeks_later, cohort_size,
       coalesce(n, 0) AS active, coalesce(n, 0) / cohort_size AS retention
FROM weeks w LEFT JOIN active a ON a.event_origin = w.event_origin AND a.cohort = w.cohort AND a.week = w.cohort + 7 * CAST(later AS INTEGER)
WHERE w.cohort + 7 * CAST(later AS INTEGER) <= DATE '2024-03-25'
"""

HOURLY_RUN_INPUTS_SQL = """
WITH runs AS (
    SELECT DISTINCT run_id, partition_key, data_origin, start_time,
           date_trunc('hour', try_strptime(partition_key, '%Y-%m-%d-%H:%M')) - INTERVAL 1 HOUR AS data_hour
    FROM run_requests
    WHERE job_name = 'hourly_rollup_job' AND data_origin IN (SELECT origin FROM data_origins)
      AND regexp_full_match(partition_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}')
),
counted AS (
    SELECT *, (SELECT count(*) FROM object_listing l
               WHERE starts_with(l.object_key, 'some-partition/' || data_origin || '/' || strftime(data_hour, '%Y-%m-%d') || '/')
                 AND l.last_modified <= start_time) AS total_target_files
    FROM runs WHERE data_hour IS NOT NULL
)
SELECT run_id, partition_key, data_origin, start_time, strftime(data_hour, '%Y-%m-%dT%H:00:00') AS adjusted_datetime,
       total_target_files, CASE WHEN total_target_files > 0 THEN strftime(data_hour, '%Y-%m-%d %H:00:00') END AS target_hour
FROM counted
"""

UNIT_INGEST_HISTORY_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (run_id) data_origin AS event_origin, left(adjusted_datetime, 10) AS folder_day, run_id, started_at,
           CASE WHEN finished_at IS NULL THEN 'stopped' WHEN error_message IS NOT NULL THEN 'failed'
                WHEN total_target_files = 0 THEN 'empty' ELSE 'ok' END AS outcome
    FROM ingest_runs WHERE data_origin IN (SELECT origin FROM data_origins)
),
decided AS (
    SELECT run_id, outcome <> lag(outcome) OVER (PARTITION BY event_origin, folder_day ORDER BY started_at, run_id) AS flip
    FROM runs WHERE outcome IN ('ok', 'failed')
)
SELECT event_origin, folder_day, CAST(row_number() OVER unit AS INTEGER) AS run_no, run_id, started_at, outcome,
       count(*) FILTER (flip) OVER unit AS flips
FROM runs LEFT JOIN decided USING (run_id)
WINDOW unit AS (PARTITION BY event_origin, folder_day ORDER BY started_at, run_id)
"""

ROLLUP_CHANGE_FEED_SQL = """
WITH versions AS (
    SELECT stage_path, file_md5, max(file_modified) AS file_modified
    FROM rollup_stage_rows GROUP BY ALL
    HAVING bool_and(event_count IS NULL OR regexp_full_match(event_count, '[0-9]+'))
),
good AS (
    SELECT *, lag(file_md5) OVER (PARTITION BY stage_path ORDER BY file_modified, file_md5) AS before FROM versions
),
counts AS (
    SELECT stage_path, file_md5, occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier, another_id, event_type, event_origin,
           to_json([occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier, another_id, event_type, event_origin]) AS key,
           CAST(sum(coalesce(try_cast(event_count AS BIGINT), 0)) AS BIGINT) AS n
    FROM rollup_stage_rows GROUP BY ALL
),
keys AS (
    SELECT DISTINCT g.*, c.* EXCLUDE (stage_path, file_md5, n)
    FROM good g JOIN counts c ON c.stage_path = g.stage_path AND (c.file_md5 = g.file_md5 OR c.file_md5 = g.before)
)
SELECT k.stage_path, k.file_md5, k.file_modified, k.occurred_at_date_utc, k.occurred_at_hour_utc, k.a_unique_identifier, k.another_id,
       k.event_type, k.event_origin, o.n AS old_count, w.n AS new_count
FROM keys k LEFT JOIN counts o ON o.stage_path = k.stage_path AND o.file_md5 = k.before AND o.key = k.key
LEFT JOIN counts w ON w.stage_path = k.stage_path AND w.file_md5 = k.file_md5 AND w.key = k.key
WHERE o.n IS DISTINCT FROM w.n
"""
