-- Hourly activity counts of a lake table or view, for the days between :first_day and :last_day.
-- :lake names the table (an identifier), :first_day and :last_day are 'yyyy-MM-dd' values.
SELECT occurred_at_date_utc,
       occurred_at_hour_utc,
       a_unique_identifier,
       another_id,
       event_type,
       event_origin,
       count(*) AS event_count
FROM IDENTIFIER(:lake)
WHERE occurred_at_date_utc BETWEEN :first_day AND :last_day
GROUP BY ALL
