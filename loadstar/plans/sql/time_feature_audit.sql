-- Ranges of day and hour of day, and events without an interval.
SELECT CAST(min(trunc(time / 24)) AS SMALLINT) AS min_day, CAST(max(trunc(time / 24)) AS SMALLINT) AS max_day,
       CAST(min(time % 24) AS SMALLINT) AS min_hour, CAST(max(time % 24) AS SMALLINT) AS max_hour,
       CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS null_intervals
FROM (SELECT DISTINCT * FROM offer_events)
