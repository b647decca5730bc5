-- Each sample once for every sliding window that holds it.
SELECT *, date_trunc('minute', event_time) - to_minutes(back) AS window_start
FROM (SELECT *, unnest(range(5)) AS back FROM $input)
