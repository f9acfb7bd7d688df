-- Link additions and removals per hour of event time, events over an hour late dropped.
WITH ev AS (
    SELECT DISTINCT event_id, lower(trim(op)) AS op, event_time, arrival_time FROM link_events
),
ok AS (
    SELECT * FROM ev WHERE op IN ('add', 'remove') AND arrival_time <= event_time + INTERVAL 1 HOUR
)
SELECT date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE op = 'add') AS adds, count(*) FILTER (WHERE op = 'remove') AS removes
FROM ok GROUP BY 1
