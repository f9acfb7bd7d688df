-- Per day of event time: events, late events and the largest delay in whole seconds.
WITH ev AS (SELECT DISTINCT event_id, event_time, arrival_time FROM link_events)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000) AS late,
       CAST(floor(max(epoch_us(arrival_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ev GROUP BY 1
