WITH requests AS (
    SELECT request_id, coalesce(start_date, '20201101') AS lo, coalesce(end_date, '20210131') AS hi,
           [try_cast(d[1:4] || '-' || d[5:6] || '-' || d[7:8] AS DATE) FOR d IN [lo, hi]
              IF regexp_full_match(d, '[0-9]{8}') AND d >= '0001'] AS bounds,
           bounds[2] - bounds[1] + 1 AS span
    FROM load_requests
),
days AS (
    SELECT DISTINCT event_date, true AS loaded, 0 AS n FROM raw_events
    UNION ALL
    SELECT event_date, false, count(*) FROM shop_events ANTI JOIN raw_events USING (event_date)
    GROUP BY ALL
)
SELECT request_id, if(span > 0, 'ok', 'empty') AS status, greatest(span, 0) AS days_requested,
       count(*) FILTER (loaded) AS days_skipped,
       count(*) FILTER (NOT loaded) AS days_to_ingest,
       days_requested - count(event_date) AS days_unavailable,
       coalesce(sum(n), 0)::BIGINT AS rows_to_ingest
FROM requests LEFT JOIN days ON event_date BETWEEN lo AND hi
WHERE span IS NOT NULL
GROUP BY request_id, span
UNION ALL BY NAME
SELECT request_id, 'invalid' AS status FROM requests WHERE span IS NULL
