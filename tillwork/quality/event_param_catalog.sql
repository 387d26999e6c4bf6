WITH entries AS (
    SELECT event_no, event_name, strptime(event_date, '%Y%m%d')::DATE AS day, p.key AS param_key,
           p.value.string_value AS text, p.value.int_value AS number,
           count(*) OVER (PARTITION BY event_no, p.key) AS times
    FROM (SELECT *, unnest(event_params) AS p
          FROM (SELECT *, row_number() OVER () AS event_no FROM shop_events))
    WHERE p IS NOT NULL
)
SELECT event_name, param_key, count(*) AS entry_count, count(DISTINCT event_no) AS event_count,
       count(DISTINCT event_no) FILTER (times > 1) AS repeated_count,
       count(text) AS string_count, count(number) AS int_count,
       count(DISTINCT text) AS distinct_strings, max(length(text)) AS longest_string,
       min(day) AS first_date, max(day) AS last_date
FROM entries
GROUP BY ALL
