WITH steps AS (${session_steps}),
views AS (SELECT session, min(moment) AS t1 FROM steps WHERE event_name = 'view_item' GROUP BY ALL),
carts AS (
    SELECT session, min(moment) AS t2 FROM steps JOIN views USING (session)
    WHERE event_name = 'add_to_cart' AND moment >= t1 GROUP BY ALL
),
checkouts AS (
    SELECT session, min(moment) AS t3 FROM steps JOIN carts USING (session)
    WHERE event_name = 'begin_checkout' AND moment >= t2 GROUP BY ALL
),
purchases AS (
    SELECT session, min(moment) AS t4 FROM steps JOIN checkouts USING (session)
    WHERE event_name = 'purchase' AND moment >= t3 GROUP BY ALL
)
SELECT session_date, count(*) AS session_count, count(t1) AS viewed, count(t2) AS carted,
       count(t3) AS checked_out, count(t4) AS purchased
FROM (SELECT session, min(event_date) AS session_date FROM steps GROUP BY ALL)
LEFT JOIN views USING (session) LEFT JOIN carts USING (session)
LEFT JOIN checkouts USING (session) LEFT JOIN purchases USING (session)
GROUP BY session_date
