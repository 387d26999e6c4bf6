SELECT strftime(unnest(generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY)),
                '%Y%m%d') AS event_date
