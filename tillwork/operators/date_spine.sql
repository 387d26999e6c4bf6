SELECT strftime(event_date, '%Y%m%d') AS event_date FROM (${loaded_calendar})
