SELECT domain, appended_at AS last_heard,
       lead(appended_at) OVER (PARTITION BY domain ORDER BY appended_at) AS heard_again
FROM (SELECT DISTINCT domain, appended_at FROM logged_events WHERE domain IS NOT NULL)
QUALIFY coalesce(heard_again, (SELECT max(appended_at) FROM processed_log)) > last_heard + INTERVAL 60 MINUTE
