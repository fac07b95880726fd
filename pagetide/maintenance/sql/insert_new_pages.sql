SELECT page_id, domain, page_title, false AS inserted,
       (SELECT count(*) FROM page_events e WHERE e.page_id = s.page_id) AS ignored_events
FROM stored_pages s
UNION ALL
SELECT page_id, first(domain ORDER BY arrival_seq), first(page_title ORDER BY arrival_seq), true, count(*) - 1
FROM page_events ANTI JOIN stored_pages USING (page_id)
WHERE page_id IS NOT NULL
GROUP BY page_id
