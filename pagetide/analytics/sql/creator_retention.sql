WITH visits AS (
  SELECT user_id, CAST(date_trunc('week', created_ts) AS DATE) AS visit_week,
         min(visit_week) OVER (PARTITION BY user_id) AS cohort_week
  FROM page_events ANTI JOIN (SELECT user_id FROM page_events WHERE is_bot) USING (user_id)
  WHERE user_id IS NOT NULL AND created_ts IS NOT NULL
), cohorts AS (
  SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_week, CAST((visit_week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_creators, active_creators / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, visit_week, cohort_size
