-- @uses app_logs
WITH active_days AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS day FROM launches),
cohorts AS (SELECT mid, min(day) AS cohort_day FROM active_days GROUP BY mid),
cohort_sizes AS (SELECT cohort_day, count(*) AS cohort FROM cohorts GROUP BY cohort_day),
day_pairs AS (
  SELECT cohort_day, cohort, CAST(unnest(range(0, (SELECT max(day) FROM active_days) - cohort_day + 1)) AS INTEGER) AS day_n
  FROM cohort_sizes
)
SELECT strftime(p.cohort_day, '%Y-%m-%d') AS cohort_date, p.day_n, p.cohort,
       count(a.mid) AS returned, count(a.mid) / p.cohort AS rate
FROM day_pairs p
LEFT JOIN (active_days a JOIN cohorts c ON c.mid = a.mid) ON c.cohort_day = p.cohort_day AND a.day = p.cohort_day + p.day_n
GROUP BY p.cohort_day, p.day_n, p.cohort
