-- uses: log_events
WITH weeks AS (
    SELECT user_no, date_trunc('week', start_ts)::DATE AS week
    FROM log_events
    WHERE user_no IS NOT NULL AND start_ts IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_no, min(week) AS cohort_week FROM weeks GROUP BY user_no)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT user_no) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_no)
GROUP BY 1, 2, 4
