WITH months AS (
    -- include: marts/time_monthly
), compared AS (
    SELECT *, lag(total_revenue) OVER (PARTITION BY year ORDER BY month) AS prev_revenue FROM months
)
SELECT *, CASE WHEN round(prev_revenue, 2) <> 0 THEN (total_revenue - prev_revenue) / prev_revenue END AS mom_growth
FROM compared
