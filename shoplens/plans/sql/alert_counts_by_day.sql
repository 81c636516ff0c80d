-- @uses app_logs alerts
SELECT alert_date, count(*)::BIGINT AS documents, count(DISTINCT mid)::BIGINT AS devices
FROM alert_docs GROUP BY alert_date
