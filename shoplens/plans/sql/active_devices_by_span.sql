-- @uses app_logs
WITH days AS (SELECT DISTINCT log_date FROM launches)
SELECT a.log_date AS from_date, b.log_date AS to_date, count(DISTINCT mid) AS devices
FROM days a JOIN days b ON a.log_date <= b.log_date JOIN launches l ON l.log_date BETWEEN a.log_date AND b.log_date
GROUP BY ALL
