-- @uses app_logs alerts
SELECT * FROM alert_docs
