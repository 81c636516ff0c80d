"""Every batch and streaming job by name, for the command line and the reference SQL."""

from __future__ import annotations

from shoplens.plans import activity, alerts, journeys, orders, reports, sales
from shoplens.streaming import dashboard, feed, logs, spans

JOBS = {
    "startup_logs": activity.startup_logs,
    "event_logs": activity.event_logs,
    "log_rejects": activity.log_rejects,
    "first_launch": activity.first_launch,
    "dau_rebuild_day": activity.dau_rebuild_day,
    "dau_total": activity.dau_total,
    "dau_by_hour": activity.dau_by_hour,
    "dau_by_day_hour": activity.dau_by_day_hour,
    "launch_count": activity.launch_count,
    "hourly_active": activity.hourly_active,
    "cumulative_dau": activity.cumulative_dau,
    "new_devices": activity.new_devices,
    "new_device_index": activity.new_device_index,
    "dau_day_over_day": activity.dau_day_over_day,
    "dau_by_segment": activity.dau_by_segment,
    "seen_device_set": activity.seen_device_set,
    "launches_unseen_on_day": activity.launches_unseen_on_day,
    "approx_hourly_active": activity.approx_hourly_active,
    "approx_dau_by_area": activity.approx_dau_by_area,
    "approx_item_coupon_accounts": activity.approx_item_coupon_accounts,
    "change_entries_dedup": orders.change_entries_dedup,
    "change_rows_json": orders.change_rows_json,
    "order_rejects": orders.order_rejects,
    "order_lines": orders.order_lines,
    "order_phone_mask": orders.order_phone_mask,
    "order_status_upsert": orders.order_status_upsert,
    "user_dim_upsert": orders.user_dim_upsert,
    "gmv_total": orders.gmv_total,
    "gmv_by_hour": orders.gmv_by_hour,
    "gmv_by_day_hour": orders.gmv_by_day_hour,
    "gmv_day_over_day": orders.gmv_day_over_day,
    "gmv_by_province_day": orders.gmv_by_province_day,
    "order_facts": orders.order_facts,
    "device_window_profiles": alerts.device_window_profiles,
    "coupon_windows": alerts.coupon_windows,
    "click_blocked_windows": alerts.click_blocked_windows,
    "coupon_alert_backfill": alerts.coupon_alert_backfill,
    "alert_counts_by_day": alerts.alert_counts_by_day,
    "device_day_coupon_profile": alerts.device_day_coupon_profile,
    "account_device_clusters": alerts.account_device_clusters,
    "device_retention": journeys.device_retention,
    "device_sessions": journeys.device_sessions,
    "item_funnel": journeys.item_funnel,
    "flagged_account_orders": journeys.flagged_account_orders,
    "order_lifecycle": journeys.order_lifecycle,
    "user_history": journeys.user_history,
    "order_attribution": journeys.order_attribution,
    "account_records": journeys.account_records,
    "realtime_total": reports.realtime_total,
    "realtime_hours": reports.realtime_hours,
    "realtime_hours_filled": reports.realtime_hours_filled,
    "hour_map": reports.hour_map,
    "sale_detail": sales.sale_detail,
    "sale_search": sales.sale_search,
    "sale_page": sales.sale_page,
    "sale_age_share": sales.sale_age_share,
    "sale_gender_share": sales.sale_gender_share,
    "user_sku_daily": sales.user_sku_daily,
    "province_sales": sales.province_sales,
    "sku_sales_top": sales.sku_sales_top,
    "sku_demand_forecast": sales.sku_demand_forecast,
    "log_ingest_stream": logs.log_ingest_job,
    "dau_stream": logs.dau_stream_job,
    "dau_hourly_stream": logs.dau_hourly_stream_job,
    "dau_table_compact": logs.dau_table_compact_job,
    "hourly_active_stream": logs.hourly_active_stream_job,
    "new_devices_stream": logs.new_devices_stream_job,
    "coupon_alert_stream": logs.coupon_alert_stream_job,
    "coupon_alert_wallclock": logs.coupon_alert_wallclock_job,
    "order_change_publish": feed.order_change_publish_job,
    "order_detail_publish": feed.order_detail_publish_job,
    "order_stream": feed.order_stream_job,
    "gmv_hourly_stream": feed.gmv_hourly_stream_job,
    "sale_detail_stream": feed.sale_detail_stream_job,
    "live_dashboard": dashboard.live_dashboard_job,
    "active_devices_by_span": spans.active_devices_by_span_job,
    "late_log_loss": activity.late_log_loss,
}
