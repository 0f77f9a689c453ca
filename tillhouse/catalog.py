"""Registry of jobs and queries that can be run by name."""

from tillhouse.plans.audits.changelog import (
    changelog_integrity_audit,
    partition_gap_report,
)
from tillhouse.plans.audits.orders import order_amount_reconciliation
from tillhouse.plans.audits.tuning import bucket_skew_report, late_row_audit
from tillhouse.plans.dimensions.history import user_dim_history
from tillhouse.plans.dimensions.lifecycle import (
    dim_live_lifecycle_job,
    dim_table_lifecycle,
    rebuild_dimension_tables,
    stream_dimension_lifecycle,
)
from tillhouse.plans.dimensions.lookups import (
    dim_row_key_build,
    dim_scan_first_rows,
    sku_point_lookup,
    stream_product_views,
)
from tillhouse.plans.dimensions.products import (
    merge_skus,
    order_price_as_of,
    sku_dim_merge,
    sku_wide_dimension,
)
from tillhouse.plans.dimensions.sync import (
    dim_hashed_key_job,
    dim_sync_job,
    stream_dimensions,
    stream_hashed_dimensions,
)
from tillhouse.plans.ingest.capture import capture_exports, snapshot_change_capture
from tillhouse.plans.ingest.forwarding import stream_to_kafka, stream_to_store
from tillhouse.plans.ingest.routing import (
    fact_route_job,
    fact_route_live_rules,
    route_by_rule_history,
    stream_routed_facts,
)
from tillhouse.plans.ingest.transport import (
    changelog_json_roundtrip,
    stream_changelog_figures,
    stream_json_changelog,
    table_load_camel_case,
)
from tillhouse.plans.layers import stream_warehouse, warehouse_stream_replay
from tillhouse.plans.logs.archive import log_day_archive, stream_archive
from tillhouse.plans.logs.events import (
    log_action_events,
    log_display_events,
    log_error_events,
    log_page_table,
    log_quarantine,
    log_start_events,
    quarantine_lines,
)
from tillhouse.plans.logs.reports import display_click_through, traffic_daily_from_raw
from tillhouse.plans.logs.split import log_split_job, stream_log_split
from tillhouse.plans.profiles.browsing import (
    device_search_records,
    stream_current_profiles,
    stream_device_search_records,
    stream_running_profiles,
    user_profile_current,
    user_running_profile,
)
from tillhouse.plans.profiles.households import identity_groups
from tillhouse.plans.profiles.labels import (
    device_search_label_job,
    stream_base_labels,
    stream_device_search_labels,
    user_base_label_job,
    user_wide_profile,
)
from tillhouse.plans.profiles.models import (
    age_band_model,
    comment_rating_model,
    user_behaviour_segments,
)
from tillhouse.plans.profiles.scores import device_age_scores, search_age_scores
from tillhouse.plans.texts.comments import (
    comment_charset_check,
    comment_fact,
    comment_sensitive_words,
    stream_comments,
)
from tillhouse.plans.texts.documents import document_token_counts
from tillhouse.plans.texts.searches import (
    search_blocklist_check,
    search_keyword_window,
    search_smart_segments,
    search_term_segments,
    stream_keywords,
)
from tillhouse.plans.trade.carts import (
    cart_abandonment_by_sku,
    cart_add_fact,
    cart_user_window,
    stream_cart_additions,
    stream_cart_users,
)
from tillhouse.plans.trade.corrections import (
    order_join_correction_stream,
    stream_line_corrections,
)
from tillhouse.plans.trade.facts import (
    order_cancel_fact,
    order_detail_fact,
    order_refund_fact,
    payment_success_fact,
    refund_success_fact,
    stream_cancellations,
    stream_order_lines,
    stream_payments,
    stream_refund_requests,
)
from tillhouse.plans.trade.feed import (
    order_hold_latest,
    order_retraction_expiring,
    order_retraction_rows,
    stream_bookings,
    stream_current_lines,
    stream_expiring_bookings,
    stream_held_lines,
)
from tillhouse.plans.trade.payments import (
    payment_interval_join,
    payment_user_window,
    stream_payers,
    stream_settled_lines,
)
from tillhouse.plans.trade.promotions import (
    coupon_redemption_report,
    promotion_discount_report,
)
from tillhouse.plans.trade.reports import (
    category_refund_rates,
    category_sales_ranking,
    export_province_totals,
    olap_json_export,
    trade_daily_by_province,
)
from tillhouse.plans.trade.statuses import order_status_history, status_transitions
from tillhouse.plans.trade.windows import (
    province_order_window,
    sku_clock_window,
    sku_order_window,
    stream_province_orders,
    stream_sku_bookings,
    stream_sku_orders,
)
from tillhouse.plans.traffic.backfill import load_daily_traffic, traffic_day_backfill
from tillhouse.plans.traffic.estimates import (
    approx_dwell_quantiles,
    approx_hot_keys,
    approx_unique_visitors,
    store_visitor_sketches,
)
from tillhouse.plans.traffic.journeys import (
    page_flow_daily,
    session_funnel_daily,
    sku_browse_rank,
    visitor_retention,
)
from tillhouse.plans.traffic.visits import (
    first_visit_of_day_stream,
    page_log_dedup_stream,
    stream_distinct_views,
    stream_first_visits,
)
from tillhouse.plans.traffic.windows import (
    closed_window_page_counts,
    home_detail_visitor_window,
    stream_closed_page_counts,
    stream_home_and_detail_visitors,
    stream_logins,
    stream_page_views,
    traffic_page_view_window,
    user_login_window,
)
from tillhouse.plans.wallets.transfers import (
    event_time_extract,
    hex_amount_totals,
    payload_word_split,
)
from tillhouse.plans.warehouse import refresh_warehouse, warehouse_full_refresh

# Jobs write to caller-specified output locations.
JOBS = (
    capture_exports,
    stream_routed_facts,
    route_by_rule_history,
    stream_json_changelog,
    stream_changelog_figures,
    stream_to_kafka,
    stream_to_store,
    stream_archive,
    quarantine_lines,
    stream_log_split,
    stream_product_views,
    merge_skus,
    stream_dimensions,
    stream_hashed_dimensions,
    rebuild_dimension_tables,
    stream_dimension_lifecycle,
    stream_cart_additions,
    stream_cart_users,
    stream_line_corrections,
    stream_order_lines,
    stream_cancellations,
    stream_payments,
    stream_refund_requests,
    stream_current_lines,
    stream_bookings,
    stream_expiring_bookings,
    stream_held_lines,
    stream_settled_lines,
    stream_payers,
    export_province_totals,
    stream_province_orders,
    stream_sku_orders,
    stream_sku_bookings,
    load_daily_traffic,
    store_visitor_sketches,
    stream_first_visits,
    stream_distinct_views,
    stream_page_views,
    stream_home_and_detail_visitors,
    stream_logins,
    stream_closed_page_counts,
    stream_comments,
    stream_keywords,
    stream_device_search_records,
    stream_current_profiles,
    stream_running_profiles,
    stream_base_labels,
    stream_device_search_labels,
    refresh_warehouse,
    stream_warehouse,
)

# Queries read from a data directory and return a DataFrame.
QUERIES = (
    snapshot_change_capture,
    fact_route_job,
    fact_route_live_rules,
    changelog_json_roundtrip,
    table_load_camel_case,
    log_day_archive,
    log_quarantine,
    log_page_table,
    log_error_events,
    log_start_events,
    log_display_events,
    log_action_events,
    traffic_daily_from_raw,
    display_click_through,
    log_split_job,
    user_dim_history,
    sku_point_lookup,
    dim_scan_first_rows,
    dim_row_key_build,
    sku_wide_dimension,
    sku_dim_merge,
    order_price_as_of,
    dim_sync_job,
    dim_hashed_key_job,
    dim_table_lifecycle,
    dim_live_lifecycle_job,
    cart_add_fact,
    cart_user_window,
    cart_abandonment_by_sku,
    order_join_correction_stream,
    order_detail_fact,
    order_cancel_fact,
    payment_success_fact,
    order_refund_fact,
    refund_success_fact,
    order_retraction_rows,
    order_retraction_expiring,
    order_hold_latest,
    payment_interval_join,
    payment_user_window,
    trade_daily_by_province,
    category_sales_ranking,
    category_refund_rates,
    promotion_discount_report,
    coupon_redemption_report,
    olap_json_export,
    status_transitions,
    order_status_history,
    province_order_window,
    sku_order_window,
    sku_clock_window,
    traffic_day_backfill,
    approx_unique_visitors,
    approx_dwell_quantiles,
    approx_hot_keys,
    session_funnel_daily,
    page_flow_daily,
    visitor_retention,
    sku_browse_rank,
    first_visit_of_day_stream,
    page_log_dedup_stream,
    traffic_page_view_window,
    home_detail_visitor_window,
    user_login_window,
    closed_window_page_counts,
    comment_fact,
    comment_charset_check,
    comment_sensitive_words,
    document_token_counts,
    search_keyword_window,
    search_blocklist_check,
    search_term_segments,
    search_smart_segments,
    device_search_records,
    user_profile_current,
    user_running_profile,
    identity_groups,
    user_base_label_job,
    device_search_label_job,
    user_wide_profile,
    age_band_model,
    comment_rating_model,
    user_behaviour_segments,
    device_age_scores,
    search_age_scores,
    hex_amount_totals,
    payload_word_split,
    event_time_extract,
    changelog_integrity_audit,
    partition_gap_report,
    order_amount_reconciliation,
    late_row_audit,
    bucket_skew_report,
    warehouse_full_refresh,
    warehouse_stream_replay,
)
