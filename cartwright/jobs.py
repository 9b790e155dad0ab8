"""Registry of all jobs, keyed by name."""

from cartwright.plans.behaviour.discovery import tag_activity, top_search_terms
from cartwright.plans.behaviour.engagement import (
    active_users,
    attribute_signed_out_events,
    weekly_retention,
)
from cartwright.plans.behaviour.purchases import (
    daily_trend,
    last_touch_attribution,
    purchase_funnel,
)
from cartwright.plans.behaviour.sessions import event_transitions, sessionize
from cartwright.plans.catalogue.duplicates import match_product_titles
from cartwright.plans.catalogue.search import search_catalogue
from cartwright.plans.estimates.panel import sample_shopper_panel
from cartwright.plans.estimates.sketches import (
    approx_device_reach,
    approx_hot_products,
    approx_load_time_percentiles,
)
from cartwright.plans.experiments.adjustment import experiment_revenue_adjusted_test
from cartwright.plans.experiments.audit import experiment_split_audit
from cartwright.plans.experiments.intervals import experiment_revenue_bootstrap
from cartwright.plans.experiments.significance import (
    experiment_conversion_test,
    experiment_revenue_rank_test,
)
from cartwright.plans.graphs.accounts import identity_clusters, referral_chains
from cartwright.plans.graphs.catalogue import (
    category_tree_totals,
    product_communities,
    product_pagerank,
)
from cartwright.plans.loads.accounts import build_shopper_history, merge_shopper_changes
from cartwright.plans.loads.app_log import load_app_log
from cartwright.plans.loads.checked_orders import publish_checked_orders
from cartwright.plans.loads.compaction import compact_event_table
from cartwright.plans.loads.daily_sales import refresh_daily_sales
from cartwright.plans.loads.erasure import erase_deleted_shoppers
from cartwright.plans.loads.journal import post_revenue_journal
from cartwright.plans.loads.masked_release import release_masked_accounts
from cartwright.plans.loads.order_documents import build_order_documents
from cartwright.plans.loads.orders import load_orders_incrementally
from cartwright.plans.loads.payments import load_payment_messages, reconcile_payments
from cartwright.plans.loads.price_lists import import_price_lists
from cartwright.plans.loads.retention import expire_account_versions
from cartwright.plans.loads.review_export import export_reviews
from cartwright.plans.loads.sales_fact import build_sales_fact
from cartwright.plans.loads.snapshots import build_shopper_snapshots
from cartwright.plans.models.churn import predict_churn
from cartwright.plans.models.conversion import conversion_drivers
from cartwright.plans.models.forecast import forecast_hourly_traffic
from cartwright.plans.models.recommendations import recommend_products
from cartwright.plans.models.segments import segment_shoppers
from cartwright.plans.models.sentiment import predict_review_sentiment
from cartwright.plans.models.spend import predict_spend
from cartwright.plans.quality.consistency import (
    feed_delays,
    order_total_mismatches,
    purchase_tracking_gaps,
)
from cartwright.plans.quality.drift import monitor_field_drift
from cartwright.plans.quality.json_fields import discover_json_fields
from cartwright.plans.quality.prices import price_outliers
from cartwright.plans.quality.shoppers import clean_shoppers
from cartwright.plans.quality.tables import key_violations, profile_columns
from cartwright.plans.quality.traffic import burst_devices, event_volume_anomalies
from cartwright.plans.sales.backlog import order_backlog_by_day
from cartwright.plans.sales.baskets import basket_pairs, frequent_baskets
from cartwright.plans.sales.buyers import cohort_lifetime_value, rfm_scores
from cartwright.plans.sales.channels import channel_payback
from cartwright.plans.sales.durations import order_lead_times, repeat_purchase_curve
from cartwright.plans.sales.products import product_abc_classes, product_scorecard
from cartwright.plans.sales.stock import stock_cover_days
from cartwright.plans.trade.customers import customers_kept_lost_gained
from cartwright.plans.trade.revenue import (
    revenue_by_region_year,
    revenue_subtotals,
    top_suppliers_per_nation,
)
from cartwright.streaming.abandoned_carts import stream_abandoned_carts
from cartwright.streaming.device_sessions import stream_device_sessions
from cartwright.streaming.error_incidents import stream_error_incidents
from cartwright.streaming.event_counts import (
    stream_category_views,
    stream_window_counts,
)
from cartwright.streaming.payment_match import stream_order_payment_match
from cartwright.streaming.status_totals import stream_order_status_totals

JOBS = {
    job.__name__: job
    for job in (
        merge_shopper_changes,
        build_shopper_history,
        load_app_log,
        refresh_daily_sales,
        erase_deleted_shoppers,
        load_orders_incrementally,
        load_payment_messages,
        reconcile_payments,
        import_price_lists,
        export_reviews,
        build_sales_fact,
        customers_kept_lost_gained,
        revenue_by_region_year,
        revenue_subtotals,
        top_suppliers_per_nation,
        order_backlog_by_day,
        basket_pairs,
        frequent_baskets,
        rfm_scores,
        cohort_lifetime_value,
        channel_payback,
        order_lead_times,
        repeat_purchase_curve,
        product_abc_classes,
        product_scorecard,
        feed_delays,
        purchase_tracking_gaps,
        order_total_mismatches,
        price_outliers,
        clean_shoppers,
        profile_columns,
        key_violations,
        event_volume_anomalies,
        burst_devices,
        experiment_revenue_adjusted_test,
        experiment_split_audit,
        experiment_revenue_bootstrap,
        experiment_conversion_test,
        experiment_revenue_rank_test,
        top_search_terms,
        tag_activity,
        active_users,
        weekly_retention,
        attribute_signed_out_events,
        daily_trend,
        purchase_funnel,
        last_touch_attribution,
        sessionize,
        event_transitions,
        stream_abandoned_carts,
        stream_device_sessions,
        stream_window_counts,
        stream_category_views,
        stream_order_payment_match,
        stream_order_status_totals,
        sample_shopper_panel,
        approx_device_reach,
        approx_load_time_percentiles,
        approx_hot_products,
        identity_clusters,
        referral_chains,
        category_tree_totals,
        product_pagerank,
        predict_churn,
        forecast_hourly_traffic,
        recommend_products,
        segment_shoppers,
        predict_review_sentiment,
        predict_spend,
        publish_checked_orders,
        build_shopper_snapshots,
        stock_cover_days,
        search_catalogue,
        stream_error_incidents,
        match_product_titles,
        discover_json_fields,
        expire_account_versions,
        compact_event_table,
        build_order_documents,
        conversion_drivers,
        monitor_field_drift,
        post_revenue_journal,
        product_communities,
        release_masked_accounts,
    )
}
