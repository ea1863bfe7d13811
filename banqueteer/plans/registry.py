"""Every ready job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from banqueteer.plans import booking, constraints, demand, menus, models, streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "staging_parse_rejects": demand.staging_parse_rejects,
    "staging_normalize": demand.staging_normalize,
    "staging_priority_clamp": demand.staging_priority_clamp,
    "staging_load_summary": demand.staging_load_summary,
    "staging_bad_ranges": demand.staging_bad_ranges,
    "priority_parse_anomalies": demand.priority_parse_anomalies,
    "staging_classified_events": demand.staging_classified_events,
    "unresolved_hotels": demand.unresolved_hotels,
    "hotel_suggestions": demand.hotel_suggestions,
    "staging_duplicate_keys": demand.staging_duplicate_keys,
    "tier_rule_differences": demand.tier_rule_differences,
    "demand_events_import": demand.demand_events_import,
    "import_batch_report": demand.import_batch_report,
    "event_change_log": demand.event_change_log,
    "multi_year_events_import": demand.multi_year_events_import,
    "event_history": demand.event_history,
    "calendar_partition_refresh": demand.calendar_partition_refresh,
    "requotes_after_import": booking.requotes_after_import,
    "request_tier_at_receipt": booking.request_tier_at_receipt,
    "hall_day_allocation": booking.hall_day_allocation,
    "room_reseating": booking.room_reseating,
    "kitchen_day_plan": booking.kitchen_day_plan,
    "alternate_date_offers": booking.alternate_date_offers,
    "booking_proposals": booking.booking_proposals,
    "demand_calendar_refresh": demand.demand_calendar_refresh,
    "event_days": demand.event_days,
    "calendar_paired_adjustments": demand.calendar_paired_adjustments,
    "adjust_type_conflict_days": demand.adjust_type_conflict_days,
    "calendar_horizon": demand.calendar_horizon,
    "demand_calendar_rebuild": demand.demand_calendar_rebuild,
    "calendar_upsert": demand.calendar_upsert,
    "calendar_change_after_import": demand.calendar_change_after_import,
    "calendar_city_monthly": demand.calendar_city_monthly,
    "demand_peak_streaks": demand.demand_peak_streaks,
    "calendar_gap_ranges": demand.calendar_gap_ranges,
    "audit_bad_ranges": demand.audit_bad_ranges,
    "audit_missing_hotel": demand.audit_missing_hotel,
    "audit_priority_bounds": demand.audit_priority_bounds,
    "audit_invalid_timing": demand.audit_invalid_timing,
    "audit_exact_duplicates": demand.audit_exact_duplicates,
    "audit_overlaps": demand.audit_overlaps,
    "overlap_clusters": demand.overlap_clusters,
    "audit_monthly_tiers": demand.audit_monthly_tiers,
    "audit_unsourced_days": demand.audit_unsourced_days,
    "audit_adjustment_coverage": demand.audit_adjustment_coverage,
    "audit_blackout_discounts": demand.audit_blackout_discounts,
    "audit_completeness": demand.audit_completeness,
    "demand_refresh_run": demand.demand_refresh_run,
    "menu_veg_only_quotas": menus.menu_veg_only_quotas,
    "menu_breakfast_eggs": menus.menu_breakfast_eggs,
    "menu_uncatalogued_categories": menus.menu_uncatalogued_categories,
    "menu_orphan_items": menus.menu_orphan_items,
    "menu_category_coverage": menus.menu_category_coverage,
    "menu_dish_pool": menus.menu_dish_pool,
    "menu_veg_only_items": menus.menu_veg_only_items,
    "menu_quota_totals": menus.menu_quota_totals,
    "menu_unknown_halls": menus.menu_unknown_halls,
    "menu_options_compose": menus.menu_options_compose,
    "menu_pool_shortfalls": menus.menu_pool_shortfalls,
    "menu_option_nutrition": menus.menu_option_nutrition,
    "dish_usage_counts": menus.dish_usage_counts,
    "menu_diet_mismatches": menus.menu_diet_mismatches,
    "menu_tables_load": menus.menu_tables_load,
    "menu_validation_run": menus.menu_validation_run,
    "constraint_null_violations": constraints.constraint_null_violations,
    "constraint_duplicate_keys": constraints.constraint_duplicate_keys,
    "constraint_orphan_references": constraints.constraint_orphan_references,
    "constraint_domain_violations": constraints.constraint_domain_violations,
    "match_halls": booking.match_halls,
    "unplaceable_requests": booking.unplaceable_requests,
    "lookup_demand_tier": booking.lookup_demand_tier,
    "assign_sla_window": booking.assign_sla_window,
    "attach_sla_policy": booking.attach_sla_policy,
    "price_quotes": booking.price_quotes,
    "booking_quotes": booking.booking_quotes,
    "blackout_request_conflicts": booking.blackout_request_conflicts,
    "request_tier_window_mix": booking.request_tier_window_mix,
    "quote_value_by_hotel_month": booking.quote_value_by_hotel_month,
    "sla_window_coverage": booking.sla_window_coverage,
    "sla_policy_gaps": booking.sla_policy_gaps,
    "request_lead_time_quantiles": booking.request_lead_time_quantiles,
    "approx_organizers_by_hotel_month": booking.approx_organizers_by_hotel_month,
    "hotel_readiness_summary": booking.hotel_readiness_summary,
    "request_resend_conflicts": booking.request_resend_conflicts,
    "blackout_quote_loss": booking.blackout_quote_loss,
    "demand_staging_stream": streams.demand_staging_stream,
    "request_stream_quotes": streams.request_stream_quotes,
    "request_stream_tier_counts": streams.request_stream_tier_counts,
    "request_outcome_model": models.request_outcome_model,
}

# Jobs that run a stream or train a model; slower, and with state under the shared folder.
STATEFUL = frozenset({"demand_staging_stream", "request_stream_quotes", "request_stream_tier_counts",
                       "request_outcome_model"})
