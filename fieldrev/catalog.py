"""Catalogue of the named queries, for the command line and the tests.

Each entry maps a query name to a function of ``(spark, data_dir)`` that
returns a lazy ``DataFrame`` over the raw tables in ``data_dir``.
"""

from __future__ import annotations

from fieldrev.plans import (
    detail, features, forecast, journal, ledger_model, outlook, panel, profile, rebuild, reconciliation, reports, tickets,
)

QUERIES = {
    "journal_operating_days": journal.journal_operating_days,
    "journal_null_time_rows": journal.journal_null_time_rows,
    "operating_time_report": journal.operating_time_report,
    "ticket_cleaning": tickets.ticket_cleaning,
    "ticket_fiscal_months": tickets.ticket_fiscal_months,
    "ticket_day_allocation": tickets.ticket_day_allocation,
    "ticket_fact_monthly": tickets.ticket_fact_monthly,
    "ticket_revenue_audit": tickets.ticket_revenue_audit,
    "zero_revenue_fact_groups": tickets.zero_revenue_fact_groups,
    "geounit_month_revenue_check": tickets.geounit_month_revenue_check,
    "geounit_month_activity": tickets.geounit_month_activity,
    "monthly_operating_days": journal.monthly_operating_days,
    "operating_days_by_geounit": journal.operating_days_by_geounit,
    "operating_days_extremes": journal.operating_days_extremes,
    "days_exceeding_duration_share": journal.days_exceeding_duration_share,
    "days_duration_correlation": journal.days_duration_correlation,
    "operating_days_histogram": journal.operating_days_histogram,
    "activity_duration_histogram": journal.activity_duration_histogram,
    "operating_days_density": journal.operating_days_density,
    "activity_duration_density": journal.activity_duration_density,
    "activity_days_summary": journal.activity_days_summary,
    "ticket_revenue_report": reports.ticket_revenue_report,
    "ticket_job_type_mix": reports.ticket_job_type_mix,
    "ticket_job_type_values": reports.ticket_job_type_values,
    "ticket_monthly_revenue_stats": reports.ticket_monthly_revenue_stats,
    "ledger_service_revenue": reports.ledger_service_revenue,
    "ledger_revenue_report": reports.ledger_revenue_report,
    "ledger_revenue_pivot": reports.ledger_revenue_pivot,
    "ledger_geounit_ranking": reports.ledger_geounit_ranking,
    "capacity_monthly": reports.capacity_monthly,
    "revenue_reconciliation": reconciliation.revenue_reconciliation,
    "revenue_gap_by_geounit": reconciliation.revenue_gap_by_geounit,
    "revenue_source_correlation": reconciliation.revenue_source_correlation,
    "unmatched_ticket_ids": reconciliation.unmatched_ticket_ids,
    "unmatched_ledger_numbers": reconciliation.unmatched_ledger_numbers,
    "unmatched_key_counts": reconciliation.unmatched_key_counts,
    "reconciliation_series_summary": reconciliation.reconciliation_series_summary,
    "ticket_detail_groups": detail.ticket_detail_groups,
    "activity_grain_audit": detail.activity_grain_audit,
    "detail_top_activities": detail.detail_top_activities,
    "mode_activity_detail_rows": detail.mode_activity_detail_rows,
    "table_profile": profile.table_profile,
    "fact_numeric_summary": profile.fact_numeric_summary,
    "ticket_value_quantiles_approx": profile.ticket_value_quantiles_approx,
    "distinct_wells_approx": profile.distinct_wells_approx,
    "activity_revenue_panel": panel.activity_revenue_panel,
    "panel_quarterly_totals": panel.panel_quarterly_totals,
    "panel_geounit_correlations": panel.panel_geounit_correlations,
    "panel_pearson_tests": panel.panel_pearson_tests,
    "segment_model_rows": features.segment_model_rows,
    "global_model_split": features.global_model_split,
    "validation_ordered_split": features.validation_ordered_split,
    "ledger_random_split": features.ledger_random_split,
    "ledger_label_encoding": features.ledger_label_encoding,
    "ledger_mutual_information": features.ledger_mutual_information,
    "ledger_feature_export": features.ledger_feature_export,
    "category_target_encoding": forecast.category_target_encoding,
    "geounit_revenue_forecast": forecast.geounit_revenue_forecast,
    "geounit_cellmonth_forecast": forecast.geounit_cellmonth_forecast,
    "global_revenue_model": forecast.global_revenue_model,
    "importance_feature_selection": forecast.importance_feature_selection,
    "hyperparameter_search": forecast.hyperparameter_search,
    "learning_curve": forecast.learning_curve,
    "early_stopping_rounds": forecast.early_stopping_rounds,
    "feature_importance": forecast.feature_importance,
    "forecast_test_predictions": forecast.forecast_test_predictions,
    "regression_metrics": forecast.model_regression_metrics,
    "split_boundary_predictions": forecast.split_boundary_predictions,
    "model_save_reload": forecast.model_save_reload,
    "double_counted_days": journal.double_counted_days,
    "activity_days_by_fiscal_month": journal.activity_days_by_fiscal_month,
    "ticket_ledger_reconciliation": reconciliation.ticket_ledger_reconciliation,
    "future_revenue_forecast": outlook.future_revenue_forecast,
    "ledger_revenue_model": ledger_model.ledger_revenue_model,
    "ledger_model_metrics": ledger_model.ledger_model_metrics,
    "rebuild_all_outputs": rebuild.rebuild_all_outputs,
    "journal_completeness_at_close": journal.journal_completeness_at_close,
    "peak_crew_demand": journal.peak_crew_demand,
    "repeated_ticket_revenue": reports.repeated_ticket_revenue,
    "geounit_revenue_seasonality": reports.geounit_revenue_seasonality,
    "walk_forward_validation": forecast.walk_forward_validation,
    "cleaned_ticket_null_counts": reports.cleaned_ticket_null_counts,
    "ticket_revenue_series_summary": reports.ticket_revenue_series_summary,
    "ledger_revenue_series_summary": reports.ledger_revenue_series_summary,
    "detail_group_summary": detail.detail_group_summary,
    "activity_grain_counts": detail.activity_grain_counts,
    "detail_null_counts": detail.detail_null_counts,
    "ledger_revenue_null_counts": reports.ledger_revenue_null_counts,
    "global_model_parameters": forecast.global_model_parameters,
}
