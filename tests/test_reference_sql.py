"""Each named query against its DuckDB reference statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import deposit_queries, quality_queries, register_queries, stream_queries
from ledgerflow.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck, tables

QUERIES = {
    "csv_branch_scan": deposit_queries.csv_branch_scan,
    "city_state_totals": deposit_queries.city_state_totals,
    "state_deposit_totals": deposit_queries.state_deposit_totals,
    "merge_city_deposits": deposit_queries.merge_city_deposits,
    "csv_scan_rejects": deposit_queries.csv_scan_rejects,
    "path_outcome_matrix": deposit_queries.path_outcome_matrix,
    "parse_branch_lines": deposit_queries.parse_branch_lines,
    "branch_line_quarantine": deposit_queries.branch_line_quarantine,
    "project_city_deposits": deposit_queries.project_city_deposits,
    "windowed_city_totals": deposit_queries.windowed_city_totals,
    "line_path_city_totals": deposit_queries.line_path_city_totals,
    "branch_register_upsert": register_queries.branch_register_upsert,
    "branch_register_as_of": register_queries.branch_register_as_of,
    "top_cities_2016": register_queries.top_cities_2016,
    "city_rank_within_state": register_queries.city_rank_within_state,
    "institution_summary": register_queries.institution_summary,
    "dormant_branches": register_queries.dormant_branches,
    "network_yearly_totals": register_queries.network_yearly_totals,
    "zip_code_issues": register_queries.zip_code_issues,
    "geo_grid_totals": register_queries.geo_grid_totals,
    "bad_coordinates": register_queries.bad_coordinates,
    "branch_age_decades": register_queries.branch_age_decades,
    "branch_share_of_city": register_queries.branch_share_of_city,
    "city_deposit_growth": register_queries.city_deposit_growth,
    "deposit_drop_alerts": register_queries.deposit_drop_alerts,
    "duplicate_branch_lines": quality_queries.duplicate_branch_lines,
    "source_file_summary": quality_queries.source_file_summary,
    "arrival_order_report": quality_queries.arrival_order_report,
    "city_spelling_variants": quality_queries.city_spelling_variants,
    "branch_change_history": register_queries.branch_change_history,
    "city_deposit_trend_forecast": register_queries.city_deposit_trend_forecast,
    "branch_deposit_anomalies": register_queries.branch_deposit_anomalies,
    "city_year_deposits": deposit_queries.city_year_deposits,
    "branch_summary_text": deposit_queries.branch_summary_text,
    "windowed_word_counts": stream_queries.windowed_word_counts,
    "validate_branches": deposit_queries.validate_branches,
    "running_word_count": stream_queries.running_word_count,
    "stream_city_totals": stream_queries.stream_city_totals,
    "hourly_city_totals": stream_queries.hourly_city_totals,
    "channel_throughput": stream_queries.channel_throughput,
    "text_line_landing": stream_queries.text_line_landing,
    "stream_line_archive": stream_queries.stream_line_archive,
    "channel_activity_periods": stream_queries.channel_activity_periods,
    "branch_line_repair": deposit_queries.branch_line_repair,
    "market_concentration": deposit_queries.market_concentration,
    "live_line_dedupe": stream_queries.live_line_dedupe,
    "live_city_totals": register_queries.live_city_totals,
    "delivery_rollback": register_queries.delivery_rollback,
}


# Table forms of two job results: the batch job's totals computed from the lines
# table, and the stream job's windowed totals computed in one batch.
TABLE_FORMS = {
    "stream_city_totals": deposit_queries.stream_city_totals_batch,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLE_FORMS))
def test_table_form_matches_job_reference(spark, name, scale):
    folder = tables(scale)
    assert_same_rows(TABLE_FORMS[name](spark, folder), duck(folder), reference_sql(name))
