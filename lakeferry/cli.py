"""Run one job from the command line and store its result.

    spark-submit -m lakeferry contracts_enrich /lake/extracts /lake/out/enriched
    python -m lakeferry --list

The job reads the source tables from the given folder (one Parquet dataset
per table) and its result is written as Parquet to the output path.
"""

from __future__ import annotations

import argparse
import sys

from lakeferry.plans import api_health, contracts, lake, loads, market, price_requests, prices, updates
from lakeferry.session import build_session
from lakeferry.streaming import jobs as streaming
from lakeferry.streaming import requests as request_streams

JOBS = {
    "contracts_enrich": contracts.run_enrich,
    "contracts_enrich_keep_all": contracts.run_enrich_keep_all,
    "contracts_enrich_dedup_customers": contracts.run_enrich_dedup_customers,
    "customers_dedup_latest": contracts.run_dedup_customers,
    "customers_duplicate_ids": contracts.run_duplicate_customer_ids,
    "enrich_fanout_report": contracts.run_enrich_fanout,
    "customer_contract_totals": contracts.run_customer_totals,
    "top_customers_by_amount": contracts.run_top_customers,
    "contracts_daily_totals": contracts.run_daily_totals,
    "contracts_distinct_customers_approx": contracts.run_monthly_distinct_customers,
    "contracts_amount_quantiles_approx": contracts.run_amount_quantiles,
    "contracts_two_hour_counts": contracts.run_two_hour_counts,
    "contracts_two_hour_intervals": contracts.run_two_hour_intervals,
    "contracts_daily_intervals": contracts.run_daily_intervals,
    "contracts_quarantine": contracts.run_quarantine,
    "source_row_counts": contracts.run_source_row_counts,
    "contracts_extract_stage": contracts.run_extract_stage,
    "contracts_preview": contracts.run_preview,
    "contracts_legacy_timestamp_write": contracts.run_legacy_timestamp_write,
    "contract_rows_union": contracts.run_contract_rows_union,
    "contract_updates_late_rows": contracts.run_late_update_rows,
    "enriched_partition_profile": contracts.run_partition_profile,
    "enriched_write_n_files": contracts.run_write_n_files,
    "contracts_stage_check_publish": contracts.run_stage_check_publish,
    "contracts_load_append": loads.run_load_append,
    "contracts_load_replace": loads.run_load_replace,
    "contracts_reload_staged": loads.run_reload_staged,
    "contracts_typed_ddl": loads.run_typed_ddl,
    "contracts_conform_types": loads.run_conform_types,
    "enriched_type_fit_report": loads.run_type_fit_report,
    "contracts_apply_updates": updates.run_apply_updates,
    "contracts_updates_replay": updates.run_replay_updates,
    "contracts_backfill_daily": updates.run_backfill_daily,
    "api_country_ok": api_health.run_country_ok,
    "api_finance_ok": api_health.run_finance_ok,
    "geo_api_choice_hourly": api_health.run_geo_choice_hourly,
    "quote_api_ready_daily": api_health.run_quote_ready_daily,
    "payload_json_shapes": api_health.run_json_shapes,
    "lake_csv_manifest": lake.run_csv_manifest,
    "lake_parquet_manifest": lake.run_parquet_manifest,
    "lake_stage_uncommitted": lake.run_uncommitted,
    "chart_unwrap": prices.run_unwrap,
    "chart_meta_fields": prices.run_meta_fields,
    "chart_response_outcomes": prices.run_response_outcomes,
    "chart_land_by_symbol": prices.run_land_by_symbol,
    "price_bars_flatten": prices.run_flatten,
    "quote_block_lengths": prices.run_block_lengths,
    "price_bars_history_merge": prices.run_history_merge,
    "price_daily_returns": prices.run_daily_returns,
    "price_moving_average": prices.run_moving_average,
    "price_symbol_range": prices.run_symbol_range,
    "price_monthly_ohlc": prices.run_monthly_ohlc,
    "price_volume_median_approx": prices.run_volume_median,
    "bar_date_labels": prices.run_bar_date_labels,
    "price_history_chained": market.run_chained_history,
    "price_history_gaps": market.run_history_gaps,
    "market_daily_summary": market.run_market_summary,
    "price_return_correlation": market.run_return_correlation,
    "api_outages": api_health.run_outages,
    "customers_clean": contracts.run_clean_customers,
    "contracts_version_history": updates.run_version_history,
    "contracts_incremental_load": updates.run_load_changes,
    "contracts_book_daily": updates.run_book_daily,
    "contracts_totals_all_levels": contracts.run_totals_all_levels,
    "price_requests_last_check": price_requests.run_requests_last_check,
    "outage_price_requests": price_requests.run_outage_requests,
    "api_stream_alerts": request_streams.run_stream_alerts,
    "price_requests_stream_ready": request_streams.run_stream_ready,
    "lake_compaction_plan": lake.run_compaction_plan,
    "price_volatility_regimes": market.run_volatility_regimes,
    "watchlist_fetch_coverage": prices.run_watchlist_coverage,
    "price_json_scan": prices.run_json_scan,
    "prices_full_load": prices.run_full_load,
    "contracts_stream_enrich": streaming.run_stream_enrich,
    "contracts_stream_daily_totals": streaming.run_stream_daily_totals,
    "api_payloads_stream_health": streaming.run_stream_api_health,
    "price_responses_stream_bars": streaming.run_stream_price_history,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="lakeferry", description="Run one lakeferry job and store its result as Parquet.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the source tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.tables and args.output):
        parser.error("job, tables and output are required")
    spark = build_session(f"lakeferry-{args.job}")
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
