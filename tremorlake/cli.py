"""Command-line runner: compute one job over a folder of input tables and store the result.

    python -m tremorlake JOB TABLE_FOLDER OUTPUT_FOLDER [--format parquet|orc|csv|json]
    python -m tremorlake --list

The output folder must not exist yet; results are never written over earlier ones.
"""

from __future__ import annotations

import argparse
import sys

from tremorlake.plans import batch, events, ingest, lookup, refresh, serving, speed
from tremorlake.session import build_session

JOBS = {
    "region_year_stats": batch.region_year_stats,
    "top_region_years": batch.top_region_years,
    "catalog_rejects": batch.catalog_rejects,
    "catalog_reject_summary": batch.catalog_reject_summary,
    "late_file_lines": batch.late_file_lines,
    "region_trend": batch.region_trend,
    "catalog_revisions": batch.catalog_revisions,
    "strong_event_share": batch.strong_event_share,
    "region_year_percentiles": batch.region_year_percentiles,
    "event_catalog_job": events.event_catalog_job,
    "aftershock_catalog": events.aftershock_catalog,
    "region_recurrence": events.region_recurrence,
    "rate_changes": events.rate_changes,
    "magnitude_completeness": events.magnitude_completeness,
    "hazard_map_job": events.hazard_map_job,
    "region_forecast_job": events.region_forecast_job,
    "yearly_extract": batch.yearly_extract,
    "serving_table_upsert": serving.serving_table_upsert,
    "serving_full_replace": serving.serving_full_replace,
    "serving_cells_load": serving.serving_cells_load,
    "rows_to_cells": serving.rows_to_cells,
    "cells_to_rows": serving.cells_to_rows,
    "validate_submissions": ingest.validate_submissions,
    "submission_ingest_job": ingest.submission_ingest_job,
    "submission_counts": ingest.submission_counts,
    "submission_report_job": ingest.submission_report_job,
    "serving_audit_job": serving.serving_audit_job,
    "region_aliases": lookup.region_aliases,
    "merge_views": lookup.merge_views,
    "merged_all_keys": lookup.merged_all_keys,
    "format_report": lookup.format_report,
    "stats_lookup_job": lookup.stats_lookup_job,
    "lambda_refresh_report": refresh.lambda_refresh_report,
    "speed_layer_job": speed.speed_layer_job,
    "record_quake_alerts": speed.record_quake_alerts,
    "live_activity_windows": speed.live_activity_windows,
    "speed_counter_increment": speed.speed_counter_increment,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = " ".join((JOBS[name].__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:26s} {doc}".rstrip())
        return 0
    if not (args.tables and args.output):
        parser.error("give the table folder and the output folder")
    spark = build_session(f"tremorlake-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
