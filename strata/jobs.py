"""Runnable jobs: each reads the tables it needs from a folder of Parquet tables and
returns the job's result as a lazy DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table. Nothing here collects data to the driver except the
one registry row a registry job runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators import components
from strata.plans import clean, habits, loads, registry, reports, watch
from strata.plans.versions import row_history
from strata.session import require_checkpoint_root
from strata.sinks import outputs
from strata.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_events")


# Watch-time reports -------------------------------------------------------------

def monthly_sum(spark: SparkSession, root: str) -> DataFrame:
    return watch.monthly_sum(_events(spark, root))


def monthly_sum_local_time(spark: SparkSession, root: str) -> DataFrame:
    return watch.monthly_sum_local_time(_events(spark, root), "Australia/Sydney")


def watch_time_report(spark: SparkSession, root: str) -> DataFrame:
    return watch.watch_time_report(_events(spark, root))


def nested_totals(spark: SparkSession, root: str) -> DataFrame:
    return watch.nested_totals(_events(spark, root))


def yearly_label_set(spark: SparkSession, root: str) -> DataFrame:
    return watch.yearly_label_set(_events(spark, root))


def render_year_text(spark: SparkSession, root: str) -> DataFrame:
    return watch.render_year_text(watch.yearly_label_set(_events(spark, root)))


def top_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    return watch.top_users_by_month(_events(spark, root))


def top_episodes_by_month(spark: SparkSession, root: str) -> DataFrame:
    return watch.top_episodes_by_month(_events(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return watch.monthly_active_users(_events(spark, root))


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    return watch.viewer_retention(_events(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return watch.approx_monthly_active_users(_events(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return watch.approx_duration_quantiles(_events(spark, root))


def approx_top_episodes(spark: SparkSession, root: str) -> DataFrame:
    return watch.approx_top_episodes(_events(spark, root))


def watch_time_by_device(spark: SparkSession, root: str) -> DataFrame:
    return watch.watch_time_by_device(_events(spark, root))


def episode_popularity(spark: SparkSession, root: str) -> DataFrame:
    return watch.episode_popularity(_events(spark, root))


def late_rows_by_month(spark: SparkSession, root: str) -> DataFrame:
    return watch.late_rows_by_month(_events(spark, root))


def watch_time_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return watch.watch_time_totals_by_year(_events(spark, root))


def watch_time_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    return watch.watch_time_dedup_report(_events(spark, root))


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return watch.viewing_sessions(_events(spark, root))


# Sectioned reports --------------------------------------------------------------

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_reports(read_table(spark, root, "report_records"))


def report_parse(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def report_append(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_append(read_table(spark, root, "audit_lines"), _parsed(spark, root))


def report_replace(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_replace(read_table(spark, root, "audit_lines"), _parsed(spark, root))


def delete_by_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = reports.batch_keys(_parsed(spark, root))
    return reports.delete_by_keys(read_table(spark, root, "audit_lines").select("ip", "line"), keys)


def report_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_lines(_parsed(spark, root))


def long_line_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.long_line_check(_parsed(spark, root))


def wide_header_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.wide_header_check(read_table(spark, root, "report_records"))


def payload_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.payload_counts(_parsed(spark, root))


def report_host_summary(spark: SparkSession, root: str) -> DataFrame:
    detailed = reports.parse_reports_detailed(read_table(spark, root, "report_records"))
    return reports.report_host_summary(detailed)


def report_duplicate_sections(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_sections(_parsed(spark, root))


def weak_accounts_per_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.weak_accounts_per_host(_parsed(spark, root))


def weak_host_owners(spark: SparkSession, root: str) -> DataFrame:
    return reports.weak_host_owners(_parsed(spark, root), read_table(spark, root, "asset_register"))


def weak_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, open and closed weak accounts of every reported host, against the stored audit."""
    return reports.weak_account_changes(_parsed(spark, root), read_table(spark, root, "audit_lines"))


def audit_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.audit_coverage_gaps(report_replace(spark, root), read_table(spark, root, "asset_register"))


def audit_store_diff(spark: SparkSession, root: str) -> DataFrame:
    before = read_table(spark, root, "audit_lines").select("ip", "line")
    parsed = _parsed(spark, root)
    after = reports.report_replace(before, parsed)
    return reports.store_diff(before, after, reports.batch_keys(parsed))


def resent_report_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.resent_files(read_table(spark, root, "report_records"))


def delimited_export_quoted(spark: SparkSession, root: str) -> DataFrame:
    return reports.export_records(_parsed(spark, root))


# Asset CSV load -----------------------------------------------------------------

def _checked_uploads(spark: SparkSession, root: str) -> DataFrame:
    register = read_table(spark, root, "asset_register")
    return loads.check_records(
        read_table(spark, root, "upload_records"), loads.ASSET_LOAD, register.select("asset_id")
    )


def asset_csv_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.accepted_rows(_checked_uploads(spark, root), loads.ASSET_LOAD)


def asset_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return loads.rejected_records(_checked_uploads(spark, root))


def asset_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_counts(_checked_uploads(spark, root))


def asset_register_after_load(spark: SparkSession, root: str) -> DataFrame:
    register = read_table(spark, root, "asset_register")
    accepted = loads.accepted_rows(_checked_uploads(spark, root), loads.ASSET_LOAD)
    return loads.insert_select(register, accepted)


def merge_into(spark: SparkSession, root: str) -> DataFrame:
    register = read_table(spark, root, "asset_register")
    source = loads.merge_source(_checked_uploads(spark, root), loads.ASSET_LOAD)
    return loads.merge_into(register, source, "asset_id")


# Registry jobs ------------------------------------------------------------------

REGISTRY_TABLES = ("asset_register", "audit_lines", "watch_events")


def _tables(spark: SparkSession, root: str, names=REGISTRY_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_registry")


def job_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return registry.dispatch(_registry(spark, root)).select("id", "operation", "kind", "error")


def saved_query(spark: SparkSession, root: str, job_id: str = "RPT_ASSETS_BY_OWNER") -> DataFrame:
    return registry.saved_query(spark, _registry(spark, root), job_id, _tables(spark, root))


def query_export(spark: SparkSession, root: str, job_id: str = "RPT_ASSET_LIST") -> DataFrame:
    result = registry.saved_query(spark, _registry(spark, root), job_id, _tables(spark, root))
    return registry.export_lines(result)


def registry_export_all(spark: SparkSession, root: str) -> DataFrame:
    lines, _refused = registry.export_all(spark, _registry(spark, root), _tables(spark, root))
    return lines


def registry_refresh_job(spark: SparkSession, root: str, job_id: str = "Daily_REFRESH") -> DataFrame:
    result = registry.run_job(spark, _registry(spark, root), job_id, _tables(spark, root))
    return result.new_state


def registry_statement_job(spark: SparkSession, root: str, job_id: str = "PURGE_OLD_ASSETS") -> DataFrame:
    result = registry.run_job(spark, _registry(spark, root), job_id, _tables(spark, root))
    return result.new_state


def delete_where(spark: SparkSession, root: str, job_id: str = "PURGE_ORPHAN_LINES") -> DataFrame:
    result = registry.run_job(spark, _registry(spark, root), job_id, _tables(spark, root))
    return result.new_state


def update_where(spark: SparkSession, root: str, job_id: str = "FIX_OWNER") -> DataFrame:
    result = registry.run_job(spark, _registry(spark, root), job_id, _tables(spark, root))
    return result.new_state


def registry_load_job(spark: SparkSession, root: str, job_id: str = "LOAD_ASSETS_Q3") -> DataFrame:
    _stmt, checked = registry.run_load_job(
        _registry(spark, root),
        job_id,
        read_table(spark, root, "upload_records"),
        read_table(spark, root, "asset_register"),
        loads.ASSET_LOAD,
    )
    return loads.accepted_rows(checked, loads.ASSET_LOAD)


#: Brings staged corrections and new assets into the register; a missing owner keeps the registered one.
ASSET_REFRESH_MERGE = """
MERGE INTO ASSET_REGISTER t USING asset_register_staging s ON t.asset_id = s.asset_id
WHEN MATCHED THEN UPDATE SET HOSTNAME = s.hostname, ip = s.ip, Owner = coalesce(s.owner, t.owner), cost = s.cost
WHEN NOT MATCHED THEN INSERT (asset_id, hostname, ip, owner, cost, commissioned)
VALUES (s.asset_id, s.hostname, s.ip, s.owner, s.cost, s.commissioned)
"""


def registry_merge_job(spark: SparkSession, root: str, job_id: str = "ASSET_REFRESH") -> DataFrame:
    """The asset register after the refresh job, run with a MERGE from the staging table."""
    tables = _tables(spark, root, ("asset_register", "asset_register_staging"))
    return registry.run_job(spark, _registry(spark, root), job_id, tables, ASSET_REFRESH_MERGE).new_state


def asset_register_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the asset register over two loads, a merge, a purge and an owner fix.

    Each job reads the version that the one before it wrote; versions go to a new folder of the
    checkpoint folder and stay there.
    """
    folder = f"{require_checkpoint_root(spark)}/asset-register-{uuid.uuid4().hex}"
    jobs, uploads = _registry(spark, root), read_table(spark, root, "upload_records")
    tables = _tables(spark, root, ("asset_register", "asset_register_staging"))
    versions = [tables["asset_register"]]
    writers = ["LOAD_ASSETS", "LOAD_ASSETS_Q3", "ASSET_REFRESH", "PURGE_OLD_ASSETS", "FIX_OWNER"]
    for job_id in writers:
        register = versions[-1]
        if job_id.startswith("LOAD"):
            _, checked = registry.run_load_job(jobs, job_id, uploads, register, loads.ASSET_LOAD)
            changed = loads.insert_select(register, loads.accepted_rows(checked, loads.ASSET_LOAD))
        else:
            sql = ASSET_REFRESH_MERGE if job_id == "ASSET_REFRESH" else None
            changed = registry.run_job(spark, jobs, job_id, tables | {"asset_register": register}, sql).new_state
        versions.append(spark.read.schema(register.schema).parquet(outputs.write_new_state(changed, folder)))
    return row_history(versions, [None, *writers])


def next_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The five episodes that most viewers played next, for every episode."""
    return watch.next_episodes(clean.clean_plays(_events(spark, root)))


def viewer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen episodes for every viewer, by what others went on to."""
    plays = clean.clean_plays(_events(spark, root))
    return watch.viewer_recommendations(plays, watch.next_episodes(plays))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of plays at one time, for every day."""
    return watch.peak_concurrent_plays(clean.clean_plays(_events(spark, root)))


def watch_events_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_plays(_events(spark, root))


def watch_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return clean.quarantine(_events(spark, root))


def asset_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return components.asset_identity_groups(read_table(spark, root, "asset_register"))


def user_viewing_clusters(spark: SparkSession, root: str) -> DataFrame:
    return habits.user_viewing_clusters(_events(spark, root))


def watch_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    return habits.watch_time_forecast(_events(spark, root))


def report_load_log(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "report_records")
    return reports.report_load_log(records, reports.parse_reports(records))


def asset_load_log(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_log_lines(_checked_uploads(spark, root), "asset_register")
