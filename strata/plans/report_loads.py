"""Report loads end to end: parse, store, write the side outputs, return the figures.

* :func:`append_load` appends the body lines of every report (packed body lines and
  lines under no host included) to the stored lines as one batch named by the run:
  a rerun adds them again, a stopped run resumed under its id does not.
* :func:`replace_load` writes the complete new state (every reported host's lines
  replaced by the batch's) as the next version of the store, never over the version
  being read, and writes the lines under no host key to a separate output.
* :func:`feed_load` does so for a folder that may hold copies of report files.

All write the long-line and wide-header findings when asked and return the
loader's figures: headers, distinct keys and output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import reports
from strata.sinks import batches, outputs


def _figures(records: DataFrame, parsed: DataFrame) -> dict[str, int]:
    totals = reports.report_load_log(records, parsed).agg(
        *[F.sum(c).alias(c) for c in ("headers", "distinct_keys", "rows", "long_lines", "wide_headers")]
    ).first()
    return {k: int(v or 0) for k, v in totals.asDict().items()}


def _findings(records: DataFrame, parsed: DataFrame, findings_root: str | None) -> None:
    if findings_root:
        outputs.write_csv_records(reports.long_line_check(parsed), f"{findings_root}/long_lines")
        outputs.write_csv_records(reports.wide_header_check(records), f"{findings_root}/wide_headers")


def append_load(
    records: DataFrame, target_root: str, findings_root: str | None = None, batch: int | None = None
) -> dict[str, int]:
    """Append the body lines of ``records`` to the stored lines at ``target_root``
    (a batch folder table, see strata.sinks.batches)."""
    batch = batch or outputs.new_run_id()
    parsed = reports.parse_reports(records).persist()
    try:
        body = parsed.where(~F.col("is_header")).select("ip", "line")
        batches.write_batch(body, target_root, batch)
        _findings(records, parsed, findings_root)
        figures = _figures(records, parsed)
        figures["appended"] = figures["rows"] - figures["headers"]
        return figures
    finally:
        parsed.unpersist()


def feed_load(
    target: DataFrame, records: DataFrame, state_root: str, orphans_path: str, copies_path: str, findings_root: str | None = None
) -> dict[str, int | str]:
    """As :func:`replace_load`, leaving out report files that were sent twice, whole or only their start.

    The files left out are listed under ``copies_path`` with the file that each copies.
    """
    copies = reports.copied_files(records).persist()
    try:
        outputs.write_csv_records(copies, copies_path)
        return replace_load(target, records.join(copies, "file_name", "left_anti"), state_root, orphans_path, findings_root)
    finally:
        copies.unpersist()


def replace_load(
    target: DataFrame,
    records: DataFrame,
    state_root: str,
    orphans_path: str,
    findings_root: str | None = None,
) -> dict[str, int | str]:
    """Write ``target`` with every reported host's lines replaced as the next version
    under ``state_root``; lines under no host key go to ``orphans_path``. The figures
    include ``state``, the folder of the new version."""
    parsed = reports.parse_reports(records).persist()
    try:
        path = outputs.write_new_state(reports.report_replace(target, parsed), state_root)
        outputs.write_csv_records(reports.orphan_lines(parsed), orphans_path)
        _findings(records, parsed, findings_root)
        figures = _figures(records, parsed)
        figures["state"] = path
        return figures
    finally:
        parsed.unpersist()
