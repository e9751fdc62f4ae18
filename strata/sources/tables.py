"""Declared schemas of the job tables and a reader that applies them.

Reading with a declared schema keeps the plan stable (no inference job) and lets
the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Viewing log: one row per play as delivered.
WATCH_EVENTS = (
    "user_id string, episode_id bigint, ts bigint, duration bigint, "
    "device string, received_at timestamp"
)
# Raw watch-log CSV, one row per physical line of a file.
WATCH_CSV = "file_name string, line_no bigint, line string"
# Sectioned host-audit reports as CSV records; only field 0 carries data.
REPORT_RECORDS = "file_name string, record_no bigint, cell string, more_fields array<string>"
# Stored report lines keyed by host.
AUDIT_LINES = "ip string, line string"
# Asset register and the raw CSV records loaded into it.
ASSET_REGISTER = (
    "asset_id bigint, hostname string, ip string, owner string, "
    "cost decimal(9,2), commissioned date"
)
UPLOAD_RECORDS = "file_name string, record_no bigint, record string"
# Fernet tokens holding secrets.
VAULT_TOKENS = "secret_id bigint, label string, token string"
# Saved jobs: id, operation code (R read, W write, D statement) and SQL text.
JOB_REGISTRY = (
    "id string, operation string, query string, host string, port int, "
    "service_name string, user_id string, pwd string"
)

SCHEMAS = {
    "watch_events": WATCH_EVENTS,
    "watch_csv": WATCH_CSV,
    "report_records": REPORT_RECORDS,
    "audit_lines": AUDIT_LINES,
    "asset_register": ASSET_REGISTER,
    "asset_register_staging": ASSET_REGISTER,
    "upload_records": UPLOAD_RECORDS,
    "vault_tokens": VAULT_TOKENS,
    "job_registry": JOB_REGISTRY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose tables under ``root`` as temporary views so saved SQL can name them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
