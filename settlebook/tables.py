"""Table specs shared by multiple jobs. Job-specific tables are declared alongside their job."""

from settlebook.model import INSTANT, INT, LEGACY_NAMES, SCHEMAS, TEXT, build_schema
from settlebook.sources.warehouse import TableSpec

# Fact table. Retention, compaction, recovery and in-place updates operate on daily partitions.
PAYMENTS = TableSpec(
    "payments",
    SCHEMAS["payments"],
    "day",
    sort_by=("created_at",),
    anchors_reports=True,
)

# Append-only analytics copy. Each change adds a row; readers select the latest row per payment.
PAYMENT_VERSIONS = TableSpec(
    "payment_versions",
    SCHEMAS["payment_versions"],
    "month",
    sort_by=("source_institution", "type", "created_at", "id"),
    anchors_reports=True,
)

ACCOUNTS = TableSpec("accounts", SCHEMAS["accounts"])

JOB_RUNS = TableSpec("job_runs", SCHEMAS["job_runs"])

SYNC_WATERMARKS = TableSpec("sync_watermarks", SCHEMAS["sync_watermarks"])

DEAD_LETTERS = TableSpec(
    "dead_letters",
    build_schema(
        id=TEXT,
        created_at=INSTANT,
        job=TEXT,
        error=TEXT,
        retries=INT,
        payload=TEXT,
        failed_at=INSTANT,
    ),
    "month",
    "failed_at",
)

# Input tables grouped by store. Each store's tables are backed up together.
STORES = {
    "source": ("payments", "accounts", "reconciliation_lines"),
    "legacy": LEGACY_NAMES,
    "analytics": ("payment_versions", "job_runs"),
}
