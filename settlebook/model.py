"""The data model: allowed values, keys and the declared schema of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUSES = ("pending", "settled", "failed", "reversed")
PAYMENT_TYPES = ("pix", "ted", "boleto", "card")
ACCOUNT_TYPES = ("checking", "savings", "payment")
ACCOUNT_STATUSES = ("active", "blocked", "closed")
PARTNERSHIP_TYPES = ("acquirer", "issuer", "correspondent")
PARTNER_STATUSES = ("active", "suspended", "terminated")
SETTLEMENT_WINDOWS = ("D+0", "D+1", "D+2")

# A retry may reuse an id, so payments use a composite key that includes the creation time.
PAYMENT_KEY = ("id", "created_at")
# In the analytical table, a payment's current version is the row that sorts last by these columns.
VERSION_ORDER = ("version", "loaded_at")

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
DATE = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
SECONDS = DecimalType(38, 6)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# Columns shared by the operational store and its analytical copy.
PAYMENT_CORE = build_schema(
    id=TEXT,
    external_id=TEXT,
    amount=MONEY,
    currency=TEXT,
    status=TEXT,
    type=TEXT,
    source_institution=TEXT,
    destination_institution=TEXT,
    source_account_id=TEXT,
    destination_account_id=TEXT,
    created_at=INSTANT,
    settled_at=INSTANT,
)

SCHEMAS = {
    "payments": build_schema(PAYMENT_CORE, metadata=TEXT),
    "payment_versions": build_schema(PAYMENT_CORE, version=INSTANT, loaded_at=INSTANT),
    "payment_files": build_schema(file_name=TEXT, line_no=LONG, line=TEXT),
    "reconciliation_lines": build_schema(
        id=TEXT,
        transaction_id=TEXT,
        transaction_created_at=INSTANT,
        external_reference=TEXT,
        amount_expected=MONEY,
        amount_received=MONEY,
        reconciled_at=INSTANT,
        notes=TEXT,
    ),
    "accounts": build_schema(
        id=TEXT,
        account_number=TEXT,
        institution_code=TEXT,
        holder_document=TEXT,
        holder_name=TEXT,
        account_type=TEXT,
        status=TEXT,
        created_at=INSTANT,
        erasure_requested_at=INSTANT,
    ),
    "institutions": build_schema(
        institution_code=TEXT,
        institution_name=TEXT,
        short_name=TEXT,
        type=TEXT,
        settlement_window=TEXT,
        fee_schedule=TEXT,
        api_endpoint=TEXT,
        max_tx_per_day=INT,
        supports_pix=BOOLEAN,
        active=BOOLEAN,
        created_at=INSTANT,
        updated_at=INSTANT,
    ),
    "institution_partners": build_schema(
        id=LONG,
        institution_code=TEXT,
        partner_name=TEXT,
        partnership_type=TEXT,
        contract_status=TEXT,
        fee_share=DecimalType(5, 4),
        since=DATE,
    ),
    "legacy_users": build_schema(
        id=LONG,
        full_name=TEXT,
        document=TEXT,
        email=TEXT,
        status=TEXT,
        created_at=INSTANT,
    ),
    "legacy_accounts": build_schema(
        id=LONG,
        user_id=LONG,
        institution_code=TEXT,
        account_number=TEXT,
        account_type=TEXT,
        status=TEXT,
        balance=MONEY,
        created_at=INSTANT,
        updated_at=INSTANT,
    ),
    "account_limits": build_schema(
        account_id=LONG,
        daily_limit=MONEY,
        monthly_limit=MONEY,
        per_tx_limit=MONEY,
        updated_at=INSTANT,
    ),
    "job_runs": build_schema(
        run_id=TEXT,
        job=TEXT,
        started_at=INSTANT,
        finished_at=INSTANT,
        rows_read=LONG,
        rows_written=LONG,
        lag_seconds=DOUBLE,
        duration_ms=LONG,
        status=TEXT,
        error=TEXT,
    ),
    "sync_watermarks": build_schema(
        sync_pass=TEXT,
        last_value=INSTANT,
        last_id=TEXT,
        rows_committed=LONG,
        committed_at=INSTANT,
    ),
    "fraud_reports": build_schema(
        id=LONG,
        transaction_id=TEXT,
        transaction_created_at=INSTANT,
        reported_at=INSTANT,
        verdict=TEXT,
    ),
}

LEGACY_NAMES = (
    "institutions",
    "institution_partners",
    "legacy_users",
    "legacy_accounts",
    "account_limits",
)
# Change log (CDC) for the legacy tables. It has the columns of all five, with each `id` renamed.
SCHEMAS["legacy_changes"] = build_schema(
    position=LONG,
    committed_at=INSTANT,
    origin=TEXT,
    table_name=TEXT,
    operation=TEXT,
    partner_id=LONG,
    **{
        f.name: f.dataType
        for name in LEGACY_NAMES
        for f in SCHEMAS[name]
        if f.name != "id"
    },
)
