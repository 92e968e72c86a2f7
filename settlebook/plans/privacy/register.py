"""The registry of erased subjects, which must be applied to every load and restore.

It stores IDs only. Sources and backups may still contain a subject's PII, so a one-off erasure of
the stored rows is not enough: erasures are reapplied on ingestion, before readers can see the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, lit, when

from settlebook.functions.documents import has_top_level_key, drop_top_level_keys
from settlebook.instants import now
from settlebook.model import INSTANT, PAYMENT_KEY, TEXT, build_schema
from settlebook.operators.skew import salted_join
from settlebook.session import map_concurrently
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import TableSpec, Warehouse

# Replacement value for an erased subject's name, document number and email.
MASK = "[ANONIMIZADO-LGPD]"
# Columns and metadata keys that contain PII.
PII_COLUMNS = {
    "accounts": ("holder_name", "holder_document"),
    "legacy_users": ("full_name", "document", "email"),
}
PII_METADATA_KEYS = ("cpf", "holder_name")
PII_TABLES = (*PII_COLUMNS, "payments")

ERASED_SUBJECTS = TableSpec(
    "erased_subjects",
    build_schema(table_name=TEXT, subject_id=TEXT, registered_at=INSTANT),
)


def register(warehouse: Warehouse, table_name: str, ids: DataFrame) -> None:
    """Register a single column of account or legacy user IDs, skipping those already registered."""
    registry = warehouse[ERASED_SUBJECTS]
    entries = ids.select(ids[0].cast("string").alias("subject_id")).distinct()
    entries = entries.join(
        get_erased_subject_ids(warehouse, table_name), "subject_id", "left_anti"
    )
    metadata_columns = {"table_name": lit(table_name), "registered_at": lit(now())}
    registry.append(entries.withColumns(metadata_columns))


def get_erased_subject_ids(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the distinct `subject_id` values of the erased accounts or legacy users."""
    entries = warehouse[ERASED_SUBJECTS].rows().filter(col("table_name") == table_name)
    return entries.select("subject_id").distinct()


def with_subject_flag(
    df: DataFrame, table_name: str, warehouse: Warehouse
) -> DataFrame:
    """Add `is_subject` to a PII table's rows. A payment is flagged if either party is a subject."""
    is_payment = table_name == "payments"
    join_keys = (
        ("source_account_id", "destination_account_id") if is_payment else ("id",)
    )
    subjects = get_erased_subject_ids(
        warehouse, "accounts" if is_payment else table_name
    )
    flagged = df
    salt_columns = PAYMENT_KEY if is_payment else join_keys
    for key in join_keys:
        subject_id = col("subject_id").cast(df.schema[key].dataType)
        lookup = subjects.select(subject_id.alias(key), lit(True).alias(f"_{key}"))
        flagged = salted_join(
            flagged, lookup, [key], "left", spread_by=salt_columns, keys_from=df
        )
    is_subject = coalesce(*(f"_{key}" for key in join_keys), lit(False))
    return flagged.select(*df.columns, is_subject.alias("is_subject"))


def has_exposed_pii(table_name: str) -> Column:
    """Return a predicate that is true for rows of a PII table that contain unmasked PII."""
    if table_name == "payments":
        return has_top_level_key("metadata", PII_METADATA_KEYS).eqNullSafe(True)
    return exists(
        array(*PII_COLUMNS[table_name]), lambda value: ~value.eqNullSafe(MASK)
    )


def apply_erasures(df: DataFrame, table_name: str, warehouse: Warehouse) -> DataFrame:
    """Erase registered subjects' PII. Return `df` itself for non-PII tables or with no registry."""
    if table_name not in PII_TABLES or ERASED_SUBJECTS not in warehouse:
        return df
    if table_name in PII_COLUMNS:
        masks = dict.fromkeys(PII_COLUMNS[table_name], lit(MASK))
        return _update_subject_rows(df, table_name, warehouse, masks)
    # Few payments contain PII keys, so join only those with the registry.
    is_exposed = has_exposed_pii(table_name)
    updates = {"metadata": drop_top_level_keys("metadata", PII_METADATA_KEYS)}
    return df.filter(~is_exposed).union(
        _update_subject_rows(df.filter(is_exposed), table_name, warehouse, updates)
    )


def load_tables(warehouse: Warehouse, data_dir: str, *specs: TableSpec) -> None:
    """Overwrite each table with the input table of the same name, applying registered erasures."""

    def load_table(spec: TableSpec) -> None:
        df = read_table(warehouse.spark, data_dir, spec.name)
        warehouse[spec].replace(apply_erasures(df, spec.name, warehouse))

    map_concurrently(warehouse.spark, load_table, specs)


def _update_subject_rows(
    df: DataFrame, table_name: str, warehouse: Warehouse, updates: dict[str, Column]
) -> DataFrame:
    columns = {
        name: when(col("is_subject"), value).otherwise(col(name))
        for name, value in updates.items()
    }
    return (
        with_subject_flag(df, table_name, warehouse)
        .withColumns(columns)
        .drop("is_subject")
    )
