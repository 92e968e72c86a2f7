"""Registry of streaming jobs by name, and the tables written exclusively by them."""

from settlebook.streaming import (
    duplicates,
    reconciliation,
    rollups,
    sync,
    versions,
    windows,
)

STREAM_JOBS = {
    job.name: job
    for job in (
        sync.CONTINUOUS_SYNC,
        rollups.LIVE_HOURLY_VOLUME,
        rollups.LIVE_FUNNEL,
        rollups.LIVE_PIX_SUCCESS,
        versions.DROP_REDELIVERIES,
        versions.UPSERT_CURRENT,
        duplicates.FLAG_DUPLICATES,
        reconciliation.INTRADAY_RECONCILIATION,
        windows.PUBLISH_CLOSED_HOURS,
    )
}

STREAM_TABLES = (
    rollups.FUNNEL_TREND,
    rollups.SEEN_VERSIONS,
    rollups.SUCCESS_CORRECTIONS,
    versions.PAYMENT_CHANGES,
    duplicates.SEEN_PAYMENTS,
    duplicates.DUPLICATE_FLAGS,
    reconciliation.INTRADAY_MATCHES,
    windows.CLOSED_HOURS,
    windows.LATE_PAYMENTS,
    windows.OPEN_HOURS,
)
