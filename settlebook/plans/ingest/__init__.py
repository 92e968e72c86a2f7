"""Bulk ingestion: raw file loads, analytical store loads and full platform loads."""
