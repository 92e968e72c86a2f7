"""Materialized payment aggregates used to serve reports."""
