"""Fraud detection: duplicate payments, limit breaches, fund tracing and anomaly scoring."""
