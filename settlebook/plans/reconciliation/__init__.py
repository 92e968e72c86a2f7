"""Reconciliation of payments against counterparty confirmations."""
