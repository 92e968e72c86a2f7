"""The analytical table, where a payment is updated by appending a new version."""
