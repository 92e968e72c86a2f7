"""Erasure request processing and PII leak detection."""
