"""Sync payments from the operational store to the analytical table."""
