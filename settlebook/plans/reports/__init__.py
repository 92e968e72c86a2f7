"""Read-only reports on volume, settlement, fees and accounts."""
