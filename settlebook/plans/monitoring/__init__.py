"""Platform monitoring: job dashboards, data freshness, alerts and their baselines."""
