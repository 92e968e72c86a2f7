"""Data quality checks: post-load profiling, integrity constraints and parity between stores."""
