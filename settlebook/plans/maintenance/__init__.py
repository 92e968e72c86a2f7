"""Table maintenance: backup, recovery, retention, compaction, updates and deletes."""
