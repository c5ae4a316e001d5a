"""Table maintenance jobs: repairs, merges, data deletion and backups."""
