"""Storage for job output: scratch tables and atomically published snapshots."""
