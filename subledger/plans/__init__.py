"""Restartable runs: the base step for all jobs that modify tables, and plans that chain multiple steps."""
