"""Structured Streaming jobs. Results include late data and are independent of micro-batch boundaries and restarts."""
