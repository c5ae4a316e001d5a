"""Imports from the legacy shop's database. Every import is idempotent, so reruns create no duplicates."""
