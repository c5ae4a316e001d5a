"""Subscription lifecycle transitions and related notifications."""
