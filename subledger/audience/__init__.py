"""Audience selection: user targeting and exclusion."""
