"""Subscription billing: renewals, daily tariffs and saved cards."""
