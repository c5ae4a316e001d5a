"""Campaigns, promo codes, landing pages, games and click analytics."""
