"""Spark jobs for analytics, billing and data maintenance in a subscription business."""

from subledger.settings import Settings
from subledger.sources.shop import Shop

__all__ = ["Settings", "Shop"]
