"""Typed readers for the shop's tables, and parsers for the feeds and logs stored in their text columns."""
