"""Per-user pricing. Prices are integer kopeks, and every discount is rounded down."""
