"""Secondary indexes for looking up users and subscriptions by external id without a full scan per batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from subledger.operators.joins import filter_by_keys
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.snapshots import Changes, Export


@dataclass(frozen=True)
class SecondaryIndex:
    """Indexes ``entries`` derived from a stream's read-only ``sources`` by an alternate ``key``.

    Bucketed sources cannot change while the stream runs, so the first batch persists the index bucketed by key and
    later batches read only the buckets they need. Unbucketed sources may grow and are scanned on every batch. List
    ``name`` in the job's ``own_tables`` so that a new stream does not reuse a stale index from an earlier one.
    """

    name: str
    key: str
    sources: Sequence[str]
    entries: Callable[[Shop], DataFrame]

    def matching(self, shop: Shop, df: DataFrame) -> DataFrame:
        """Return the index entries whose key occurs in ``df``."""
        if shop.has(self.name):
            return shop.matching(self.name, df, self.key)
        return filter_by_keys(self.entries(shop), df, self.key)

    def filed(self, shop: Shop) -> Changes:
        """Return the changes that persist the index, unless it already exists or its sources may still change."""
        layouts = [shop.layout(source) for source in self.sources]
        if shop.has(self.name) or not all(layouts):
            return {}
        index_layout = Layout([self.key], max(layout.buckets for layout in layouts))
        return {
            self.name: Export(
                self.entries(shop).dropna(subset=[self.key]), layout=index_layout
            )
        }
