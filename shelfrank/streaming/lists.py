"""Cached recommendation lists for serving, refreshed whenever a new version of an input is published."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfrank.plans.shop import ShopContext
from shelfrank.sources.scratch import ScratchTable
from shelfrank.sources.store import CommittedFolder
from shelfrank.streaming.runner import Calendar

_SNAPSHOTS = ("recent_orders", "items", "excluded_items", "item_lookup", "clicks")


class ListsSnapshot(NamedTuple):
    """``(user_id, items)`` for all known users, with the input commit versions; 0 means the source tables were used."""

    lists: DataFrame
    model_version: int
    orders_version: int


class LiveRecommendationLists:
    """Keeps the lists in sync with the model directory, the snapshots and the date. Reads only committed versions."""

    def __init__(self, shop: ShopContext, poll_seconds: int | None) -> None:
        self._shop = shop
        self._table = ScratchTable(shop.spark)
        self._calendar = Calendar.of(shop.settings, poll_seconds)
        self._basis: tuple | None = None
        self._edition: ListsSnapshot | None = None

    def current(self) -> ListsSnapshot:
        """Return the latest lists, recomputing them until the date and input versions match the cached ones."""
        while (cache_key := (self._calendar.today(), *self._versions())) != self._basis:
            settings, model_version, orders_version, *_ = cache_key
            lists_df = ShopContext(self._shop.spark, self._shop.source, settings).lists(
                settings.answer_length
            )
            self._edition, self._basis = (
                ListsSnapshot(
                    self._table.replace(lists_df), model_version, orders_version
                ),
                cache_key,
            )
        return self._edition

    def _versions(self) -> list[int]:
        snapshot_dir = self._shop.settings.snapshot_dir
        paths = [
            self._shop.settings.model_dir,
            *(snapshot_dir and f"{snapshot_dir}/{name}" for name in _SNAPSHOTS),
        ]
        return [
            CommittedFolder(self._shop.spark, path).version if path else 0
            for path in paths
        ]
