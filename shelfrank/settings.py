"""Business settings shared by all jobs."""

import os
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

NOW_ENV_VAR = "SHELFRANK_NOW"


class _NowDescriptor:
    """Descriptor for ``now`` that resolves the default on every access unless a value was set explicitly."""

    def __get__(self, settings: "Settings | None", owner: type) -> datetime | None:
        if settings is None:
            return None
        return vars(settings)["now"] or datetime.fromisoformat(
            os.environ.get(NOW_ENV_VAR) or str(date.today())
        )

    def __set__(self, settings: "Settings", now: datetime | None) -> None:
        vars(settings)["now"] = now


@dataclass(frozen=True)
class Settings:
    """Job configuration, apart from the source and output locations.

    Attributes:
        company: Code of the selling company to filter rows by.
        now: The job's logical run time, as a naive datetime. Defaults to the ``SHELFRANK_NOW`` environment
            variable, which lets a scheduler rerun or backfill jobs, and falls back to today at 00:00.
        order_days: Number of days an ordered item is excluded from the account's recommendations.
        list_length: Number of items ranked per user.
        answer_length: Number of items ranked for the response to a request.
        test_fraction: Fraction of each user's items held out for the test set.
        seed: Random seed for the splits, training and hyperparameter search.
        model_dir: Directory of a model to serve, evaluate or resume training from. If unset, the production
            model is loaded from the source's two saved factor tables.
        snapshot_dir: Output directory of a snapshot refresh. If set, jobs that need only snapshot data read
            the snapshots instead of querying the source systems.
    """

    company: int = 1
    now: datetime = _NowDescriptor()
    order_days: int = 30
    list_length: int = 10
    answer_length: int = 5
    test_fraction: float = 0.1
    seed: int = 0
    model_dir: str | None = None
    snapshot_dir: str | None = None

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError(
                "now must have no time zone, like the timestamps in the tables"
            )
        if self.order_days < 0:
            raise ValueError("order_days must not be negative")
        if not 0 <= self.test_fraction <= 1:
            raise ValueError("test_fraction must lie between 0 and 1")
        if min(self.list_length, self.answer_length) < 1:
            raise ValueError("list_length and answer_length must be at least 1")

    def pinned(self, offset_days: int = 0) -> "Settings":
        """Return a copy with ``now`` fixed, plus ``offset_days``, so it stays constant if a job runs past midnight."""
        return replace(self, now=self.now + timedelta(days=offset_days))

    def days_ago(self, days: int) -> datetime:
        """Return the timestamp ``days`` 24-hour periods before ``now``."""
        return self.now - timedelta(days=days)

    @property
    def orders_after(self) -> datetime:
        """Cutoff timestamp (exclusive) after which orders count as recent."""
        return self.days_ago(self.order_days)


DEFAULT_SETTINGS = Settings()
