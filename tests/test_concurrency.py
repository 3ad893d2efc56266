"""Concurrent jobs overlap, return results in submission order and reuse shared intermediate results."""

from threading import Barrier

import pytest

from shelfrank.concurrency import run_concurrently
from shelfrank.plans.shop import ShopContext


def test_jobs_run_concurrently_and_return_in_submission_order(spark):
    barrier = Barrier(2, timeout=30)

    def job(name: str) -> str:
        barrier.wait()
        return name

    assert run_concurrently(spark, lambda: job("first"), lambda: job("second")) == [
        "first",
        "second",
    ]


def test_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_excluded_ids_are_computed_once_across_threads(spark, tiny_dir, written_plans):
    shop = ShopContext(spark, tiny_dir)
    first, second = run_concurrently(
        spark, lambda: shop.excluded_ids, lambda: shop.excluded_ids
    )
    assert first is second and len(written_plans) == 1
