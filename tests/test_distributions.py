"""Pooled distributions of hand-made summaries."""

from __future__ import annotations

import pytest

from amrlake.plans.distributions import COMBINATION, SUMMARY, pooled_distribution

SCHEMA = ", ".join(["year int", *(f"{name} string" for name in COMBINATION[1:]), *(f"{name} double" for name in SUMMARY), "ctas_reported_bcis long"])


def pooled(spark, *summaries):
    rows = [(2020, "BLOOD", None, "X", *numbers) for numbers in summaries]
    return [tuple(row)[4:] for row in pooled_distribution(spark.createDataFrame(rows, SCHEMA)).collect()]


def test_one_report_gives_back_its_numbers(spark):
    for numbers in [(1.1, 2.3, 2.3, 50.7, 99.9), (0.1, 0.2, 0.3, 0.7, 0.9), (5.0,) * 5, (0.0, 0.0, 0.0, 0.0, 33.3)]:
        for times in (1, 3):
            assert pooled(spark, *[(*numbers, 7)] * times) == [(*numbers, 7 * times, times, 0)]


def test_a_gap_between_reports_belongs_to_neither(spark):
    # Half of all CTAs lie at or below 10; nothing lies between 10 and 60.
    low, high = (0.1, 3.3, 6.7, 7.9, 10.0, 9), (60.0, 70.0, 80.0, 90.0, 100.0, 9)
    (found,) = pooled(spark, low, high)
    assert found == pytest.approx((0.1, 6.7, 10.0, 80.0, 100.0, 18, 2, 0))
    # Three times the weight moves the median into the upper report, a third of its CTAs behind its start.
    (found,) = pooled(spark, low, (*high[:5], 27))
    assert found[2] == pytest.approx(70 + 10 / 3)


def test_unusable_reports_are_only_counted(spark):
    good = (10.0, 20.0, 30.0, 40.0, 50.0, 1)
    bad = [(10.0, 20.0, None, 40.0, 50.0, 5), (10.0, 5.0, 30.0, 40.0, 50.0, 5), (*good[:5], 0), (*good[:5], None)]
    assert pooled(spark, good, *bad) == [(*good, 1, 4)]
    assert pooled(spark, *bad) == []
    assert pooled(spark) == []
