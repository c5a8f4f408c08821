"""Queries without a fixed answer: estimates and generated output."""

import os

import pytest
from sigtally.plans import lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_distinct_estimate_within_two_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    estimate = lines.approx_distinct_locations(spark, tables).first().distinct_locations
    exact = lines.parse_signal_json(spark, tables).where("id_location IS NOT NULL").select("id_location").distinct().count()
    assert abs(estimate - exact) <= 0.02 * exact
