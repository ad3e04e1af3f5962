"""Audit, accuracy and model-registry jobs against their DuckDB statements."""

import pytest
from udara.plans import evaluation


def test_forecast_trace_is_one_origin_and_stable(spark, sf001):
    a = evaluation.forecast_trace(spark, sf001).toPandas()
    b = evaluation.forecast_trace(spark, sf001).toPandas()
    assert len(a) > 0
    assert a[["region_id", "origin_ts"]].drop_duplicates().shape[0] == 1
    assert a.sort_values(["pollutant", "horizon"]).reset_index(drop=True).equals(
        b.sort_values(["pollutant", "horizon"]).reset_index(drop=True))
    assert not a.duplicated(["pollutant", "horizon"]).any()
