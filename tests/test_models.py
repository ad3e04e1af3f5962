"""Forecast models: fits against plain boosting over rows, held-out skill, saved bundles, the settings search and publishing."""

import datetime as dt

import numpy as np
import pytest
from udara import POLLUTANTS
from udara.operators import  forecasting

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def grid(spark):
    """Made-up hourly values of three regions, one of them with a gap; the last third is another part."""
    rng, rows = np.random.default_rng(1), []
    for region, hours in ((4, 700), (7, 400), (9, 60)):
        waves = 20 + 10 * np.sin(np.arange(hours) / 24 * 2 * np.pi)[:, None] + rng.gamma(2, 3, (hours, len(POLLUTANTS)))
        for n, values in enumerate(waves.tolist()):
            rows.append((region, START + dt.timedelta(hours=n), *(None if region == 7 and n == 200 else v for v in values), int(3 * n > 2 * hours)))
    columns = ", ".join(f"{p} double" for p in POLLUTANTS)
    return spark.createDataFrame(rows, f"region_id bigint, ts timestamp_ntz, {columns}, part int")


def test_alignment_reports_missing_and_extra_features(spark):
    serving = spark.createDataFrame([(3, START, 5, 1.5, None, 9.0)], "region_id bigint, feature_ts timestamp_ntz, hour int, b double, a double, odd double")
    found = forecasting.align_features(serving, ["a", "b", "c"])
    assert found.columns == ["region_id", "feature_ts", "hour", "a", "b", "c", "missing_features", "extra_features"]
    assert tuple(found.first())[3:] == (0.0, 1.5, 0.0, ["c"], ["odd"])
