"""Diagnostic jobs against their DuckDB statements, plus brute-force checks where no SQL fits."""

import math

import numpy as np
import pytest

from tests.helpers import duck
from udara.plans import diagnostics

JOBS = ["quality_audit", "describe_pollutants", "histogram", "density", "box_stats", "correlation_matrix",
        "diurnal_profile", "top_regions", "sensor_freeze", "spike_episodes", "spike_summary", "daily_coverage",
        "sensor_health"]


def test_approx_quantiles_rank_bound(spark, sf001):
    got = diagnostics.approx_quantiles(spark, sf001).toPandas()
    vals = duck(sf001, "SELECT * FROM readings")
    for row in got.itertuples():
        col = vals[row.pollutant].dropna().to_numpy()
        assert row.n == len(col)
        s = np.sort(col)
        target = math.ceil(row.q * row.n)
        lo = np.searchsorted(s, row.value, "left") + 1
        hi = np.searchsorted(s, row.value, "right")
        assert row.value in set(col)
        assert lo - 0.001 * row.n - 1 <= target <= hi + 0.001 * row.n + 1


def _series(pdf, region):
    """Brute-force hourly series: mean per hour, linear fill forward, leading nulls dropped."""
    d = pdf[pdf.region_id == region].copy()
    d["h"] = d.ts.dt.floor("h")
    d["x"] = d.pm25.where(~np.isnan(d.pm25))
    m = d.groupby("h")["x"].mean()
    idx = np.arange(m.index.min(), m.index.max() + np.timedelta64(1, "h"), np.timedelta64(1, "h"))
    s = m.reindex(idx).interpolate(method="linear", limit_area=None).ffill()
    return s[s.first_valid_index():].to_numpy()


def test_acf_pacf_against_numpy(spark, sf001):
    pdf = duck(sf001, "SELECT region_id, ts, pm25 FROM readings")
    acf = diagnostics.acf(spark, sf001).toPandas()
    pacf = diagnostics.pacf(spark, sf001).toPandas()
    for region in sorted(acf.region_id.unique())[:4]:
        x = _series(pdf, region)
        n, m = len(x), x.mean()
        d = x - m
        ref = [float(np.sum(d[k:] * d[:n - k]) / np.sum(d * d)) for k in range(73)]
        got = acf[acf.region_id == region].sort_values("lag")
        assert int(got.n.iloc[0]) == n
        assert np.allclose(got.acf.to_numpy(), ref[:len(got)], rtol=1e-7, atol=1e-9)
        # Yule-Walker by solving the Toeplitz system at each order.
        p = pacf[pacf.region_id == region].sort_values("lag")
        for k in (1, 2, 5, 10):
            R = np.array([[ref[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, np.array(ref[1:k + 1]))
            assert math.isclose(p.pacf.iloc[k], phi[-1], rel_tol=1e-6, abs_tol=1e-9)
