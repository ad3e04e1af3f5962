"""The national air pollution index (ISPU) as Spark column expressions.

A concentration is scored by linear interpolation inside the band that holds
it. Both band ends are inclusive, so a value between two bands (for example
PM2.5 of 15.55) matches no band and by default scores 500 (``gap="cap"``);
``gap="next_band"`` gives the lowest score of the band above instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index value range of each band: good, moderate, unhealthy, very unhealthy, hazardous.
INDEX_BANDS = ((0, 50), (51, 100), (101, 200), (201, 300), (301, 500))

# Concentration range (µg/m³) of each band, in the order of INDEX_BANDS.
CONCENTRATION_BANDS = {
    "pm10": ((0, 50), (51, 150), (151, 350), (351, 420), (421, 500)),
    "pm25": ((0, 15.5), (15.6, 55.4), (55.5, 150.4), (150.5, 250.4), (250.5, 500)),
    "co": ((0, 4000), (4001, 8000), (8001, 15000), (15001, 30000), (30001, 45000)),
    "o3": ((0, 120), (121, 235), (236, 400), (401, 800), (801, 1000)),
    "no2": ((0, 80), (81, 200), (201, 1130), (1131, 2260), (2261, 3000)),
    "so2": ((0, 52), (53, 180), (181, 400), (401, 800), (801, 1200)),
}

# Category labels by upper score bound; a score of 0 means there was too little data.
CATEGORY_BOUNDS = ((50, "Baik"), (100, "Sedang"), (200, "Tidak Sehat"), (300, "Sangat Tidak Sehat"))
TOP_CATEGORY = "Berbahaya"
INVALID_CATEGORY = "Data Tidak Valid (<75%)"
WAITING_CATEGORY = "Menunggu Data"

# Orders in which ties between equal sub-scores are broken.
STORED_ORDER = ("pm25", "pm10", "so2", "co", "no2", "o3")
TIMELINE_ORDER = ("pm25", "pm10", "co", "no2", "o3", "so2")
CARD_ORDER = ("pm25", "pm10", "so2", "co", "o3", "no2")

MIN_VALID = 18
WINDOW_ROWS = 24


def is_valid(c: Column) -> Column:
    """Usable concentration for scoring: present, a number, and not negative."""
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def sub_index(pollutant: str, c: Column, gap: str = "cap") -> Column:
    """Sub-index (int) of a concentration column for one pollutant.

    Null, NaN or negative gives 0. A value in no band gives 500 with
    ``gap="cap"``; with ``gap="next_band"`` a value between two bands takes the
    lowest score of the band above it.
    """
    bands = CONCENTRATION_BANDS[pollutant]
    expr = F.when(~is_valid(c), F.lit(0))
    for (lo, hi), (ilo, ihi) in zip(bands, INDEX_BANDS):
        slope = (ihi - ilo) / (hi - lo)
        expr = expr.when((c >= lo) & (c <= hi), F.bround(F.lit(slope) * (c - F.lit(float(lo))) + F.lit(float(ilo)), 0))
    if gap == "next_band":
        for (_, hi), (lo_next, _), (ilo_next, _) in zip(bands, bands[1:], INDEX_BANDS[1:]):
            expr = expr.when((c > hi) & (c < lo_next), F.lit(ilo_next))
    elif gap != "cap":
        raise ValueError(f"unknown gap mode {gap!r}")
    return expr.otherwise(F.lit(500)).cast("int")


def in_gap(pollutant: str, c: Column) -> Column:
    """True when a valid concentration falls strictly between two bands."""
    bands = CONCENTRATION_BANDS[pollutant]
    conds = [(c > hi) & (c < lo_next) for (_, hi), (lo_next, _) in zip(bands, bands[1:])]
    return is_valid(c) & reduce(lambda a, b: a | b, conds)


def category(score: Column) -> Column:
    """Category of a composite score; 0 is the invalid-data label."""
    expr = F.when(score.isNull(), F.lit(None).cast("string")).when(score == 0, F.lit(INVALID_CATEGORY))
    for bound, label in CATEGORY_BOUNDS:
        expr = expr.when(score <= bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_CATEGORY))


def label(score: Column) -> Column:
    """Display label of a score; 0 reads as waiting for data."""
    expr = F.when(score.isNull(), F.lit(None).cast("string")).when(score == 0, F.lit(WAITING_CATEGORY))
    for bound, text in CATEGORY_BOUNDS:
        expr = expr.when(score <= bound, F.lit(text))
    return expr.otherwise(F.lit(TOP_CATEGORY))


def composite(subs: dict[str, Column], order=STORED_ORDER) -> tuple[Column, Column]:
    """Score (largest sub-index) and dominant pollutant (first reaching it)."""
    score = F.greatest(*[subs[p] for p in order])
    dom = F.when(score == 0, F.lit("-"))
    for p in order:
        dom = dom.when(subs[p] == score, F.lit(p.upper()))
    return score, dom
