"""Reports over the view: magnitude percentiles against exact percentiles of the same rows."""

import math

import pytest

from tremorlake.operators.clean import flag_valid_events
from tremorlake.plans import batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_exact_for_small_groups(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {(r.region, r.year): (r.num_quakes, r.median_mag, r.p90_mag)
           for r in batch.region_year_percentiles(spark, data_dir).collect()}
    rows = (flag_valid_events(spark.read.parquet(f"{data_dir}/quake_catalog.parquet"))
            .where("valid").select("region", "year", "mag").collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.region, r.year), []).append(r.mag)
    assert set(got) == set(groups)
    for key, mags in groups.items():
        ordered = sorted(mags, key=lambda x: (math.isnan(x), x))
        n = len(ordered)
        want = [ordered[max(0, math.ceil(q * n) - 1)] for q in (0.5, 0.9)]
        assert got[key][0] == n
        for g, w in zip(got[key][1:], want):
            assert g == w or (math.isnan(g) and math.isnan(w)), (key, got[key], want)
