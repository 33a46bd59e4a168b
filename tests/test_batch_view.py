"""The batch view on small hand-made catalog rows covering each cleaning rule."""

import math

from pyspark.sql import functions as F

from tremorlake.operators.clean import catalog_rejects, enrich_events
from tremorlake.operators.ranking import top_region_years
from tremorlake.operators.stats import (
    mean_magnitude_measure, region_year_stats, region_year_stats_after_grouping,
)
from tremorlake.schemas import CATALOG_COLUMNS

# Made-up catalog lines: [event_time, mag, place, what the row tests].
ROWS = [
    ["time", "mag", "place", "dropped: repeated header"],
    ["2019-01-05T10:00:00.000Z", "4.0", "10 km N of Alpha, Indonesia", "ordinary row"],
    ["2019-06-01T00:00:00.000Z", "5.0", "5 km S of Beta,Indonesia", "exactly 5.0 is strong"],
    ["2019-12-31T23:59:59.000Z", "7.2", "Gamma, Papua,   Indonesia ", "last comma wins; trimmed"],
    ["2022-03-16T14:36:00.000Z", "4.9", "Delta, Japan", "just below the threshold"],
    ["2022-03-16T14:36:00.000Z", "4.9", "Delta, Japan", "duplicates count"],
    ["2022-04-01T00:00:00.000Z", "4.1", "Epsilon, japan", "case matters"],
    ["2015-02-13T18:59:00.000Z", "6.1", "Mid-Atlantic Ridge", "no comma"],
    ["20199-bad", "-0.3", "A_B", "year is a prefix; negative magnitude; underscore"],
    ["2019-01-01T00:00:00.000Z", "", "Zeta, Indonesia", "dropped: empty magnitude"],
    ["2019-01-01T00:00:00.000Z", "abc", "Zeta, Indonesia", "dropped: bad magnitude"],
    ["n/a", "5.5", "Zeta, Indonesia", "dropped: bad year"],
    [None, "5.5", "Zeta, Indonesia", "dropped: null time"],
    ["2019-01-01T00:00:00.000Z", "5.5", "Nowhere,", "dropped: empty region"],
    ["2019-01-01T00:00:00.000Z", "5.5", None, "dropped: null region"],
]

EXPECTED = [
    ("Indonesia", "2019", 3, 5.4, 7.2, 2),
    ("Japan", "2022", 2, 4.9, 4.9, 0),
    ("A_B", "2019", 1, -0.3, -0.3, 0),
    ("Mid-Atlantic Ridge", "2015", 1, 6.1, 6.1, 1),
    ("japan", "2022", 1, 4.1, 4.1, 0),
]


def _raw(spark, rows):
    records = []
    for i, (event_time, mag, place, _) in enumerate(rows):
        rec = {c: None for c in CATALOG_COLUMNS}
        rec.update(event_time=event_time, mag=mag, place=place)
        records.append(tuple(rec[c] for c in CATALOG_COLUMNS) + ("made_up.csv", i + 2))
    schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS) + ", file_name string, line_no bigint"
    return spark.createDataFrame(records, schema)


def _close(a, b):
    return all((x == y) if not isinstance(x, float) else math.isclose(x, y, rel_tol=1e-12)
               for x, y in zip(a, b))


def test_view_and_top_k(spark):
    view = region_year_stats(_raw(spark, ROWS))
    got = [tuple(r) for r in top_region_years(view).collect()]
    assert len(got) == len(EXPECTED)
    assert all(_close(g, e) for g, e in zip(got, EXPECTED))


def test_grouping_first_gives_the_same_view(spark):
    raw = _raw(spark, ROWS)
    a = region_year_stats(raw)
    b = region_year_stats_after_grouping(raw)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_nan_and_whitespace_rules(spark):
    rows = [
        ["2020-01-01T00:00:00.000Z", "NaN", "x, Nanland", ""],
        ["2020-01-01T00:00:00.000Z", "3.0", "x, Nanland", ""],
        ["2020-01-01T00:00:00.000Z", " 4.5 ", "a,\t\tTabbed ", ""],
        ["2020-01-01T00:00:00.000Z", "4.5", "a, Nbsp", ""],
        ["2020-01-01T00:00:00.000Z", "4.5 Mw", "a, Units", ""],
        ["2020-01-01T00:00:00.000Z", "4,6", "a, Comma", ""],
        [" 2020-01-01", "4.5", "a, Lead", ""],
        ["1551234567000", "4.5", "a, Epoch", ""],
        ["2020-01-01T00:00:00.000Z", "4.5", "\tno comma", ""],
    ]
    view = {(r["region"], r["year"]): r for r in region_year_stats(_raw(spark, rows)).collect()}
    nan = view[("Nanland", "2020")]
    assert nan["num_quakes"] == 2 and nan["num_strong_quakes"] == 1
    assert math.isnan(nan["avg_mag"]) and math.isnan(nan["max_mag"])
    assert ("Tabbed", "2020") in view
    assert (" Nbsp", "2020") in view
    assert ("1551", "Epoch") not in view and ("Epoch", "1551") in view
    assert ("\tno comma", "2020") in view
    assert not any(k[0] in ("Units", "Comma", "Lead") for k in view)


def test_rejects_and_kept_rows_cover_the_input(spark):
    raw = _raw(spark, ROWS)
    rejects = {r["line_no"]: r["reason"] for r in catalog_rejects(raw).collect()}
    assert sorted(rejects.values()) == sorted(
        ["header", "bad_mag", "bad_mag", "bad_year", "no_time", "no_region", "no_region"])
    kept = enrich_events(raw, keep=("line_no",)).where(F.col("mag").isNotNull()).count()
    assert len(rejects) + sum(e[2] for e in EXPECTED) == raw.count()
    assert kept >= sum(e[2] for e in EXPECTED)


def test_flagship_plan_shuffles_once_and_prunes_columns(spark, sf01):
    from tremorlake.plans.batch import region_year_stats as flagship
    df = flagship(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<event_time:string,mag:string,place:string>" in scan
    assert "IsNotNull(event_time)" in scan and "Not(EqualTo(event_time,time))" in scan
    assert "partial_count" in plan


def test_mean_does_not_depend_on_partitioning(spark):
    values = [(i % 7, (i * 37 % 900) / 100) for i in range(5000)] + [(7, float("nan")), (7, 1.0), (8, 1e300), (9, None)]
    events = spark.createDataFrame(values, "k int, mag double")
    found = [{r.k: repr(r.avg_mag) for r in events.repartition(n).groupBy("k").agg(mean_magnitude_measure()).collect()}
             for n in (3, 11)]
    assert found[0] == found[1]
    assert (found[0][7], found[0][8], found[0][9]) == ("nan", "1e+300", "None")
    own = [round(m * 100) for k, m in values if k == 0]
    assert abs(float(found[0][0]) - sum(own) / 100 / len(own)) < 1e-12
