"""Results do not depend on whether the session runs with ANSI SQL semantics."""

import pytest

from tremorlake.plans import batch, ingest, lookup, speed

QUERIES = [batch.region_year_stats, batch.cast_magnitude, batch.catalog_rejects,
           ingest.validate_submissions, speed.decode_events_json,
           lookup.format_report]


def _rows(df):
    return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_with_and_without_ansi(spark, sf01, query):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = _rows(query(spark, sf01))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _rows(query(spark, sf01))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
