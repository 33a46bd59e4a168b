"""Declared schemas are the ones the operators produce."""

from pyspark.sql import functions as F

from tremorlake.operators.clean import REJECT_REASONS, catalog_rejects, enrich_events
from tremorlake.operators.counters import decode_messages
from tremorlake.operators.lookup import validate_requests
from tremorlake.operators.stats import region_year_stats
from tremorlake.operators.submissions import SUBMISSION_FIELDS, validate_submissions
from tremorlake.schemas import (
    ENRICHED_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA, SUBMISSION_SCHEMA, VIEW_SCHEMA,
)


def _types(df, names):
    return [(f.name, f.dataType) for f in df.schema.fields if f.name in names]


def _declared(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_catalog_schemas(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/quake_catalog.parquet")
    assert _types(enrich_events(raw), ENRICHED_SCHEMA.names) == _declared(ENRICHED_SCHEMA)
    assert _declared(region_year_stats(raw).schema) == _declared(VIEW_SCHEMA)
    reasons = {r.reason for r in catalog_rejects(raw).select("reason").distinct().collect()}
    assert reasons <= set(REJECT_REASONS)


def test_message_and_form_schemas(spark, sf01):
    messages = spark.read.parquet(f"{sf01}/quake_messages.parquet")
    assert _types(decode_messages(messages), EVENT_SCHEMA.names) == _declared(EVENT_SCHEMA)
    subs = spark.read.parquet(f"{sf01}/quake_submissions.parquet")
    assert _types(subs, SUBMISSION_SCHEMA.names) == _declared(SUBMISSION_SCHEMA)
    reasons = {r.reason for r in validate_submissions(subs).where(~F.col("accepted")).select("reason").distinct().collect()}
    assert reasons <= set(SUBMISSION_FIELDS)
    requests = spark.read.parquet(f"{sf01}/stats_requests.parquet")
    assert _types(validate_requests(requests), REQUEST_SCHEMA.names) == _declared(REQUEST_SCHEMA)


def test_recommended_settings_are_valid_spark_settings(spark):
    from tremorlake.session import RECOMMENDED_CONF
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            assert spark.conf.isModifiable(key), key
