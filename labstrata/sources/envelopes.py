"""Stream event bus JSON envelopes and map them to the ``bus_events`` schema."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.functions.times import utc_sql

# Read the nested detail as a string to preserve the raw JSON exactly as it was sent.
ENVELOPE_DDL = """id string, `detail-type` string, source string, time timestamp, account string,
    region string, detail string"""


def stream_envelopes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream event envelopes from JSON Lines files arriving in ``input_dir``.

    A malformed line fails the stream, since it can be neither routed nor quarantined.
    """
    reader = spark.readStream.schema(ENVELOPE_DDL).options(
        mode="FAILFAST", timeZone="UTC"
    )
    return reader.json(input_dir).selectExpr(
        "id AS event_id",
        "`detail-type` AS detail_type",
        "source AS event_source",
        f"{utc_sql('time')} AS event_time",
        "account AS account_id",
        "region AS cloud_region",
        "detail",
    )
