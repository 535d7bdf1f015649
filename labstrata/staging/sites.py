"""Variant monitoring results, exploded into one typed row per site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from labstrata.functions.json_fields import (
    allow_duplicate_keys,
    is_json_object,
    parse_numbers_as_strings,
    get_staging_text,
    get_typed_field,
)
from labstrata.functions.times import instant, utc_now
from labstrata.operators.ranking import first_per_key, nulls_first_key
from labstrata.plans.model import view
from labstrata.streaming.routes import VARIANT_SITES
from labstrata.warehouse import Layer, Table

SITE_KEY = ("portal_run_id", "chrom", "pos", "ref", "alt")
SITE_FIELDS = {
    "chrom": "string",
    "pos": "int",
    "ref": "string",
    "alt": "string",
    "dp": "int",
    "af": "double",
    "filter_status": "string",
    "variant_emitted": "boolean",
}

STAGED_SITES = Table(
    VARIANT_SITES.name,
    Layer.EVENTS,
    """portal_run_id string, chrom string, pos int, ref string, alt string, event_id string,
    event_time timestamp_ntz, library_id string, dp int, af double, filter_status string,
    variant_emitted boolean, load_datetime timestamp_ntz, record_source string,
    list_position int""",
    key=SITE_KEY,
    nullable_key=True,
)


def report_sort_key() -> Column:
    """Return the sort key used to select the earliest report for a site."""
    return nulls_first_key("event_time", "event_id", "list_position")


def explode_site_reports(events: DataFrame) -> DataFrame:
    """Explode accepted events into one row per monitoring site, without deduplicating."""
    sites_expr = (
        "try_variant_get(try_parse_json(detail), '$.monitoringSites', 'array<variant>')"
    )
    return (
        events.withColumn("_verbatim", parse_numbers_as_strings("detail"))
        .withColumns(
            {
                "portal_run_id": get_staging_text(
                    "detail", "_verbatim", "$.portalRunId"
                ),
                "library_id": get_staging_text("detail", "_verbatim", "$.libraryId"),
                "load_datetime": instant(utc_now()),
                "record_source": lit(VARIANT_SITES.record_source),
            }
        )
        .selectExpr("*", f"posexplode({sites_expr}) AS (list_position, _site)")
        .withColumns(
            {
                name: get_typed_field("_site", f"$.{name}", data_type)
                for name, data_type in SITE_FIELDS.items()
            }
        )
        .selectExpr(*STAGED_SITES.schema.names)
    )


@view(STAGED_SITES, ["bus_events"])
def staged_sites(events: DataFrame) -> DataFrame:
    """Return the earliest report per run and site. Builds read the streaming table if it exists."""
    allow_duplicate_keys(events.sparkSession)
    accepted_df = events.filter(VARIANT_SITES.condition).filter(
        is_json_object("detail")
    )
    return first_per_key(explode_site_reports(accepted_df), SITE_KEY, report_sort_key())
