"""Parse logged open-data catalog API responses into tables. This module makes no network calls.

A response has ``request_id``, ``requested_at``, ``endpoint``, ``subject``, ``http_status``,
``content_type`` and ``body``. A body may be truncated, an error page, or JSON wrapped in HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import with_column_once
from spendloom.functions.json_text import (
    inspect_object,
    is_bare_object,
    extract_object_text,
    parse_json,
)

# Match a year or year range in a resource name. Listings only recognize underscore-separated ranges.
LISTED_PERIOD = "20[0-9]{2}(_20[0-9]{2})?"
MAPPED_PERIOD = "20[0-9]{2}([_-]20[0-9]{2})?"
NO_PERIOD = "N/A"

# Maximum lengths of the package title and resource name in the listings.
TITLE_WIDTH = 48
NAME_WIDTH = 45

_PACKAGE_SCHEMA = "struct<name: string, title: string, resources: array<string>>"
_RESOURCE_SCHEMA = "struct<id: string, url: string, name: string, format: string>"
_RECORDS_RESULT = "records: array<string>"


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _parse_result(payload: Column, fields: str) -> Column:
    return parse_json(payload, f"result struct<{fields}>")["result"]


def _parse_object_array(
    payload: Column, field_name: str, element_schema: str
) -> Column:
    """Parse the result's ``field_name`` array. Non-object elements have all fields null.

    Spark returns null for the whole array on such an element, so fall back to parsing each element separately.
    """
    raw_elements = _parse_result(payload, f"{field_name}: array<string>")[field_name]
    parsed_elements = F.transform(
        raw_elements, lambda text: parse_json(text, element_schema)
    )
    return F.coalesce(
        _parse_result(payload, f"{field_name}: array<{element_schema}>")[field_name],
        parsed_elements,
    )


def _parse_json_responses(
    responses: DataFrame, endpoint: str, field_name: str, element_schema: str
) -> DataFrame:
    """Filter to an endpoint's JSON responses and parse the ``field_name`` array, which is null on failure."""
    body = F.col("body")
    json_responses = responses.filter(
        (F.col("endpoint") == endpoint) & F.col("content_type").ilike("%json%")
    )
    return with_column_once(
        json_responses,
        field_name,
        F.when(
            inspect_object(body)["success"],
            _parse_object_array(body, field_name, element_schema),
        ),
    )


def recover_payloads(responses: DataFrame) -> DataFrame:
    """Extract the JSON object from each body, with an outcome of ``plain``, ``recovered`` or ``failed``."""
    body = F.col("body")
    candidates = with_column_once(responses, "candidate", extract_object_text(body))
    checked = with_column_once(candidates, "check", inspect_object(F.col("candidate")))
    is_valid = F.col("check.valid")
    return checked.select(
        "request_id",
        F.when(~is_valid, "failed")
        .when(is_bare_object(body), "plain")
        .otherwise("recovered")
        .alias("outcome"),
        F.when(is_valid, F.col("candidate")).alias("json_text"),
        "check.success",
    )


def extract_packages(responses: DataFrame) -> DataFrame:
    """Return one row per dataset in each search response."""
    search_responses = _parse_json_responses(
        responses, "search", "results", _PACKAGE_SCHEMA
    )
    with_count = with_column_once(
        search_responses,
        "count",
        _parse_result(F.col("body"), "count: bigint")["count"],
    )
    packages = with_count.select(
        "request_id", "count", F.posexplode("results").alias("place", "package")
    )
    return packages.select(
        "request_id",
        (F.col("place") + 1).alias("list_no"),
        _null_to_empty(F.col("package.name")).alias("slug"),
        F.substring(_null_to_empty(F.col("package.title")), 1, TITLE_WIDTH).alias(
            "title"
        ),
        F.zeroifnull(F.array_size("package.resources")).alias("n_resources"),
        F.zeroifnull("count").alias("total_hits"),
    )


def extract_resources(responses: DataFrame) -> DataFrame:
    """Return one row per resource in each package response, numbered by name descending."""

    def with_sort_key(resource: Column, index: Column) -> Column:
        return F.struct(
            _null_to_empty(resource["name"]).alias("name"),
            -index,
            resource.alias("resource"),
        )

    sorted_resources = F.sort_array(F.transform("resources", with_sort_key), asc=False)
    resources = _parse_json_responses(
        responses, "package", "resources", _RESOURCE_SCHEMA
    ).select("request_id", F.posexplode(sorted_resources).alias("place", "item"))
    return resources.select(
        "request_id",
        (F.col("place") + 1).alias("sort_no"),
        F.coalesce(
            F.regexp_substr("item.name", F.lit(LISTED_PERIOD)), F.lit(NO_PERIOD)
        ).alias("period"),
        _null_to_empty(F.col("item.resource.id")).alias("resource_id"),
        _null_to_empty(F.col("item.resource.format")).alias("file_format"),
        F.substring("item.name", 1, NAME_WIDTH).alias("resource_name"),
    )


def extract_record_fields(responses: DataFrame) -> DataFrame:
    """Return the field names of each probed resource's first record, distinguishing ``no_records`` from ``failed``."""
    body = F.col("body")
    probes = responses.filter(F.col("endpoint") == "records")
    probes = with_column_once(
        probes,
        "succeeded",
        F.when(F.col("http_status") == 200, inspect_object(body)["success"]),
    )
    probes = with_column_once(
        probes,
        "records",
        F.when(F.col("succeeded"), _parse_result(body, _RECORDS_RESULT)["records"]),
    )
    has_records = F.array_size("records") > 0
    return probes.select(
        "request_id",
        F.col("subject").alias("resource_id"),
        F.when(has_records, "ok")
        .when(F.col("succeeded"), "no_records")
        .otherwise("failed")
        .alias("status"),
        F.when(
            has_records, F.coalesce(F.json_object_keys(F.get("records", 0)), F.array())
        ).alias("field_names"),
    )


def get_valid_dataset_responses(responses: DataFrame) -> DataFrame:
    """Return successful package responses, including HTML-wrapped ones, with their ``dataset`` and JSON ``payload``."""
    packages = responses.filter(F.col("endpoint") == "package")
    candidates = with_column_once(
        packages, "payload", extract_object_text(F.col("body"))
    )
    successful = candidates.filter(inspect_object(F.col("payload"))["success"])
    return successful.select(
        "request_id", "requested_at", F.col("subject").alias("dataset"), "payload"
    )


def parse_resources(payload: Column) -> Column:
    """Parse the resources array from a dataset response payload."""
    return _parse_object_array(payload, "resources", _RESOURCE_SCHEMA)


def map_periods(responses: DataFrame) -> DataFrame:
    """Return the last listed resource per response and period, deduplicating within each row's array.

    If a resource name has no year, the name is used as the period, with spaces replaced by underscores.
    """

    def build_resource_struct(resource: Column, index: Column) -> Column:
        name = _null_to_empty(resource["name"])
        return F.struct(
            F.coalesce(
                F.regexp_substr(name, F.lit(MAPPED_PERIOD)), F.translate(name, " ", "_")
            ).alias("period"),
            index.alias("place"),
            F.col("dataset"),
            resource["id"].alias("resource_id"),
            resource["url"].alias("url"),
            name.alias("resource_name"),
            F.upper(_null_to_empty(resource["format"])).alias("file_format"),
        )

    def is_last_of_period(resource: Column, index: Column) -> Column:
        return ~F.get("by_period", index + 1)["period"].eqNullSafe(resource["period"])

    by_period = with_column_once(
        responses,
        "by_period",
        F.sort_array(
            F.transform(parse_resources(F.col("payload")), build_resource_struct)
        ),
    )
    return by_period.select(
        "request_id", F.inline(F.filter("by_period", is_last_of_period))
    ).drop("place")
