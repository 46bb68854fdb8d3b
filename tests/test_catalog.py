"""Compare catalog tables with a plain Python reference, using logged and synthetic malformed API responses."""

import json
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendloom.plans import downloads
from spendloom.plans.catalog import (
    get_valid_dataset_responses,
    extract_packages,
    extract_resources,
    map_periods,
)
from spendloom.queries import catalog, streams
from spendloom.sources.parquet import read_table
from tests.support.plain_catalog import (
    extract_braced_text,
    index_by_period,
    iter_json_results,
    parse_result,
    iter_valid_responses,
    parse_json_object,
)
from tests.support.tables import assert_rows, frame, make_timestamp, read_rows

NAMES = [
    "b 2022-2026",
    "a 2022_2026",
    "x 12022",
    "2022",
    "2022",
    "Guía de uso",
    "",
    None,
    "a.*%_(",
    "😀" * 50,
    "\uffff",
]
RESULT = {
    "count": None,
    "results": [
        {"title": "😀é" * 30, "resources": [{"id": 1}, {}]},
        {"name": None, "resources": None},
    ],
    "resources": [
        {"id": f"r{index % 7}", "name": name, "format": "csv"}
        for index, name in enumerate(NAMES)
    ]
    + [{}],
    "records": [{"z": None, "a.b": {"inner": 1}, "Ñ": "x", "ñ": 2}, {"later": 1}],
}
VALID_BODY = json.dumps({"success": True, "result": RESULT})
BODIES = [
    *(
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        f"<pre>{VALID_BODY}</pre>",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY * 2,
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + "}",
    ),
    *(
        VALID_BODY + "]} {}",
        VALID_BODY + ',{"seal":"0"}]} {}',
        VALID_BODY + " x",
        VALID_BODY + ",",
        "{}",
        "}{",
        "null",
        "true",
        "",
        None,
    ),
    *(
        '{"success": "true"}',
        '{"success": 1}',
        '{"success": null}',
        '{"success": [true]}',
        '{"Success": true}',
    ),
    *(
        '{"result": {"success": true}}',
        '{"success": false, "success": true}',
        '{"success": true, "result": null}',
    ),
    *(
        "{'success': true}",
        '{"success": true,}',
        '{"success": tru}',
        '{"success": true, "a": NaN}',
        "{success: true}",
    ),
    *(
        '{"success": true, "a": 01}',
        '{"success": true, "a": "\\x"}',
        '{"success": true, "a": "\n"}',
        '{"a": [tru]}',
    ),
]
FILES = [
    "s_2022_2026.csv",
    "2022.2022.csv",
    "Guía_de_uso.CSV",
    "a.*%_(.csv",
    "2022-2026.csv.tmp",
    ".csv",
]


@pytest.fixture(scope="module")
def data_dir(medium_data, tmp_path_factory):
    edge_case_responses = [
        {
            "endpoint": endpoint,
            "subject": f"odd-{index}",
            "body": body,
            "content_type": "JSON",
            "http_status": 200,
        }
        for endpoint in ("search", "package", "records")
        for index, body in enumerate(BODIES)
    ]
    extra_rows = {
        "catalog_responses": [
            {"request_id": -n, "requested_at": make_timestamp(1), **row}
            for n, row in enumerate(edge_case_responses, 1)
        ],
        "landing_listing": [
            {
                "file_id": -n,
                "dataset": "odd-0",
                "file_name": name,
                "size_bytes": n,
                "modified_at": make_timestamp(1),
            }
            for n, name in enumerate(FILES, 1)
        ],
    }
    output_dir = tmp_path_factory.mktemp("catalog")
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{medium_data}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def responses(data_dir):
    return read_rows(data_dir, "catalog_responses")


@pytest.fixture(scope="module")
def periods(data_dir, responses):
    """Return (dataset, period, resource, file sizes) for each period in a dataset's latest valid response."""
    listing = [
        file
        for file in read_rows(data_dir, "landing_listing")
        if file["file_name"].endswith(".csv")
    ]
    latest_resources = {
        response["subject"]: resources
        for response, resources in iter_valid_responses(responses)
    }

    def get_file_sizes(dataset, period):
        dataset_files = (file for file in listing if file["dataset"] == dataset)
        return [
            file["size_bytes"]
            for file in dataset_files
            if period in file["file_name"][:-4]
        ]

    return [
        (dataset, period, resource, get_file_sizes(dataset, period))
        for dataset, resources in latest_resources.items()
        for period, resource in index_by_period(resources).items()
    ]


def test_payload_recovery(spark, data_dir, responses):
    def recover_payload(body):
        candidate = extract_braced_text(body)
        if (payload := parse_json_object(candidate)) is None:
            return "failed", None, None
        success = (
            payload.get("success") if isinstance(payload.get("success"), bool) else None
        )
        return "plain" if body.strip() == candidate else "recovered", candidate, success

    expected = [(row["request_id"], *recover_payload(row["body"])) for row in responses]
    assert_rows(catalog.recover_json(spark, data_dir), expected)


def test_catalog_packages(spark, data_dir, responses):
    def summarize_package(package):
        return (
            package.get("name") or "",
            (package.get("title") or "")[:48],
            len(package.get("resources") or []),
        )

    expected = [
        (request_id, position, *summarize_package(package), result.get("count") or 0)
        for request_id, result in iter_json_results(responses, "search")
        for position, package in enumerate(result.get("results") or [], 1)
    ]
    assert_rows(catalog.catalog_packages(spark, data_dir), expected)


def test_catalog_resources(spark, data_dir, responses):
    expected = []
    for request_id, result in iter_json_results(responses, "package"):
        resources = result.get("resources") or []
        resource_rows = [
            [resource.get(field) or "" for field in ("name", "id", "format")]
            for resource in resources
        ]
        for position, (name, *rest) in enumerate(
            sorted(resource_rows, key=lambda row: row[0], reverse=True), 1
        ):
            period = next(iter(re.findall(r"20\d\d(?:_20\d\d)?", name)), "N/A")
            expected.append((request_id, position, period, *rest, name[:45]))
    assert_rows(catalog.catalog_resources(spark, data_dir), expected)


def test_record_fields(spark, data_dir, responses):
    def get_status_and_fields(response):
        result = parse_result(response["body"])
        if response["http_status"] != 200 or result is None:
            return "failed", None
        return (
            ("ok", [*result["records"][0]])
            if result.get("records")
            else ("no_records", None)
        )

    expected = [
        (row["request_id"], row["subject"], *get_status_and_fields(row))
        for row in responses
        if row["endpoint"] == "records"
    ]
    assert_rows(catalog.record_fields(spark, data_dir), expected)


def test_resource_map_json_round_trip(spark, data_dir, responses):
    def summarize_resource(resource):
        return (
            resource.get("id"),
            resource.get("url"),
            resource.get("name") or "",
            (resource.get("format") or "").upper(),
        )

    expected = [
        (
            response["request_id"],
            period,
            response["subject"],
            *summarize_resource(resource),
        )
        for response, resources in iter_valid_responses(responses)
        for period, resource in index_by_period(resources).items()
    ]
    assert_rows(catalog.resource_map(spark, data_dir), expected)


def test_period_coverage(spark, data_dir, periods, either_scale):
    expected = [
        (dataset, period, bool(sizes), len(sizes), sum(sizes) / 1e6)
        for dataset, period, _, sizes in periods
    ]
    assert_rows(catalog.period_coverage(spark, data_dir), expected)


def test_download_plan_reuses_saved_map_unless_rediscover_is_set(
    spark, data_dir, periods, warehouse
):
    missing_periods = [
        (
            dataset,
            period,
            resource.get("id"),
            resource.get("url"),
            f"saldos_{period}.csv",
        )
        for dataset, period, resource, sizes in periods
        if not sizes
    ]
    assert_rows(
        catalog.missing_period_plan(spark, data_dir, warehouse.root), missing_periods
    )

    empty_responses_df = read_table(spark, data_dir, "catalog_responses").limit(0)
    listing_df = read_table(spark, data_dir, "landing_listing")
    assert_rows(
        downloads.plan_downloads(empty_responses_df, listing_df, warehouse),
        missing_periods,
    )
    assert_rows(
        downloads.plan_downloads(
            empty_responses_df, listing_df, warehouse, rediscover=True
        ),
        [],
    )


def test_stream_resource_registry(spark, data_dir, responses):
    times_by_resource = defaultdict(list)
    for response, resources in iter_valid_responses(responses):
        for resource_id in {resource.get("id") for resource in resources} - {None}:
            times_by_resource[response["subject"], resource_id].append(
                response["requested_at"]
            )
    expected = [
        (*key, min(times), max(times), len(times))
        for key, times in times_by_resource.items()
    ]
    assert_rows(streams.stream_resource_registry(spark, data_dir), expected)


def test_non_object_array_elements_do_not_affect_valid_elements(spark):
    elements = ["x", {"name": "b 2024", "resources": [1, {}]}, 7, [{"name": "nested"}]]
    body = json.dumps(
        {
            "success": True,
            "result": {"results": elements, "resources": elements, "count": 4},
        }
    )
    schema = "request_id int, requested_at timestamp, endpoint string, subject string, content_type string, body string"
    responses_df = frame(
        spark,
        schema,
        [
            (1, make_timestamp(1), endpoint, "s", "json", body)
            for endpoint in ("search", "package")
        ],
    )

    assert_rows(
        extract_packages(responses_df).select(
            "list_no", "slug", "n_resources", "total_hits"
        ),
        [(1, "", 0, 4), (2, "b 2024", 2, 4), (3, "", 0, 4), (4, "", 0, 4)],
    )
    assert_rows(
        extract_resources(responses_df).select("period"), [("2024",), *[("N/A",)] * 3]
    )
    assert_rows(
        map_periods(get_valid_dataset_responses(responses_df)).select("period"),
        [("2024",), ("",)],
    )
