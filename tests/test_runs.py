"""End-to-end pipeline tests. Expected values come from running the SQL on data loaded in pure Python."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from spendloom import cli
from spendloom.layout import BRONZE_COLUMNS, LINE_KEY, RAW_COLUMNS
from spendloom.plans import gold, runs
from spendloom.plans.dimensions import JOIN_CODES
from spendloom.queries import loads, sql
from tests.support import plain_csv
from tests.support.plain_amounts import round_to_cents
from tests.support.tables import assert_rows, make_records_df, collect_rows, run_sql


def build_string_table(rows, columns):
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, pa.string()) for name in columns])
    )


def test_failed_gold_run_resumes_and_matches_sql(
    spark, small_data, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "active_years", lambda _: 1 / 0)
        loads.csv_to_gold_run(spark, small_data, warehouse.root)
    summary_df = loads.csv_to_gold_run(spark, small_data, warehouse.root)

    raw_table = build_string_table(
        plain_csv.raw_rows(plain_csv.read_csv_files(small_data, "v1/"), RAW_COLUMNS),
        RAW_COLUMNS,
    )

    def summarize_layer(layer, statement):
        rows = run_sql(small_data, statement, spend_raw=raw_table).to_pylist()
        sums = [
            sum(
                round_to_cents(str(value)) or 0
                for row in rows
                for name, value in row.items()
                if name.split("_")[0] == measure
            )
            for measure in ("pia", "devengado")
        ]
        return layer, len(rows), len({row["key_value"] for row in rows} - {None}), *sums

    shared_queries = {
        "homogenized": "homogenized",
        "filtered": "filtered",
        "long": "staged_gold",
        "gold": "staged_gold",
    }
    statements = {"raw": "FROM spend_raw"} | {
        layer: sql.render_sql(f"shared/{name}")
        for layer, name in shared_queries.items()
    }
    assert_rows(summary_df, [summarize_layer(*item) for item in statements.items()])
    assert [warehouse.require(layer).number for layer in statements] == [1] * 5
    expected_audit = run_sql(
        small_data, sql.render_sql("staged_route_audit"), spend_raw=raw_table
    )
    assert_rows(warehouse.read(runs.GOLD_AUDIT), collect_rows(expected_audit))


def test_star_run_and_its_checks_match_sql(spark, medium_data, warehouse):
    totals_df = loads.csv_to_star_run(spark, medium_data, warehouse.root)

    bronze_table = build_string_table(
        plain_csv.bronze_rows(plain_csv.read_csv_files(medium_data, "v2/")),
        BRONZE_COLUMNS,
    )

    def get_expected_rows(statement):
        return collect_rows(run_sql(medium_data, statement, spend_bronze=bronze_table))

    select_list = (
        "anio, tipo_monto, count(*), sum(monto), count(DISTINCT id_institucion)"
    )
    assert_rows(
        totals_df,
        get_expected_rows(
            f"SELECT {select_list} FROM ({sql.render_sql('star_fact_load')}) GROUP BY ALL"
        ),
    )
    checks = {
        "reconciliation": "star_reconciliation",
        "dimension_sizes": "dimension_sizes",
        "orphans": "join_orphans",
    }
    for table, query_name in checks.items():
        assert_rows(
            warehouse.read(runs.STAR_CHECKS, table),
            get_expected_rows(sql.render_sql(query_name)),
        )


def test_silver_run_matches_plain_python(spark, medium_data):
    def get_expected_status(path, records):
        columns = [
            plain_csv.normalize_simple_name(name)
            for name in plain_csv.parse_header(records)
        ]
        year_columns = [name for name in columns if re.search(r"_\d{4}$", name)]
        if (
            len(set(columns)) < len(columns)
            or not year_columns
            or not set(LINE_KEY) <= set(columns)
        ):
            return path, "rejected", 0, 0, 0
        cells = [
            (row, name)
            for row in plain_csv.iter_loadable_rows(records, columns)
            for name in year_columns
        ]
        key_counts = Counter(
            ("".join(row[part] or "" for part in LINE_KEY).upper(), name)
            for row, name in cells
        )
        duplicate_key_count = sum(count > 1 for count in key_counts.values())
        total = sum(round_to_cents(row[name]) or 0 for row, name in cells)
        return (
            path,
            "unkeyed" if duplicate_key_count else "keyed",
            len(cells),
            total,
            duplicate_key_count,
        )

    expected = [
        get_expected_status(*file)
        for file in plain_csv.read_csv_files(medium_data, "v2/").items()
    ]
    assert_rows(loads.csv_to_silver_run(spark, medium_data), expected)


def test_silver_and_star_runs_handle_unusual_column_names(spark, tmp_path):
    extra_columns = ["anio", "monto", "???", "a.b`c", "saldo_2024"]
    columns = [*dict.fromkeys([*LINE_KEY, *JOIN_CODES]), *extra_columns]
    files = {
        "v2/odd.csv": [
            ",".join(columns).encode(),
            ",".join(["7"] * len(columns)).encode(),
        ]
    }
    make_records_df(spark, files).write.parquet(str(tmp_path / "csv_records.parquet"))

    assert_rows(
        loads.csv_to_silver_run(spark, str(tmp_path)),
        [("v2/odd.csv", "keyed", 1, 7, 0)],
    )
    assert_rows(loads.csv_to_star_run(spark, str(tmp_path)), [(2024, "SALDO", 1, 7, 1)])


def test_runs_produce_empty_tables_when_all_inputs_are_error_pages(spark, tmp_path):
    files = {"v1/page.csv": [b"<html>", b"</html>"], "v2/page.csv": [b"<html>"]}
    make_records_df(spark, files).write.parquet(str(tmp_path / "csv_records.parquet"))

    assert_rows(
        loads.csv_to_gold_run(spark, str(tmp_path)).drop("layer"), [(0, 0, 0, 0)] * 5
    )
    assert_rows(loads.csv_to_star_run(spark, str(tmp_path)), [])


def test_resume_rebuilds_only_stale_stages(spark, warehouse):
    stages = {
        name: lambda name=name: warehouse.write_table(name, spark.range(1))
        for name in "abc"
    }

    assert runs.run_stages(warehouse, "run", "monday", stages) == ["a", "b", "c"]
    assert runs.run_stages(warehouse, "run", "monday", stages) == []
    stages["b"]()
    assert runs.run_stages(warehouse, "run", "monday", stages) == ["b", "c"]
    assert runs.run_stages(warehouse, "run", "tuesday", stages) == ["a", "b", "c"]
    assert runs.run_stages(warehouse, "run", "tuesday", stages, resume=False) == [
        "a",
        "b",
        "c",
    ]


def test_cli_loads_csv_directory(spark, warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        ",".join(BRONZE_COLUMNS).upper() + "\n" + ",".join(["7"] * len(BRONZE_COLUMNS))
    )

    assert cli.main(["load", "star", str(landing_dir), warehouse.root]) == 0
    assert warehouse.read("star", "fact").count() == 30
    assert "DEVENGADO" in capsys.readouterr().out


def test_cli_compacts_dataset(spark, warehouse, capsys):
    for _ in range(2):
        warehouse.write_table("log", spark.range(2), mode="append")

    assert cli.main(["compact", warehouse.root, "log"]) == 0
    assert len(warehouse.require("log").paths("log")) == 1
    assert warehouse.read("log").count() == 4
    assert capsys.readouterr().out.count("/log/log/") == 2


def test_cli_saves_query_result_and_reports_errors(spark, small_data, tmp_path, capsys):
    assert (
        cli.main(
            ["query", "filter_impact", small_data, "--save", str(tmp_path / "impact")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "impact")).count() == 1

    assert cli.main(["query", "gold_staged", str(tmp_path), "--strict"]) == 1
    assert "Input not found" in capsys.readouterr().err
