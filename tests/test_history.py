"""Tests for the historical schema and cross-extract transformations, using handwritten rows."""

from decimal import Decimal

from spendloom import Layout
from spendloom.layout import BRONZE_COLUMNS, MEASURES, RAW_COLUMNS
from spendloom.plans import history
from spendloom.queries.history import history_melt
from tests.support.plain_amounts import is_junk
from tests.support.tables import assert_rows, make_extract_df, frame, read_rows

HISTORY_COLUMNS = [
    *Layout.of(BRONZE_COLUMNS).descriptive,
    *(f"monto_{measure}_{year}" for year in range(2018, 2024) for measure in MEASURES),
]


def test_melt_distinguishes_commitment_measures_and_keeps_sub_cent_rows(spark):
    row = {
        "monto_comprometido_2019": "0.004",
        "monto_comprometido_anual_2019": "1.005",
        "monto_pia_2019": "-1",
    }
    melted_df = history.melt_history(
        make_extract_df(spark, HISTORY_COLUMNS, row)
    ).accepted
    assert_rows(
        melted_df.select("tipo_monto", "monto"),
        [("COMPROMETIDO", 0), ("COMPROMETIDO_ANUAL", Decimal("1.01"))],
    )


def test_melt_rejects_exactly_the_rows_with_invalid_amounts(
    spark, rough_data, warehouse
):
    rows = read_rows(rough_data, "spend_history")
    amount_columns = Layout.of(rows[0]).amount_names
    invalid_rows = [
        tuple(row.values())
        for row in rows
        if any(is_junk(row[name]) for name in amount_columns)
    ]

    history_melt(spark, rough_data, warehouse.root)

    assert invalid_rows
    assert_rows(
        warehouse.read("history_melt", "rejected").drop("reject_reason"), invalid_rows
    )


def test_union_extracts_renames_raw_columns_and_tags_rejects_with_source(spark):
    raw_df = make_extract_df(
        spark,
        RAW_COLUMNS,
        {"fuente_financ": "fine", "fuente_financ_agregada": "coarse", "pim_2025": "2"},
    )
    history_df = make_extract_df(
        spark, HISTORY_COLUMNS, {"monto_pim_2018": "3"}, {"monto_pim_2018": "N/D"}
    )
    unioned_df, rejected_df = history.union_extracts({"old": history_df, "raw": raw_df})

    assert_rows(
        unioned_df.select(
            "source_table", "rubro", "fuente_financiamiento", "finalidad", "anio", "pim"
        ),
        [("raw", "fine", "coarse", "1", 2025, 2), ("old", "1", "1", None, 2018, 3)],
    )
    assert_rows(
        rejected_df.select("source_table", "reject_reason"),
        [("old", "junk amount in pim_2018")],
    )


def test_restatements_ignore_exact_duplicates_and_number_formatting(
    spark, either_scale
):
    unchanged_row = {"key_value": "same", "pim_2022": "5"}
    changed_row = {"key_value": "changed", "pim_2023": "5"}
    raw_df = make_extract_df(
        spark,
        RAW_COLUMNS,
        unchanged_row,
        unchanged_row,
        changed_row,
        {**changed_row, "meta": "2"},
        {"key_value": "only raw"},
    )
    history_df = make_extract_df(
        spark,
        HISTORY_COLUMNS,
        {"key_value": "same", "monto_pim_2022": "5.0"},
        {"key_value": "changed", "monto_pim_2023": "5"},
    )
    assert_rows(
        history.find_restatements(raw_df, history_df), [("changed", 2023, 10, 5, 0, 0)]
    )


def test_project_timeline_fills_gaps_and_counts_idle_years(spark):
    amounts = {
        "monto_pim_2019": "9",
        "monto_devengado_2020": "4",
        "monto_devengado_2022": "-1",
    }
    history_df = make_extract_df(
        spark,
        HISTORY_COLUMNS,
        {"tipo_act_proy": " 2", "producto_proyecto": "P ", **amounts},
        amounts,
    )
    assert_rows(
        history.build_project_timelines(history_df),
        [
            ("P", 2019, 9, 0, 0, 1),
            ("P", 2020, 0, 4, 4, 0),
            ("P", 2021, 0, 0, 4, 1),
            ("P", 2022, 0, -1, 3, 2),
        ],
    )


def test_unit_lineages_link_on_shared_keys_but_not_null_or_blank_keys(spark):
    schema = "key_value string, sec_ejec string"
    new_df = frame(spark, schema, [("k", "9"), ("l", " 30"), (None, "5"), (" ", "5")])
    old_df = frame(
        spark, schema, [("k ", "4"), ("l", "4"), (None, "9"), ("", "9"), ("k", "")]
    )
    assert_rows(
        history.build_unit_lineages(new_df, old_df),
        [("9", "30", 3), ("4", "30", 3), ("30", "30", 3), ("5", "5", 1)],
    )
