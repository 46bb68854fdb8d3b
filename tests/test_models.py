from collections import defaultdict
from decimal import Decimal
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.layout import MEASURES, RAW_COLUMNS
from spendloom.models import execution_rate, peer_groups, unusual_lines
from spendloom.plans import gold, labels
from spendloom.queries import history, reports
from spendloom.sources.parquet import read_table
from tests.support.plain_amounts import round_to_cents
from tests.support.tables import assert_rows, make_extract_df, collect_rows, read_rows


def compute_execution_rates(rows, year):
    totals_by_key = defaultdict(lambda: np.zeros(2, dtype=object))
    for row in rows:
        totals_by_key[row["key_value"]] += [
            round_to_cents(row[f"{measure}_{year}"]) or Decimal(0)
            for measure in ("pim", "devengado")
        ]
    totals_by_key.pop(None, None)
    return {
        key: min(1.0, max(0.0, float(accrued / pim)))
        for key, (pim, accrued) in totals_by_key.items()
        if pim > 0
    }


@pytest.fixture(scope="module")
def forecasts(spark, medium_data):
    return collect_rows(reports.execution_rate_model(spark, medium_data))


def test_forecast_beats_mean_baseline_on_holdout_year(medium_data, forecasts):
    rows = read_rows(medium_data, "spend_raw")
    assert {key: actual for key, actual, _ in forecasts} == pytest.approx(
        compute_execution_rates(rows, 2025)
    )

    mean_rate = np.mean(
        [
            rate
            for year in (2022, 2023, 2024)
            for rate in compute_execution_rates(rows, year).values()
        ]
    )
    actual, predicted = np.array([row[1:] for row in forecasts]).T
    assert ((0 <= predicted) & (predicted <= 1)).all()
    assert np.mean((actual - predicted) ** 2) <= 0.8 * np.mean(
        (actual - mean_rate) ** 2
    )


def test_forecast_has_no_leakage_from_holdout_year_spending(
    spark, medium_data, forecasts
):
    raw_df = read_table(spark, medium_data, "spend_raw").repartition(5)
    masked_df = raw_df.withColumns(
        {f"{measure}_2025": F.lit("N/D") for measure in MEASURES[2:]}
    )
    predicted = {
        key: rate for key, _, rate in collect_rows(execution_rate.backtest(masked_df))
    }
    assert predicted == {key: rate for key, _, rate in forecasts}


def test_forecast_returns_valid_rate_without_training_data(spark):
    raw_df = make_extract_df(
        spark, RAW_COLUMNS, {"sec_ejec": None, "pim_2025": "10", "devengado_2025": "30"}
    )
    assert_rows(execution_rate.backtest(raw_df), [("1", 1.0, 0.5)])


def test_peer_clusters_are_compact_with_correct_shares_and_distances(
    spark, medium_data
):
    budgets = defaultdict(lambda: np.zeros(7))
    for row in read_rows(medium_data, "spend_raw"):
        unit, group = (row["sec_ejec"] or "").strip(" "), (row["generica"] or "").strip(
            " "
        )
        budget = sum(
            max(round_to_cents(row[f"pim_{year}"]) or 0, 0)
            for year in range(2022, 2026)
        )
        if unit and group in peer_groups.EXPENSE_GROUPS and budget:
            budgets[unit][int(group) - 1] += float(budget)

    result = (
        reports.unit_spending_clusters(spark, medium_data)
        .toPandas()
        .set_index("sec_ejec")
    )
    shares = result[[*peer_groups.SHARE_COLUMNS]]
    centroids = shares.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert sorted(result.index) == sorted(budgets)
    assert np.allclose(
        shares, [budgets[unit] / budgets[unit].sum() for unit in result.index]
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        result["distance"], distances[range(len(result)), result["cluster_no"]]
    )
    assert np.isclose(result["distance"], distances.min(axis=1)).mean() >= 0.95
    assert (result["distance"] ** 2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_distinct_profiles_get_separate_clusters_up_to_cluster_limit(spark, n_profiles):
    groups = ["1"] * 300 + [str(group) for group in range(2, n_profiles + 1)]
    rows = (
        {"sec_ejec": str(unit), "generica": group, "pim_2024": "5"}
        for unit, group in enumerate(groups)
    )
    clustered_rows = collect_rows(
        peer_groups.cluster_units(
            peer_groups.compute_budget_shares(
                make_extract_df(spark, RAW_COLUMNS, *rows)
            )
        )
    )
    assert len({row[-2] for row in clustered_rows}) == n_profiles
    assert {row[-1] for row in clustered_rows} == {0.0}


def test_injected_anomalies_score_above_peers_and_include_reason(spark):
    def make_row(key, amount="1000", **overrides):
        return {
            "key_value": key,
            "generica": None,
            **{f"{measure}_2024": amount for measure in MEASURES},
            **overrides,
        }

    raw_df = make_extract_df(
        spark,
        RAW_COLUMNS,
        *[make_row("usual")] * 63,
        make_row("huge", "90000000"),
        make_row("tiny", "1"),
        make_row("overpaid", girado_2024="2000"),
        make_row("elsewhere", "90000000", generica="6"),
    )
    scored_df = unusual_lines.score_lines(gold.staged_gold(raw_df).accepted)
    assert_rows(
        scored_df.select("key_value", "n_peers", "score", "reason"),
        [
            *[("usual", 66, 0.0, None)] * 63,
            ("tiny", 66, 0.0, None),
            ("huge", 66, log2(64), "amounts in the order of 1e07"),
            ("overpaid", 66, log2(65), "girado above devengado"),
            ("elsewhere", 1, 0.0, None),
        ],
    )


def test_every_gold_row_is_scored(spark, rough_data):
    scored_df = reports.unusual_line_scores(spark, rough_data).where("score >= 0")
    gold_df = gold.staged_gold(read_table(spark, rough_data, "spend_raw")).accepted
    assert_rows(scored_df.select("super_id"), collect_rows(gold_df.select("super_id")))


def test_match_labels_merges_variants_but_not_unrelated_labels(spark):
    name = "OFICINA DE RIEGO DEL CAÑÓN"
    variants = {
        " Oficina de  Riego del Cañón": "spelling",
        "OFICINA DE RIE": "cut_off",
        "OFICINA PARA EL RIEGO EN EL CAÑON": "reworded",
        "OFICINA DE RIEGGO DEL CAÑÓN": "misspelled",
    }

    def make_units_df(code, names):
        return make_extract_df(
            spark,
            RAW_COLUMNS,
            *({"sec_ejec": code, "ejecutora_nombre": label} for label in names),
        )

    new_df = make_units_df("70", [name, name, "HOSPITAL CENTRAL", None, " "])
    old_df = make_units_df(" 070", [*variants, *["OFICINA DE RIE"] * 9])
    matched_df = labels.match_labels({"new": new_df, "old": old_df})
    assert_rows(
        matched_df.where("kind = 'unit' AND code = '70'").select(
            "label", "preferred_label", "relation"
        ),
        [
            (name, name, "preferred"),
            ("HOSPITAL CENTRAL", "HOSPITAL CENTRAL", "unrelated"),
            *((label, name, relation) for label, relation in variants.items()),
        ],
    )


@pytest.mark.parametrize(
    ("usual", "longer", "n_longer", "preferred"),
    [
        ("HOSPITAL REGIONAL", "HOSPITAL REGIONALL", 1, "HOSPITAL REGIONAL"),
        ("HOSPITAL REGIONA", "HOSPITAL REGIONAL", 200, "HOSPITAL REGIONAL"),
        (
            "HOSPITAL REGIONAL DE AYA",
            "HOSPITAL REGIONAL DE AYAVIRI",
            1,
            "HOSPITAL REGIONAL DE AYAVIRI",
        ),
    ],
)
def test_longer_label_replaces_most_frequent_only_with_evidence_of_truncation(
    spark, usual, longer, n_longer, preferred
):
    raw_df = make_extract_df(
        spark,
        RAW_COLUMNS,
        *({"ejecutora_nombre": name} for name in [usual] * 500 + [longer] * n_longer),
    )
    matched_df = labels.match_labels({"only": raw_df})
    assert_rows(
        matched_df.where("kind = 'unit'").select("preferred_label"), [(preferred,)] * 2
    )


def test_each_code_has_exactly_one_preferred_label(spark, rough_data):
    matches = history.label_variant_matching(spark, rough_data).toPandas()
    related_by_code = matches[matches["relation"] != "unrelated"].groupby(
        ["kind", "code"]
    )

    assert not matches.duplicated(["kind", "code", "label"]).any()
    assert (
        related_by_code.ngroups
        == matches.groupby(["kind", "code"]).ngroups
        == (matches["relation"] == "preferred").sum()
    )
    assert (related_by_code["preferred_label"].nunique() == 1).all()
