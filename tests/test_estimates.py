"""Validate approximate aggregations and models against exact results or held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from deedmill.crosscheck import prepend_view_ctes
from deedmill.models.lots import SEGMENT_MEASURES, lot_segments, property_type_model
from deedmill.models.payoff import mortgage_payoff_model, predict_payoff
from deedmill.models.prices import predict_prices, repeat_sales_index, sale_price_model
from deedmill.operators.frames import build_report
from deedmill.plans.lending.mortgages import lender_influence
from deedmill.plans.market.volumes import QUANTILES, approx_amount_quantiles
from deedmill.plans.parties.names import approx_distinct_parties
from deedmill.sources.schemas import TAX_LOT_KEYS
from deedmill.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    SECOND,
    legal,
    master,
    party,
    record,
    make_tax_lot,
    write_tables,
)


@pytest.fixture(scope="module")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ruled_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset whose prices, property types and payoffs follow known rules.

    The data also includes duplicates and missing values.
    """
    rng, tables = random.Random(2), defaultdict(list)
    for block in range(400):
        value = rng.uniform(2e4, 9e5)
        is_office = rng.random() < 0.4
        features = (
            {"assesstot": value, "officearea": 900 * is_office} if block % 41 else {}
        )
        tables["tax_lots"] += [make_tax_lot(1, block=block, **features)] * rng.randint(
            1, 2
        )

        deed_id, day = f"D{block}", f"{rng.randint(2009, 2013)}-06-01"
        tables["real_master"].append(master(deed_id, day=day, doc_amount=1e9))
        tables["real_master"] += [
            master(deed_id, day=day, doc_amount=8 * value, version=SECOND)
        ] * 2
        label = "OB" if is_office else "H1"
        tables["real_legals"] += [
            legal(deed_id, block=block, property_type=t) for t in (label, "")
        ]

        loan_id, year, lender = (
            f"M{block}",
            rng.randint(2003, 2008),
            rng.choice(["QUICK", "SLOW"]),
        )
        tables["real_master"].append(
            master(loan_id, "MTGE", f"{year}-06-01", doc_amount=value)
        )
        tables["real_parties"] += [
            party(loan_id, 2, name) for name in (lender, "", None)
        ]
        payoff_year = year + (2 if lender == "QUICK" else 6)
        tables["real_master"].append(
            master(f"S{block}", "SATF", f"{payoff_year}-06-01")
        )
        tables["real_references"].append(
            record(f"S{block}", reference_by_doc_id=loan_id)
        )
    tables["code_lists"] = [
        {"list_name": "property_types", "code": code} for code in ("H1", "OB")
    ]
    return write_tables(tmp_path_factory.mktemp("ruled"), **tables)


def run_exact_query(sql: str, data_dir: str):
    return run_sql(prepend_view_ctes(sql), data_dir)


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    query = """SELECT borough, year(recorded_filed) AS year, count(DISTINCT name) AS names
                FROM real_documents JOIN document_names USING (document_id)
                GROUP BY ROLLUP (1, 2)"""
    expected = {
        (row["borough"], row["year"]): row["names"]
        for row in run_exact_query(query, any_dir).to_pylist()
    }
    actual = {
        (row.borough, row.year): row.names
        for row in approx_distinct_parties(spark, any_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    query = """SELECT doc_type, borough, list_sort(list(doc_amount)) AS amounts
                 FROM real_documents WHERE doc_amount > 0 GROUP BY ALL"""
    amounts_by_group = {
        (row["doc_type"], row["borough"]): row["amounts"]
        for row in run_exact_query(query, any_dir).to_pylist()
    }
    for row in approx_amount_quantiles(spark, any_dir).collect():
        amounts = amounts_by_group.pop((row.doc_type, row.borough))
        assert row.documents == len(amounts)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.array(amounts) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.005 * len(amounts) + 1
            )
    assert not amounts_by_group


def test_price_model_outperforms_median_baseline(spark, sample_dir):
    query = (
        "FROM single_lot_sales SEMI JOIN distinct_tax_lots USING (borough, block, lot)"
    )
    sales = run_exact_query(query, sample_dir).to_pandas()
    is_train = sales.recorded_filed.dt.year < 2012
    predictions = sale_price_model(spark, sample_dir).toPandas()
    assert sorted(predictions.document_id) == sorted(sales.document_id[~is_train])
    log_mae = np.abs(np.log(predictions.price / predictions.predicted_price)).mean()
    assert (
        log_mae
        <= 0.4
        * np.abs(np.log(predictions.price / sales.price[is_train].median())).mean()
    )


def test_price_model_learns_synthetic_rule(spark, ruled_dir):
    holdout = sale_price_model(spark, ruled_dir).toPandas()
    assert np.abs(np.log(holdout.predicted_price / holdout.price)).median() < 0.05


def test_property_type_model_learns_synthetic_rule(spark, ruled_dir):
    holdout = property_type_model(spark, ruled_dir).where("held_out").toPandas()
    assert (
        len(holdout) == 80 and (holdout.label == holdout.predicted_type).mean() > 0.95
    )


def test_payoff_model_learns_synthetic_rule(spark, ruled_dir):
    holdout = mortgage_payoff_model(spark, ruled_dir).toPandas()
    assert (
        len(holdout) > 100 and ((holdout.probability > 0.5) == holdout.paid_early).all()
    )


def test_holdout_prices_do_not_leak_into_predictions(spark, tmp_path):
    lots = [
        make_tax_lot(n, assesstot=1000.0 * n if n % 4 else None) for n in range(1, 30)
    ]
    tax_lots_df = read_table(spark, write_tables(tmp_path, tax_lots=lots), "tax_lots")

    def get_predictions(holdout_price: float) -> dict:
        sales_df = spark.range(1, 30).selectExpr(
            *("string(id) AS document_id", "1L AS borough", "1L AS block", "id AS lot"),
            "make_timestamp_ntz(if(id < 20, 2010, 2013), 1, 1, 0, 0, 0) AS recorded_filed",
            f"if(id < 20, 2e4 * id, {holdout_price}) AS price",
        )
        return dict(predict_prices(sales_df, tax_lots_df, 2012).drop("price").collect())

    baseline = get_predictions(1e4)
    assert len(baseline) == 10 and all(
        0 < price < math.inf for price in baseline.values()
    )
    assert baseline == pytest.approx(get_predictions(9e8))


def test_property_type_model_outperforms_majority_class_on_holdout(spark, sample_dir):
    labels_query = """
        WITH votes AS (
            SELECT borough, block, lot, code, count(DISTINCT document_id) AS n
            FROM latest_real_legals
            JOIN code_lists ON list_name = 'property_types' AND code = property_type GROUP BY ALL)
        SELECT borocode, block, lot, first(code ORDER BY n DESC, code) AS label,
               block % 5 = 0 AS held_out
        FROM distinct_tax_lots LEFT JOIN votes USING (borough, block, lot) GROUP BY ALL"""
    result_df = property_type_model(spark, sample_dir)
    assert_same_rows(
        result_df.drop("predicted_type"), run_exact_query(labels_query, sample_dir)
    )
    lots = result_df.toPandas()
    training, holdout = (
        group for _, group in lots.dropna(subset="label").groupby("held_out")
    )
    assert set(lots.predicted_type) <= set(training.label)
    baseline_accuracy = (holdout.label == training.label.mode()[0]).mean()
    assert (holdout.label == holdout.predicted_type).mean() >= baseline_accuracy + 0.3


def test_payoff_model_meets_auc_threshold_on_holdout(spark, sample_dir):
    outcomes_query = """
        SELECT document_id, EXISTS (
            FROM real_citations JOIN real_documents s ON s.document_id = citing
            WHERE cited = m.document_id AND s.doc_type = 'SATF'
              AND date_diff('day', m.recorded_filed, s.recorded_filed) <= 1825) AS paid_early
        FROM real_documents m
        WHERE doc_type = 'MTGE' AND doc_amount > 0 AND year(recorded_filed) IN (2007, 2008)"""
    result_df = mortgage_payoff_model(spark, sample_dir)
    assert_same_rows(
        result_df.drop("probability"), run_exact_query(outcomes_query, sample_dir)
    )
    scored = result_df.toPandas()
    negatives, positives = (
        group.probability.to_numpy() for _, group in scored.groupby("paid_early")
    )
    assert scored.probability.between(0, 1).all()
    assert np.greater.outer(positives, negatives).mean() >= 0.68


def test_payoff_model_trained_on_single_class_predicts_that_class(spark):
    outcomes_df = build_report(
        spark,
        [("A", "2001-01-01", False), ("B", "2007-01-01", True)],
        "id string, day string, paid boolean",
    )
    outcomes_df = outcomes_df.selectExpr(
        "id AS document_id",
        "to_timestamp_ntz(day) AS recorded_filed",
        "paid AS paid_early",
    )
    assert predict_payoff(outcomes_df, 2007, 2008).collect() == [("B", True, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, sample_root, scale):
    data_dir = str(sample_root / scale)
    feature_cols = list(SEGMENT_MEASURES)
    lots = run_exact_query("FROM distinct_tax_lots", data_dir).to_pandas()
    lots = lots[(lots[feature_cols] >= 0).all(axis=1)]
    lots = lots.merge(
        lot_segments(spark, data_dir).toPandas(), "outer", TAX_LOT_KEYS, validate="1:1"
    )
    log_features = np.log1p(lots[feature_cols].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[lots.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert lots.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(lots)), lots.segment]
    )
    assert (distances.argmin(axis=1) == lots.segment).mean() >= 0.98
    assert (lots.distance**2).sum() <= 0.15 * (points**2).sum()


@pytest.mark.parametrize("areas", [[], [5, 5], [5, 5, 90]])
def test_handles_fewer_lots_than_segments(spark, tmp_path, areas):
    lots = [
        make_tax_lot(n, lotarea=area, bldgarea=7, unitsres=1, assesstot=0.1)
        for n, area in enumerate(areas)
    ]
    rows = lot_segments(spark, write_tables(tmp_path, tax_lots=lots)).collect()
    assert len({row.segment for row in rows}) == len(set(areas))
    assert [row.distance for row in rows] == pytest.approx([0] * len(areas))


def test_price_index_matches_least_squares_fit_over_sale_pairs(spark, tmp_path):
    rng = random.Random(1)
    years = range(2003, 2009)
    histories = [sorted(rng.choices(years, k=3)) for _ in range(30)] + [[2011, 2012]]
    masters = []
    legals = []
    design_matrix = []
    log_returns = []
    for lot, history in enumerate(histories):
        prices = [rng.uniform(1e5, 9e5) for _ in history]
        for n, (year, price) in enumerate(zip(history, prices)):
            masters.append(master(f"{lot}-{n}", day=f"{year}-05-01", doc_amount=price))
            legals.append(legal(f"{lot}-{n}", lot))
            if n and year in years and year != history[n - 1]:
                design_matrix.append(
                    [(y == year) - (y == history[n - 1]) for y in years]
                )
                log_returns.append(math.log(price / prices[n - 1]))
    log_index = np.linalg.lstsq(np.array(design_matrix)[:, 1:], log_returns)[0]

    data_dir = write_tables(tmp_path, real_master=masters, real_legals=legals)
    *connected, row_2011, row_2012 = sorted(
        repeat_sales_index(spark, data_dir).collect()
    )
    assert [row.price_index for row in connected] == pytest.approx(
        [100, *(100 * np.exp(log_index))]
    )
    assert [row.pairs for row in connected] == np.abs(design_matrix).sum(
        axis=0
    ).tolist()
    assert (row_2011, row_2012) == ((2011, 1, None), (2012, 1, None))


def test_influence_flows_from_assignor_to_assignee(spark, tmp_path):
    parties = [
        party("A", 1, "GIVER"),
        party("A", 2, "TAKER"),
        party("A", 2, "GIVER"),
        party("A", 2, ""),
    ]
    data_dir = write_tables(
        tmp_path, real_master=[master("A", "ASST")], real_parties=parties * 2
    )
    assignor, assignee = sorted(lender_influence(spark, data_dir).collect())
    assert assignor == ("GIVER", 0, 1, pytest.approx(1 / 2.85))
    assert assignee == ("TAKER", 1, 0, pytest.approx(1.85 / 2.85))


@pytest.mark.parametrize(
    "job",
    [
        sale_price_model,
        property_type_model,
        mortgage_payoff_model,
        repeat_sales_index,
        lender_influence,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert not job(spark, write_tables(tmp_path)).collect()


@pytest.mark.parametrize(
    "job", [sale_price_model, property_type_model, mortgage_payoff_model]
)
def test_rows_with_missing_features_get_predictions(spark, awkward_dir, job):
    predictions = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predictions and None not in predictions
