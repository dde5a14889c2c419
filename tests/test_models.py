"""Test the models against simple baselines on holdout data and check for data leakage."""

from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, when

from tests.support import query_duckdb, assert_rows, make_raw_df, collect_rows
from tillscope.models import (
    anomalies,
    forecast,
    fraud,
    propensity,
    recommendations,
    segments,
)
from tillscope.sources.exports import CITIES, ORDER_LINES, PAYMENTS
from tillscope.sources.tables import (
    read_actions,
    read_cities,
    read_order_lines,
    read_payments,
)
from tillscope.sources.typed import typed_cities, typed_order_lines, typed_payments


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels, dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_fraud_model_outperforms_amount_baseline(spark, data_dirs, tmp_path):
    result = fraud.backtest_fraud_model(
        read_payments(spark, data_dirs["sf0.1"]), f"{tmp_path}/model"
    )
    sql = "SELECT line_no, coalesce(transaction_amount, -1e9) FROM typed_payments WHERE payment_day >= '2024-03-01'"
    amounts = dict(query_duckdb(data_dirs["sf0.1"], sql))
    scored_rows = collect_rows(result.rows)
    assert sorted(line_no for line_no, *_ in scored_rows) == sorted(amounts)
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    line_numbers, labels, scores = zip(
        *(row for row in scored_rows if row[1] is not None)
    )
    assert result.area_under_roc == pytest.approx(area_under_roc(scores, labels))
    assert (
        result.area_under_roc
        > area_under_roc([amounts[line_no] for line_no in line_numbers], labels) + 0.05
    )


def test_fraud_scores_do_not_depend_on_holdout_labels(spark, data_dirs, tmp_path):
    payments = read_payments(spark, data_dirs["awkward"])
    is_train = col("payment_day") < fraud.SCORING_START
    masked_df = payments.withColumns(
        {name: when(is_train, col(name)) for name in ("is_fraudulent", "is_fraud")}
    )
    with_labels = fraud.backtest_fraud_model(payments, f"{tmp_path}/first")
    without_labels = fraud.backtest_fraud_model(masked_df, f"{tmp_path}/second")
    assert without_labels.area_under_roc is None
    assert_rows(with_labels.rows.drop("label"), without_labels.rows.drop("label"))


def test_payments_are_scored_without_training_data(spark, tmp_path):
    payments = typed_payments(
        make_raw_df(
            spark, PAYMENTS, "transaction_date product_category", ("2024-03-02", "new")
        )
    )
    assert (
        0
        < fraud.backtest_fraud_model(payments, f"{tmp_path}/model")
        .rows.first()
        .fraud_score
        < 1
    )


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1", "awkward"])
def test_risk_factors_match_l2_regularized_logistic_regression(
    spark, data_dirs, tables
):
    rows = query_duckdb(
        data_dirs[tables],
        "SELECT is_fraudulent, account_age_days, transaction_hour, transaction_amount FROM typed_payments",
    )
    label, age, hour, amount = np.array(
        [row for row in rows if None not in row and row[0] in (0, 1)]
    ).T
    factors = {
        "account_0_100": age <= 100,
        "account_101_300": (age > 100) & (age <= 300),
        "hour_23_5": (hour >= 23) | (hour <= 5),
        "hour_6_10": (hour >= 6) & (hour <= 10),
        "hour_11_17": (hour >= 11) & (hour <= 17),
        "amount_101_500": (amount > 100) & (amount <= 500),
        "amount_501_1000": (amount > 500) & (amount <= 1000),
        "amount_1000up": amount > 1000,
        "intercept": label >= 0,
    }
    x = np.array(list(factors.values()), dtype=float)
    penalty = np.diag([0.001] * 8 + [0])
    weights = np.zeros(9)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-weights @ x))
        hessian = (x * probability * (1 - probability)) @ x.T / len(label) + penalty
        weights -= np.linalg.solve(
            hessian, x @ (probability - label) / len(label) + penalty @ weights
        )

    result = collect_rows(
        fraud.fraud_risk_factors(read_payments(spark, data_dirs[tables]))
    )
    assert {name: count for name, count, _ in result} == {
        name: mask.sum() for name, mask in factors.items()
    }
    assert {name: odds for name, _, odds in result} == pytest.approx(
        dict(zip(factors, np.exp(weights))), rel=0.001
    )


def test_risk_factors_require_both_classes(spark, data_dirs):
    assert fraud.fraud_risk_factors(
        read_payments(spark, data_dirs["awkward"]).where("is_fraud")
    ).isEmpty()


def test_propensity_outperforms_purchase_count_baseline(spark, data_dirs):
    result = propensity.purchase_propensity(read_actions(spark, data_dirs["sf0.1"]))
    _, purchase_counts, labels, scores = zip(*collect_rows(result.rows))
    assert all(0 <= score <= 1 for score in scores)
    assert result.area_under_roc == pytest.approx(area_under_roc(scores, labels))
    assert result.area_under_roc > area_under_roc(purchase_counts, labels) + 0.03


def test_propensity_does_not_leak_future_data(spark, data_dirs):
    actions = read_actions(spark, data_dirs["awkward"])
    scored_df = propensity.purchase_propensity(actions).rows
    expected_sql = """
        SELECT user_id,
               count(*) FILTER (is_purchase AND event_day < '2019-11-24'),
               count(*) FILTER (is_purchase AND event_day BETWEEN '2019-11-24' AND '2019-11-30') > 0
        FROM typed_actions WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(event_day) < '2019-11-24'
    """
    assert_rows(
        scored_df.drop("propensity"), query_duckdb(data_dirs["awkward"], expected_sql)
    )
    history_df = actions.where(col("event_day") < propensity.PREDICTION_START)
    assert_rows(
        scored_df.drop("bought"),
        propensity.purchase_propensity(history_df).rows.drop("bought"),
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "awkward"])
def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dirs, tmp_path, tables
):
    buyers = segments.cluster_buyers(
        read_actions(spark, data_dirs[tables]), str(tmp_path)
    )
    assert_rows(
        buyers.drop("segment"),
        query_duckdb(
            data_dirs[tables],
            "SELECT user_id, R, F, M::DOUBLE FROM buyer_scores WHERE t IS NOT NULL",
        ),
    )
    assert_assigned_to_nearest_centroid(buyers)
    assert_rows(
        segments.SegmentModel.load(spark, str(tmp_path)).assign(buyers.drop("segment")),
        buyers,
    )


def test_spend_outlier_does_not_collapse_other_segments(spark):
    spends = [10 + cents / 100 for cents in range(110)] + [100_000_000.0]
    buyers = spark.createDataFrame(
        [(3, 1, spend) for spend in spends], "R int, F bigint, M double"
    ).coalesce(1)
    assert_assigned_to_nearest_centroid(
        segments.SegmentModel.fit(buyers).assign(buyers)
    )


def assert_assigned_to_nearest_centroid(buyers):
    recency, frequency, spend, segment = np.array(
        collect_rows(buyers.drop("user_id"))
    ).T
    points = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(np.maximum(spend, 0))]
    )
    points = points[:, np.ptp(points, axis=0) > 0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(7))
    distances = np.array(
        [
            ((points - points[segment == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(7)
        ]
    )
    assert (
        distances[segment.astype(int), np.arange(len(points))].sum()
        <= 0.3 * (points**2).sum()
    )
    assert (distances.argmin(axis=0) == segment).mean() >= 0.95


def test_identical_buyers_share_one_segment(spark):
    buyers = spark.createDataFrame([(3, 1, 9.99)] * 5, "R int, F bigint, M double")
    assert (
        collect_rows(
            segments.SegmentModel.fit(buyers, starts=1).assign(buyers), "segment"
        )
        == [(0,)] * 5
    )


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_recommends_unseen_brands_and_outperforms_popularity_baseline(
    spark, data_dirs, tables, request
):
    if tables == "awkward":
        request.getfixturevalue("as_if_large")
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, brand, day in query_duckdb(
        data_dirs[tables], "SELECT user_id, brand, event_day FROM typed_actions"
    ):
        if user and brand and day:
            (history if day < recommendations.RECOMMENDATION_START else holdout)[
                user
            ].add(brand)
    user_counts = Counter(brand for brands in history.values() for brand in brands)
    popular_brands = sorted(user_counts, key=lambda brand: (-user_counts[brand], brand))

    result = recommendations.recommend_brands(read_actions(spark, data_dirs[tables]))
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(collect_rows(result.rows)):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) <= set(history)
    hits = baseline_hits = 0
    for user, seen in history.items():
        unseen = [brand for brand in popular_brands if brand not in seen]
        brands, scores = {brand for _, brand, _ in recs_by_user[user]}, [
            score for *_, score in recs_by_user[user]
        ]
        assert [rank for rank, *_ in recs_by_user[user]] == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len(brands.intersection(unseen)) == len(scores) and scores == sorted(
            scores, reverse=True
        )
        hits += bool(holdout[user] & brands)
        baseline_hits += bool(holdout[user].intersection(unseen[:5]))
    assert result[1:] == (
        sum(bool(holdout[user] - seen) for user, seen in history.items()),
        hits,
        baseline_hits,
    )
    if tables == "sf0.1":
        assert hits > 1.25 * baseline_hits


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_forecast_outperforms_mean_baseline_without_leakage(spark, data_dirs, tables):
    lines = read_order_lines(spark, data_dirs[tables])
    cities = read_cities(spark, data_dirs[tables])
    daily_units_sql = """
        SELECT user_site_province_id, order_day, sum(units) FROM typed_order_lines
        WHERE user_site_province_id IN (SELECT dim_province_id FROM cities)
          AND units IS NOT NULL AND order_day >= '2024-01-01'
        GROUP BY ALL
    """
    units, train_totals = Counter(), Counter()
    for province, day, total in query_duckdb(data_dirs[tables], daily_units_sql):
        units[province, day] = total
        if day < forecast.FORECAST_START:
            train_totals[province] += total
    days = [forecast.FORECAST_START + timedelta(n) for n in range(14)]

    result = forecast.forecast_province_demand(lines, cities)
    rows = collect_rows(result.rows)
    assert_rows(
        [row[:3] for row in rows],
        [
            (province, day, units[province, day])
            for province in train_totals
            for day in days
        ],
    )
    assert result.error == pytest.approx(
        sum(abs(predicted - actual) for *_, actual, predicted in rows)
    )
    assert result.baseline_error == pytest.approx(
        sum(
            abs(train_totals[province] / 77 - actual) for province, _, actual, _ in rows
        )
    )
    assert all(predicted >= 0 for *_, predicted in rows)
    if tables == "sf0.1":
        assert result.error < 0.9 * result.baseline_error

    train_only = forecast.forecast_province_demand(
        lines.where(col("order_day") < forecast.FORECAST_START), cities
    )
    assert_rows(train_only.rows.drop("actual_units"), result.rows.drop("actual_units"))


def test_product_returns_do_not_cause_negative_forecast(spark):
    columns = "sale_ord_tm sale_qtty user_site_province_id"
    lines = make_raw_df(
        spark, ORDER_LINES, columns, ("2024-01-02", "-5", "1"), ("2024-03-20", "4", "2")
    )
    cities = typed_cities(
        make_raw_df(spark, CITIES, "dim_province_id", ("1",), ("1",), ("2",))
    )
    result = forecast.forecast_province_demand(typed_order_lines(lines), cities)
    assert_rows(
        result.rows, [("1", date(2024, 3, day), 0, 0.0) for day in range(18, 32)]
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark, as_if_large):
    # Synthetic payments: 40 customers with consistent patterns, two anomalies and one all-null row.
    normal = [
        (f"c{c}", "toys", str(20 + c + n), "14", f"ip{c}")
        for c in range(40)
        for n in range(40)
    ]
    injected = [
        ("new", "toys", "90000", "14", "ip"),
        ("c20", "toys", "58", "3", "ip20"),
        (None, None, None, None, None),
    ]
    columns = (
        "customer_id product_category transaction_amount transaction_hour ip_address"
    )
    df = anomalies.payment_anomaly_scores(
        typed_payments(make_raw_df(spark, PAYMENTS, columns, *injected, *normal))
    )
    ranked = sorted(
        collect_rows(df, "anomaly_rank", "line_no", "main_reason", "anomaly_score")
    )
    assert [rank for rank, *_ in ranked] == list(
        range(1, len(normal) + len(injected) + 1)
    )
    assert [row[1:3] for row in ranked[:2]] == [
        (1, "amount_for_category"),
        (2, "time_of_day"),
    ]
    assert ranked[-1][1:] == (3, None, 0.0)


def test_anomaly_scores_match_row_by_row_reference(spark, data_dirs, as_if_large):
    features_sql = """
        WITH sized AS (
            SELECT *, CASE WHEN transaction_amount > 0 THEN ln(1 + transaction_amount) END AS size,
                   CASE WHEN transaction_hour IS NOT NULL THEN (time_slot = '23-5')::INTEGER END AS night
            FROM typed_payments
        )
        SELECT line_no, customer_id, ip_address, (size - avg(size) OVER peers) / stddev_pop(size) OVER peers,
               night, avg(night) OVER peers,
               CASE WHEN transaction_amount <= 0 THEN avg((transaction_amount <= 0)::INTEGER) OVER peers ELSE 1 END
        FROM sized WINDOW peers AS (PARTITION BY product_category)
    """
    Payment = namedtuple(
        "Payment", "line customer ip z night night_share refund_chance"
    )
    payments = [
        Payment(*row) for row in query_duckdb(data_dirs["awkward"], features_sql)
    ]

    def smoothed_mean(values, prior):
        return np.mean([prior] * 3 + [value for value in values if value is not None])

    def score_payment(payment):
        others = [
            p
            for p in payments
            if payment.customer and p.customer == payment.customer and p is not payment
        ]
        z_scores = [p.z for p in others if p.z is not None]
        ips = [p.ip for p in others if p.ip]
        score = -np.log(payment.refund_chance) + (payment.z or 0) ** 2 / 2
        if payment.z is not None and z_scores:
            mean_z = smoothed_mean(z_scores, 0)
            score += (payment.z - mean_z) ** 2 / (
                2 * (smoothed_mean(np.square(z_scores), 1) - mean_z**2)
            )
        if payment.night is not None and payment.customer:
            night_probability = smoothed_mean(
                [p.night for p in others], payment.night_share
            )
            score -= np.log(
                night_probability if payment.night else 1 - night_probability
            )
        if payment.ip and ips and payment.ip not in ips:
            score -= np.log(smoothed_mean([ips.count(ip) == 1 for ip in ips], 0.5))
        return score

    scored_df = anomalies.payment_anomaly_scores(
        read_payments(spark, data_dirs["awkward"])
    )
    expected = {payment.line: score_payment(payment) for payment in payments}
    assert dict(collect_rows(scored_df, "line_no", "anomaly_score")) == pytest.approx(
        expected, abs=1e-5
    )


def test_top_anomalies_have_higher_fraud_rate(spark, data_dirs):
    payments = read_payments(spark, data_dirs["sf0.1"])
    scored_df = anomalies.payment_anomaly_scores(
        payments.drop("is_fraud", "is_fraudulent")
    )
    joined_df = scored_df.join(payments.select("line_no", "is_fraud"), "line_no")
    rates = dict(
        collect_rows(
            joined_df.groupBy(col("anomaly_rank") <= 1000).agg(
                avg(col("is_fraud").cast("int"))
            )
        )
    )
    assert rates[True] > 1.5 * rates[False]
