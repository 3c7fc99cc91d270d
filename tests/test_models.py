"""Tests that the models match or outperform simple baselines on held-out data."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import fmean, geometric_mean

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from feedmill.feeds import filter_complete_impressions
from feedmill.layouts import IMPRESSION_FIELDS
from feedmill.models import audiences, devices, forecast, lookalikes, prices, robots
from feedmill.plans import estimates
from feedmill.plans.common_sql import lines_with_fields
from feedmill.sources.warehouse import read_impressions
from tests.support import (
    time_at,
    make_csv_line,
    create_df,
    make_impression,
    create_impressions_df,
    create_lines_df,
    query,
    rows_of,
)

# DuckDB SQL expressions that extract the two labels from an impression line's field list.
CATEGORY_SQL = "nullif(f[39], '')"
PRICE_SQL = (
    r"nullif(TRY_CAST(regexp_extract(f[49], '^\d{1,9}(\.\d{1,4})?$') AS DOUBLE), 0)"
)


def load_train_test_split(data_dir, feature_sql, label_sql):
    """Return training ``(feature, label)`` pairs and held-out pairs keyed by line ID."""
    lines_sql = lines_with_fields("impression_lines", "len(f) = 53")
    rows = query(
        data_dir,
        f"SELECT line_id, landed_at, {feature_sql}, {label_sql} FROM {lines_sql}",
    )
    training = [row[2:] for row in rows if row[1] < estimates.HELD_OUT_FROM and row[3]]
    return training, {
        row[0]: row[2:] for row in rows if row[1] >= estimates.HELD_OUT_FROM
    }


def fit_baseline(training, agg_func):
    """Aggregate labels per feature value, using the overall aggregate for unseen values."""
    labels = defaultdict(list)
    for feature, label in training:
        labels[feature].append(label)
    overall = agg_func([label for _, label in training])
    return defaultdict(
        lambda: overall, {key: agg_func(values) for key, values in labels.items()}
    )


def commonest(labels):
    return Counter(sorted(labels)).most_common(1)[0][0]


def root_mean_square(values):
    return math.sqrt(fmean(value**2 for value in values))


def raw_impressions(spark, rows):
    lines = [make_csv_line(IMPRESSION_FIELDS, **fields) for fields in rows]
    return filter_complete_impressions(create_lines_df(spark, lines))


def test_device_model_beats_majority_class_per_os_baseline(spark, large_sample_dir):
    training, held_out = load_train_test_split(large_sample_dir, "f[25]", CATEGORY_SQL)
    rows = estimates.predict_device_category(spark, large_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (line_id, row[1]) for line_id, row in held_out.items()
    )
    assert {row.predicted for row in rows} <= {label for _, label in training}
    baseline = fit_baseline(training, commonest)
    baseline_accuracy = fmean(
        baseline[os_name] == label for os_name, label in held_out.values() if label
    )
    assert (
        fmean(row.predicted == row.actual for row in rows if row.actual)
        > baseline_accuracy + 0.03
    )


def test_device_model_supports_high_cardinality_labels(spark, tmp_path):
    rows = [{"os": f"os{i}", "devicecategory": f"kind{i}"} for i in range(150)]
    devices.train_device_model(raw_impressions(spark, rows), str(tmp_path))
    predictions_df = devices.predict_devices(
        raw_impressions(spark, rows * 4), str(tmp_path)
    )
    assert devices.accuracy(predictions_df) == 1


def test_price_model_beats_geometric_mean_per_size_baseline(spark, large_sample_dir):
    training, held_out = load_train_test_split(large_sample_dir, "f[8]", PRICE_SQL)
    rows = estimates.predict_reserve_price(spark, large_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (line_id, row[1]) for line_id, row in held_out.items()
    )
    baseline = fit_baseline(training, geometric_mean)
    baseline_errors = [
        math.log(baseline[size] / actual)
        for size, actual in held_out.values()
        if actual
    ]
    model_errors = [math.log(row.predicted / row.actual) for row in rows if row.actual]
    assert root_mean_square(model_errors) < 0.95 * root_mean_square(baseline_errors)


@pytest.mark.parametrize("warehouse", ["odd_dir", "empty_dir"])
def test_every_held_out_line_gets_prediction_within_training_range(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)

    def get_predictions_and_labels(plan, label_sql):
        training, held_out = load_train_test_split(data_dir, "NULL", label_sql)
        rows = plan(spark, data_dir).collect()
        assert sorted(row[:2] for row in rows) == sorted(
            (line_id, held_out[line_id][1]) for line_id in held_out
        )
        return {row.predicted for row in rows}, {value for _, value in training}

    categories, labels = get_predictions_and_labels(
        estimates.predict_device_category, CATEGORY_SQL
    )
    assert categories <= labels
    amounts, labels = get_predictions_and_labels(
        estimates.predict_reserve_price, PRICE_SQL
    )
    assert all(0.999 * min(labels) < amount < 1.001 * max(labels) for amount in amounts)


@pytest.mark.parametrize(
    ("training", "category", "price"),
    [
        ([{}], None, None),
        (
            [{"devicecategory": "Desk", "sellerreserveprice": 2}],
            "Desk",
            pytest.approx(2),
        ),
        (
            [
                *[{"devicecategory": "Slate", "sellerreserveprice": 2, "os": "a"}] * 40,
                *[{"devicecategory": "Desk", "sellerreserveprice": 8, "dealtype": "b"}]
                * 40,
            ],
            "Slate",
            pytest.approx(2, rel=0.2),
        ),
    ],
)
def test_saved_models_score_new_lines_without_label_leakage(
    spark, tmp_path, training, category, price
):
    devices.train_device_model(
        raw_impressions(spark, training), str(tmp_path / "devices")
    )
    prices.train_price_model(raw_impressions(spark, training), str(tmp_path / "prices"))
    new_device_df = raw_impressions(
        spark, [{"os": "a", "mobiledevice": "new", "devicecategory": "Watch"}]
    )
    high_price_df = raw_impressions(
        spark, [{"devicecategory": "Slate", "sellerreserveprice": 99}]
    )
    predictions_df = devices.predict_devices(new_device_df, str(tmp_path / "devices"))
    assert rows_of(predictions_df) == [(0, "Watch", category)]
    assert rows_of(prices.predict_prices(high_price_df, str(tmp_path / "prices"))) == [
        (0, 99, price)
    ]


@pytest.mark.parametrize("warehouse", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_hourly_mean_baseline(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    midnight = dt.datetime(2025, 2, 9)
    sql = "SELECT country_id, date_trunc('hour', event_time) FROM impressions"
    counts = Counter(row for row in query(data_dir, sql) if row[0] is not None)
    countries = {country for country, hour in counts if hour < midnight}
    buckets = sorted(
        (key, midnight.replace(hour=hour)) for key in countries for hour in range(24)
    )

    rows = rows_of(estimates.forecast_traffic(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*bucket, counts[bucket]) for bucket in buckets
    ]
    baseline_errors = [
        fmean(counts[key, hour - dt.timedelta(lag)] for lag in range(1, 7))
        - counts[key, hour]
        for key, hour in buckets
    ]
    assert root_mean_square(row[3] - row[2] for row in rows) < root_mean_square(
        baseline_errors
    )


@pytest.mark.parametrize("warehouse", ["odd_dir", "empty_dir"])
def test_forecast_ignores_data_from_target_day(spark, request, warehouse):
    df = read_impressions(spark, request.getfixturevalue(warehouse))
    day = estimates.FORECAST_DAY
    with_target_day, without_target_day = (
        [row[3] for row in rows_of(forecast.forecast_traffic(history_df, day))]
        for history_df in (df, df.filter(to_date("event_time") < day))
    )
    assert with_target_day == pytest.approx(without_target_day)
    assert all(0 <= value < math.inf for value in with_target_day)


def test_saturday_spike_is_not_treated_as_weekend_effect(spark):
    hours = [
        time_at(days=day, hours=hour)
        for day in (0, 1, 2, 3, 4, *[5] * 9)
        for hour in range(24)
    ]
    history_df = create_impressions_df(
        spark, [make_impression(hour, country_id="1") for hour in hours]
    )
    forecast_df = forecast.forecast_traffic(history_df, estimates.FORECAST_DAY)
    assert rows_of(forecast_df, "forecast") == [(pytest.approx(1, abs=0.3),)] * 24


def test_weekend_effect_requires_multiple_weekends():
    def forecast_sunday_volume(history_days):
        past_days = (
            estimates.FORECAST_DAY - dt.timedelta(lag)
            for lag in range(1, history_days + 1)
        )
        volumes = {day: 800 if day.weekday() > 4 else 1000 for day in past_days}
        return forecast.expected_volume(volumes, estimates.FORECAST_DAY)

    assert forecast_sunday_volume(6) == pytest.approx(5800 / 6)
    assert forecast_sunday_volume(21) == pytest.approx(800)


def test_forecast_includes_country_last_seen_weeks_ago(spark):
    rows = [make_impression(time_at(days=day), country_id="busy") for day in range(6)]
    history_df = create_impressions_df(
        spark, [*rows, make_impression(time_at(days=-20), country_id="rare")]
    )
    forecast_df = forecast.forecast_traffic(history_df, estimates.FORECAST_DAY)
    totals = dict(forecast_df.groupBy("country_id").sum("forecast").collect())
    assert 0 < totals["rare"] < 0.1 and sum(totals.values()) == pytest.approx(1)


def segments_by_user(data_dir):
    targeting_sql = "SELECT user_id, unnest(string_split(custom_targeting, ';')) AS piece FROM impressions"
    sql = f"""SELECT user_id, list(piece[5:]) FROM ({targeting_sql})
                    WHERE user_id IS NOT NULL AND piece LIKE 'aud=_%' GROUP BY ALL"""
    return {user: frozenset(segments) for user, segments in query(data_dir, sql)}


def clustering_cost(segments, clusters):
    sums = defaultdict(Counter)
    for user, user_segments in segments.items():
        sums[clusters[user]].update(
            dict.fromkeys(user_segments, len(user_segments) ** -0.5)
        )
    sizes = Counter(clusters.values())
    return sum(
        size - sum(x**2 for x in sums[key].values()) / size
        for key, size in sizes.items()
    )


def test_clustering_cost_does_not_exceed_top_segments_baseline(spark, data_dir):
    segments = segments_by_user(data_dir)
    rows = rows_of(estimates.cluster_audiences(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (user, len(user_segments)) for user, user_segments in segments.items()
    )
    clusters = {user: cluster for user, _, cluster in rows}
    assert set(clusters.values()) <= set(range(8))
    assert len(
        {(user_segments, clusters[user]) for user, user_segments in segments.items()}
    ) == len({*segments.values()})

    segment_counts = Counter(
        sorted(
            segment for user_segments in segments.values() for segment in user_segments
        )
    )
    top_segments = [segment for segment, _ in segment_counts.most_common(7)]
    baseline = {
        user: next(filter(user_segments.__contains__, top_segments), None)
        for user, user_segments in segments.items()
    }
    assert (
        clustering_cost(segments, clusters)
        <= clustering_cost(segments, baseline) + 1e-9
    )


def test_new_users_are_assigned_to_saved_audiences(spark, tmp_path):
    def create_memberships_df(targeting_by_user):
        rows = [
            make_impression(user_id=user, custom_targeting=text)
            for user, text in targeting_by_user.items()
        ]
        return audiences.user_segments(create_impressions_df(spark, rows))

    model_dir = str(tmp_path / "audiences")
    training = {"a": "aud=cats", "b": "aud=cats;aud=dogs", "c": "aud=cars;aud=vans"}
    audiences.train_audiences(create_memberships_df(training), model_dir, audiences=2)
    new_users_df = create_memberships_df(
        {"pets": "aud=cats;aud=unseen", "wheels": "aud=vans;aud=cars"}
    )
    assert rows_of(audiences.assign_audiences(new_users_df, model_dir)) == [
        ("pets", 2, 0),
        ("wheels", 2, 1),
    ]


def test_clustering_converges_to_nearest_centroid_assignments(spark, tmp_path):
    rng = random.Random(3)
    segments = {f"u{i}": rng.sample("abcdefghij", rng.randint(1, 5)) for i in range(90)}
    pairs = [
        (user, segment)
        for user, user_segments in segments.items()
        for segment in user_segments
    ]
    memberships_df = create_df(spark, pairs, "user_id string, segment string")
    model_dir = str(tmp_path / "a")
    audiences.train_audiences(memberships_df, model_dir, audiences=4, tolerance=1e-12)
    clusters = dict(
        rows_of(
            audiences.assign_audiences(memberships_df, model_dir),
            "user_id",
            "cluster_id",
        )
    )
    vectors = np.array(
        [[key in segments[user] for key in "abcdefghij"] for user in clusters], float
    )
    vectors, assignments = vectors / np.sqrt(vectors.sum(1, keepdims=True)), np.array(
        [*clusters.values()]
    )
    centroids = np.array(
        [vectors[assignments == cluster_id].mean(0) for cluster_id in range(4)]
    )
    assert (((vectors[:, None] - centroids) ** 2).sum(2).argmin(1) == assignments).all()


def test_lookalikes_recover_held_out_audience_members(spark):
    rng, rows = random.Random(8), []
    for i in range(200):
        interest = ("cats", "cars")[i % 2]
        is_reached = i >= 40
        rows.append(
            make_impression(
                user_id=f"{interest} {i}",
                advertiser_id=i % 2 if is_reached else None,
                custom_targeting=f"aud={interest};aud=noise{rng.randrange(9)}",
                site_domain=f"site{rng.randrange(9)}",
            )
        )
    ranked_df = lookalikes.lookalike_audiences(
        create_impressions_df(spark, rows)
    ).filter("rank_no <= 20")
    held_out = [(i % 2, rows[i]["user_id"]) for i in range(40)]
    assert rows_of(ranked_df, "advertiser_id", "user_id") == sorted(held_out)


def test_lookalikes_rank_all_unreached_users_by_score_per_large_advertiser(
    spark, data_dir
):
    reached = set(query(data_dir, "SELECT advertiser_id, user_id FROM impressions"))
    scores = defaultdict(list)
    for advertiser, rank, user, score in rows_of(
        estimates.lookalike_audiences(spark, data_dir)
    ):
        scores[advertiser].append(score)
        assert rank == len(scores[advertiser]) and (advertiser, user) not in reached
    assert all(ranked == sorted(ranked, reverse=True) for ranked in scores.values())
    assert bool(scores) == bool(reached)
    user_count = len({user for _, user in reached} - {None})
    reach = Counter(pair[0] for pair in reached if None not in pair)
    unreached_counts = {
        key: user_count - n
        for key, n in reach.items()
        if 0.05 * user_count <= n < user_count
    }
    assert {
        advertiser: len(ranked) for advertiser, ranked in scores.items()
    } == unreached_counts


def test_flags_synthetic_robots_but_not_heavy_users(spark):
    rng = random.Random(9)

    def make_traffic(user, minutes, site_count):
        return [
            make_impression(
                time_at(minutes=minute),
                user_id=user,
                site_domain=f"site{rng.randrange(site_count)}",
            )
            for minute in minutes
        ]

    def sample_daytime_minutes(count):
        return [1440 * rng.randrange(7) + rng.uniform(540, 1140) for _ in range(count)]

    human_rows = [
        row
        for i in range(50)
        for row in make_traffic(f"person{i}", sample_daytime_minutes(4), 2)
    ]
    human_rows += make_traffic("keen", sample_daytime_minutes(150), 30) + make_traffic(
        None, [0], 1
    )
    human_rows += make_traffic(robots.OPT_OUT_USER, rng.sample(range(10_000), 300), 90)
    robot_rows = make_traffic("sleepless", rng.sample(range(10_000), 300), 90)
    robot_rows += make_traffic("clockwork", range(600, 800), 1)
    impressions_df = create_impressions_df(spark, human_rows + robot_rows)
    scores_df = robots.flag_robot_users(impressions_df)
    assert rows_of(scores_df.filter("is_robot"), "user_id") == [
        ("clockwork",),
        ("sleepless",),
    ]
    assert robots.exclude_robots(impressions_df, scores_df).count() == len(human_rows)


def test_every_user_gets_one_robot_score(spark, data_dir):
    users = query(
        data_dir, "SELECT DISTINCT user_id FROM impressions WHERE user_id IS NOT NULL"
    )
    scores = rows_of(
        estimates.flag_robot_users(spark, data_dir), "user_id", "robot_score"
    )
    assert [row[:1] for row in scores] == sorted(users)
    assert all(0 <= score <= 1 for _, score in scores)
