"""Tests for model accuracy on holdout data and for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from starloom.predictions.demand import demand_forecast
from starloom.predictions.genres import missing_genre_fill
from starloom.predictions.recommendations import (
    PRIOR_PURCHASES,
    recommend_tracks,
    track_recommendations,
)
from starloom.predictions.risk import customer_churn_scores, late_shipment_scores
from starloom.predictions.segments import customer_segments
from starloom.reports.customers import customer_rfm
from tests.support import (
    query_reference_rows,
    assert_frames_equal,
    run_duckdb,
    get_executed_plan,
    read_extracts,
    collect_sorted_rows,
    get_reference_sql,
    write_extracts,
)

PURCHASES_SQL = """
    SELECT DISTINCT substr(customer_id, 5)::BIGINT, substr(product_id, 5)::BIGINT, year(date) < 2024
    FROM sales
    WHERE sourcesystemkey = 'CHN' AND customer_id NOTNULL AND product_id NOTNULL AND date NOTNULL
"""


def assert_score_quality(scored_rows, calibration):
    labels, scores = map(
        np.array, zip(*(row[-2:] for row in scored_rows if row[-2] is not None))
    )
    roc_auc = (scores[labels][:, None] > scores[~labels]).mean()
    assert roc_auc >= 0.85
    assert abs(scores.mean() - labels.mean()) <= calibration


def test_churn_scores(spark, data_dir, medium_dir):
    scored_rows = collect_sorted_rows(customer_churn_scores(spark, data_dir))
    assert [row[:3] for row in scored_rows] == query_reference_rows(
        data_dir,
        """SELECT customer_id, count(DISTINCT document_id) FILTER (year(date) < 2024) AS earlier,
                  count(*) FILTER (year(date) = 2024) = 0
           FROM all_headers h JOIN all_customers ON customer_id = buyer
           WHERE h.sourcesystemkey = 'CHN' GROUP BY ALL HAVING earlier > 0""",
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)
    if data_dir == medium_dir:
        assert_score_quality(scored_rows, calibration=0.1)


def test_late_shipment_scores(spark, data_dir, medium_dir):
    scored_rows = collect_sorted_rows(late_shipment_scores(spark, data_dir))
    assert [row[:2] for row in scored_rows] == query_reference_rows(
        data_dir,
        """SELECT DISTINCT orderid, sent.day > due.day
           FROM goods_orders JOIN parsed placed ON placed.raw = orderdate
           JOIN parsed due ON due.raw = requireddate LEFT JOIN parsed sent ON sent.raw = shippeddate
           WHERE year(placed.day) >= 2024""",
    )
    assert all(0 <= row[2] <= 1 for row in scored_rows)
    if data_dir == medium_dir:
        assert_score_quality(scored_rows, calibration=0.05)


def test_genre_imputation(spark, data_dir, medium_dir):
    labels_sql = "SELECT trackid, g.genreid FROM music_track LEFT JOIN music_genre g USING (genreid)"
    tracks = query_reference_rows(data_dir, labels_sql)
    training_rows = {
        (track, genre) for track, genre in tracks if genre is not None and track % 5
    }
    predictions = collect_sorted_rows(missing_genre_fill(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        row for row in tracks if row not in training_rows
    ]
    assert {row[2] for row in predictions} <= {genre for _, genre in training_rows}
    if data_dir == medium_dir:
        assert (
            np.mean(
                [actual == predicted for _, actual, predicted in predictions if actual]
            )
            >= 0.8
        )


def test_segments(spark, data_dir, medium_dir):
    result = customer_segments(spark, data_dir).toArrow()
    expected_rfm = run_duckdb(data_dir, get_reference_sql(customer_rfm)).select(
        range(4)
    )
    assert_frames_equal(result.drop_columns("segment"), expected_rfm)
    matrix = np.array([row[1:] for row in collect_sorted_rows(result)], dtype=float)
    features, segments = np.log1p(matrix[:, :3].clip(0)), matrix[:, 3].astype(int)
    assert set(segments) <= set(range(5))
    if data_dir == medium_dir:
        features = (features - features.mean(0)) / features.std(0)
        centroids = np.array(
            [features[segments == segment].mean(0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(2)
        assert (distances.argmin(1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()


def test_recommendations(spark, data_dir, medium_dir):
    purchases = query_reference_rows(data_dir, PURCHASES_SQL)
    history = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, track, is_training in purchases:
        if is_training:
            history[customer].add(track)
    for customer, *entry in collect_sorted_rows(track_recommendations(spark, data_dir)):
        recommendations[customer].append(entry)

    catalogue = {
        track
        for (track,) in query_reference_rows(
            data_dir, "SELECT trackid FROM music_track"
        )
    }
    assert recommendations.keys() == history.keys()
    for customer, entries in recommendations.items():
        ranks, tracks, scores = zip(*entries)
        candidates = catalogue - history[customer]
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates & set(tracks)) == len(tracks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )

    if data_dir == medium_dir:
        holdout = {
            (customer, track)
            for customer, track, is_training in purchases
            if not is_training
        }
        buyer_counts = Counter(track for tracks in history.values() for track in tracks)
        tracks_by_popularity = sorted(
            catalogue, key=lambda track: (-buyer_counts[track], track)
        )
        popularity_baseline = {
            (customer, track)
            for customer, tracks in history.items()
            for track in islice(
                (t for t in tracks_by_popularity if t not in tracks), 10
            )
        }
        recommended = {
            (customer, e[1])
            for customer, entries in recommendations.items()
            for e in entries
        }
        assert len(recommended & holdout) > 1.5 * len(popularity_baseline & holdout)


def test_recommends_all_unpurchased_tracks_when_fewer_than_k_remain(spark):
    tracks_df = spark.range(500).selectExpr(
        "id AS trackid", "nullif(id % 7, 0) AS genreid"
    )
    purchases_df = tracks_df.filter("trackid % 100 <> 99").selectExpr(
        "1L AS customerid", "trackid"
    )
    recommended_df = recommend_tracks(purchases_df, tracks_df, 10).select("trackid")
    assert collect_sorted_rows(recommended_df) == [
        (99,),
        (199,),
        (299,),
        (399,),
        (499,),
    ]


@pytest.mark.parametrize("page", [1, 4, 1000])
def test_recommendations_match_brute_force_top_k_for_any_page_size(
    spark, monkeypatch, page
):
    monkeypatch.setattr("starloom.predictions.recommendations.PAGE", page)
    rng = random.Random(9)
    track_genres = {track: rng.choice([None, *range(8)]) for track in range(200)}
    purchases = {(rng.randrange(40), int(200 * rng.random() ** 2)) for _ in range(900)}
    buyer_counts = Counter(t for _, t in purchases)
    genre_counts = Counter(track_genres[t] for _, t in purchases)

    def score(customer, track):
        genres = [track_genres[t] for buyer, t in purchases if buyer == customer]
        total = (len(genres) + PRIOR_PURCHASES) * (buyer_counts[track] / len(purchases))
        if track_genres[track] is not None and track_genres[track] in genres:
            total += (genres.count(track_genres[track]) - 0.5) * (
                buyer_counts[track] / genre_counts[track_genres[track]]
            )
        return total

    expected = []
    for customer in range(40):
        candidates = sorted(
            (-score(customer, t), t)
            for t in track_genres
            if (customer, t) not in purchases
        )
        expected += [
            (customer, i + 1, t, -neg_score)
            for i, (neg_score, t) in enumerate(candidates[:10])
        ]
    purchases_df = spark.createDataFrame(purchases, "customerid long, trackid long")
    tracks_df = spark.createDataFrame(
        track_genres.items(), "trackid long, genreid long"
    )
    assert (
        collect_sorted_rows(recommend_tracks(purchases_df, tracks_df, 10)) == expected
    )


def test_candidate_scoring_uses_two_sort_merge_joins_and_no_sort_aggregate(
    spark, many_tasks
):
    purchases_df = spark.range(200).selectExpr(
        "id % 40 AS customerid", "id % 50 AS trackid"
    )
    tracks_df = spark.range(50).selectExpr("id AS trackid", "id % 5 AS genreid")
    plan = get_executed_plan(recommend_tracks(purchases_df, tracks_df, 3))
    assert plan.count("SortMergeJoin") == 2 and "SortAggregate" not in plan


def test_forecast_learns_seasonality_from_full_history(spark, tmp_path):
    days = [
        date(year, 1, 1) + timedelta(day) for year in (2010, 2023) for day in range(365)
    ]
    units = [20 if (day.year, day.month) == (2010, 7) else 10 for day in days]
    extracts = {
        "goods_categories": [{"categoryid": 1}],
        "goods_products": [{"productid": 1, "categoryid": 1}],
        "goods_orders": [
            {"orderid": i, "orderdate": str(day)} for i, day in enumerate(days)
        ],
        "goods_order_details": [
            {"orderid": i, "productid": 1, "quantity": quantity}
            for i, quantity in enumerate(units)
        ],
    }
    forecast_df = demand_forecast(spark, write_extracts(tmp_path, extracts))
    forecast = dict(forecast_df.select("date", "forecast_units").collect())
    assert forecast[date(2024, 7, 15)] > 1.4 * forecast[date(2024, 4, 15)] > 0


def test_forecast_covers_every_group_and_day(spark, awkward_dir):
    forecast = collect_sorted_rows(demand_forecast(spark, awkward_dir))
    assert len(forecast) == 7 * 366 and all(0 <= row[4] < np.inf for row in forecast)
    assert [row[:4] for row in forecast if row[3]] == query_reference_rows(
        awkward_dir,
        """SELECT sourcesystemkey, group_id, date, sum(quantity)::BIGINT AS units FROM sales
           WHERE year(date) = 2024 AND group_id < 99 GROUP BY ALL HAVING units <> 0""",
    )


def test_forecast_beats_last_years_mean(spark, large_dir):
    means = query_reference_rows(
        large_dir,
        """SELECT sourcesystemkey, group_id, sum(quantity) / 365
           FROM sales WHERE year(date) = 2023 GROUP BY ALL""",
    )
    baseline = {row[:2]: row[2] for row in means}
    errors = defaultdict(list)
    for source, group, _, actual, forecast in collect_sorted_rows(
        demand_forecast(spark, large_dir)
    ):
        errors[source].append(
            (actual - forecast, actual - baseline.get((source, group), 0))
        )
    assert len(errors) == 2
    for pairs in errors.values():
        model_sse, baseline_sse = np.square(pairs).sum(0)
        assert model_sse <= 0.9 * baseline_sse


@pytest.fixture(scope="module")
def other_future_dir(small_dir, tmp_path_factory):
    """Copy the extracts, changing only holdout (2024 onward) invoices, ship dates and quantities."""
    tables = read_extracts(small_dir)
    holdout_sql = (
        "SELECT sourcesystemkey, document_id FROM all_headers WHERE year(date) >= 2024"
    )
    holdout_keys = set(query_reference_rows(small_dir, holdout_sql))
    invoices = tables["music_invoice"]
    tables["music_invoice"] = [
        row for row in invoices if ("CHN", row["invoiceid"]) not in holdout_keys
    ]
    changes = {
        "orders": {"shippeddate": "2030-01-01"},
        "order_details": {"quantity": 9},
    }
    for name, change in changes.items():
        for row in tables[f"goods_{name}"]:
            if ("NWD", row["orderid"]) in holdout_keys:
                row.update(change)
    return write_extracts(tmp_path_factory.mktemp("other_future"), tables)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (demand_forecast, ["actual_units"]),
        (customer_churn_scores, ["churned"]),
        (late_shipment_scores, ["late"]),
        (track_recommendations, []),
    ],
)
def test_holdout_period_does_not_leak_into_predictions(
    spark, small_dir, other_future_dir, job, outcome
):
    predictions = job(spark, small_dir).drop(*outcome).toArrow()
    assert_frames_equal(
        job(spark, other_future_dir).drop(*outcome), predictions, tolerance=1e-9
    )


def test_holdout_genres_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    tables = read_extracts(small_dir)
    for track in tables["music_track"]:
        if track["trackid"] % 5 == 0:
            track["genreid"] = 7
    predictions = missing_genre_fill(spark, small_dir).drop("actual_genreid").toArrow()
    relabelled_df = missing_genre_fill(spark, write_extracts(tmp_path, tables))
    assert_frames_equal(relabelled_df.drop("actual_genreid"), predictions)
