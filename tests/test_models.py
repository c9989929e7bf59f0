"""Tests for the ML models, evaluated on held-out events and synthetic data with known structure."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart import plain_sql
from playmart.functions.times import DAY_MS, MINUTE_MS
from playmart.models import communities, forecast, lapse, queries, recommendations
from playmart.star.model import Star
from playmart.storage.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import listen, make_logs_df, to_epoch_millis, song, make_songs_df

MARCH = date(2025, 3, 1)
GENRES = "xyz"


@pytest.fixture(scope="module")
def planted(spark):
    """Build a star with three genres of nine one-song artists. Users mostly play one genre."""
    rng = Random(0)
    artists = {genre: [f"{genre}{i}" for i in range(9)] for genre in GENRES}
    events = []
    for user in range(90):
        for item in range(14):
            genre = GENRES[user % 3] if rng.random() < 0.95 else rng.choice(GENRES)
            ts = user * DAY_MS + item * 20 * MINUTE_MS
            events.append(
                listen(str(user), rng.choice(artists[genre]), ts, session_id=user)
            )
    events += [
        listen(None, "x0", None),
        listen("", None, 0),
        listen("1", "?", 0, session_id=1),
    ]
    songs = [song(name, name, name) for names in artists.values() for name in names]
    return Star.from_staging(
        materialize(make_logs_df(spark, events)), make_songs_df(spark, songs)
    )


def build_star_before(spark, folder, cutoff_date):
    star = Star.open(spark, folder)
    history_df = star.stage_logs.filter(
        F.col("ts") < to_epoch_millis(cutoff_date.isoformat())
    )
    return Star.from_staging(history_df, star.stage_songs)


def test_communities_recover_synthetic_genres(planted):
    actual = communities.describe_communities(
        planted.plays, planted.dim_artist, 3, 4
    ).collect()
    assert len(actual) == 27 and len({row.community for row in actual}) == 3
    assert all(row.lead_artist_id[0] == row.artist_id[0] for row in actual)
    assert {row.community_size for row in actual} == {9}


def test_assign_communities_respects_requested_count(spark):
    pairs_df = spark.range(8_000).selectExpr(
        "int(pmod(hash(id), 300))", "string(id % 800)", "1"
    )
    counts_df = pairs_df.toDF("user_id", "artist_id", "count").distinct()
    for requested, min_expected in [(600, 590), (2_000, 800)]:
        df = (
            communities.assign_communities(counts_df, requested)
            .select("community")
            .distinct()
        )
        assert min_expected <= df.count() <= requested
    with pytest.raises(ValueError, match="two communities"):
        communities.assign_communities(counts_df, 1)


def test_recommendations_beat_popularity_baseline_without_leakage(spark, sample_folder):
    _, rows = run_sql(
        sample_folder,
        f"""SELECT DISTINCT start_ts < '{MARCH}', user_id, artist_id
        FROM ({plain_sql.statement("songplays")})""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_train, user, artist in (row for row in rows if None not in row):
        (train if is_train else holdout)[user].add(artist)
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    actual = collect_sorted_rows(queries.recommend_artists(spark, sample_folder))
    hits = baseline_hits = 0
    for user, played in train.items():
        ranks, artists, scores = zip(*(row[1:] for row in actual if row[0] == user))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(artists) & set(by_popularity) - played) == 10
        hits += len(holdout[user] & set(artists))
        baseline_hits += len(
            holdout[user] & set([a for a in by_popularity if a not in played][:10])
        )
    assert len(actual) == 10 * len(train) and hits >= 1.1 * baseline_hits

    train_only_df = recommendations.recommend(
        build_star_before(spark, sample_folder, MARCH).plays, MARCH
    )
    assert_same_rows(train_only_df.collect(), actual)


def test_recommends_all_unplayed_artists_when_few_remain(spark):
    events = [listen("1", title, 0) for title in "abc"]
    events += [listen("2", "a", 0), listen("3", "a", None)]
    songs_df = make_songs_df(spark, [song(name, name, name) for name in "abcd"])
    plays_df = Star.from_staging(make_logs_df(spark, events), songs_df).plays
    result_df = recommendations.recommend(plays_df, MARCH)
    assert collect_sorted_rows(result_df, "user_id", "place", "artist_id") == [
        (2, 1, "b"),
        (2, 2, "c"),
    ]


def test_churn_risk_separates_churned_users_without_leakage(spark, sample_folder):
    actual = queries.predict_user_lapse(spark, sample_folder).collect()
    _, labels = run_sql(
        sample_folder,
        f"""SELECT user_no, NOT bool_or(start_ts::DATE BETWEEN '2025-03-01' AND '2025-03-21')
        FROM ({plain_sql.statement("log_events")})
        WHERE user_no IS NOT NULL GROUP BY user_no HAVING min(start_ts) < '{MARCH}'""",
    )
    assert_same_rows([(row.user_id, row.lapsed) for row in actual], labels)
    churned, retained = (
        [row.risk for row in actual if row.lapsed == label] for label in (True, False)
    )
    assert all(0 <= risk <= 1 for risk in churned + retained)
    assert brute_force.roc_auc(churned, retained) > 0.75

    train_only_df = lapse.predict_churn_risk(
        build_star_before(spark, sample_folder, MARCH).stage_logs, MARCH
    )
    risks = {row.user_id: row.risk for row in actual}
    assert dict(train_only_df.select("user_id", "risk").collect()) == pytest.approx(
        risks, rel=1e-6
    )


@pytest.mark.parametrize("training_dates", [1, 4])
def test_churn_model_trains_on_history_shorter_than_horizon(spark, training_dates):
    last_active_days = {user: 5 if user % 2 else -3 - user % 11 for user in range(60)}
    events = [listen("1", "a", 0)] + [
        listen(str(user), "a", to_epoch_millis(str(MARCH)) + day * DAY_MS)
        for user, last_day in last_active_days.items()
        for day in range(-14, last_day + 1)
    ]
    actual = lapse.predict_churn_risk(
        make_logs_df(spark, events), MARCH, 21, training_dates
    ).collect()
    churned, retained = (
        [row.risk for row in actual if row.lapsed == label] for label in (True, False)
    )
    assert brute_force.roc_auc(churned, retained) == 1


def test_churn_risk_defaults_to_half_without_training_data(spark):
    events = [
        listen("1", "a", to_epoch_millis("2025-02-28")),
        listen("2", "a", to_epoch_millis("2025-03-02")),
    ]
    assert collect_sorted_rows(
        lapse.predict_churn_risk(make_logs_df(spark, events), MARCH)
    ) == [(1, 0.5, True)]


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_segments_have_near_optimal_kmeans_cost(spark, request, data):
    folder = request.getfixturevalue(data)
    actual = queries.listener_segments(spark, folder).collect()
    _, expected_features = run_sql(folder, plain_sql.statement("listening_habits"))
    assert_same_rows([row[:5] for row in actual], expected_features)

    points, segments = np.array([row[1:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    cost = ((points - centroids[segments]) ** 2).sum()
    assert cost <= 1.3 * brute_force.min_kmeans_cost(points, 5)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_folder):
    start = date(2025, 3, 10)
    _, rows = run_sql(
        sample_folder,
        f"""SELECT location, event_date FROM ({plain_sql.statement("log_events")})
        WHERE page = 'NextSong' AND location IS NOT NULL AND event_date IS NOT NULL""",
    )
    counts = Counter(rows)
    predictions = queries.forecast_location_listens(spark, sample_folder).collect()
    locations = {location for location, day in counts if day < start}
    grid = [
        (location, start + timedelta(days))
        for location in locations
        for days in range(14)
    ]
    assert_same_rows(
        [(*row[:2], row.actual) for row in predictions], [(*k, counts[k]) for k in grid]
    )

    def predict_seasonal_naive(row):
        return counts[
            row.location, start + timedelta((row.event_date - start).days % 7 - 7)
        ]

    sse = sum((row.forecast - row.actual) ** 2 for row in predictions)
    assert sse < 0.9 * sum(
        (predict_seasonal_naive(row) - row.actual) ** 2 for row in predictions
    )
    assert sse < 0.9 * sum(row.actual**2 for row in predictions)
    train_only_df = forecast.forecast_listens(
        build_star_before(spark, sample_folder, start).stage_logs, start
    )
    assert_same_rows(
        [row[:3] for row in train_only_df.collect()], [row[:3] for row in predictions]
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    start = date(2025, 3, 10)
    events = [
        listen("1", "a", 0, location="long ago"),
        listen("1", "a", None, location="never"),
    ]
    for days_ago in range(1, 36):
        ts = to_epoch_millis(start.isoformat()) - days_ago * DAY_MS
        events += [listen("1", "a", ts, location="Oslo")] * (-days_ago % 7)
    forecast_df = forecast.forecast_listens(make_logs_df(spark, events), start, days=7)
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [*range(7), *[0] * 7]
    )


@pytest.mark.parametrize("weeks_ago", [60, 2_000])
def test_forecast_trains_on_arbitrarily_old_events(spark, weeks_ago):
    start = date(2025, 3, 10)
    events = [listen("1", "a", 0, location="Oslo")]
    for days_ago in range(7 * weeks_ago, 7 * weeks_ago + 28):
        ts = to_epoch_millis(start.isoformat()) - days_ago * DAY_MS
        events += [listen("1", "a", ts, location="Oslo")] * (1 + -days_ago % 7)
    forecast_df = forecast.forecast_listens(make_logs_df(spark, events), start, days=7)
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        range(1, 8)
    )
