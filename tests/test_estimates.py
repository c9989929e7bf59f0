"""Check results that SQL cannot express against brute-force references or stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart import plain_sql
from playmart.audits import queries as audits
from playmart.models import queries as models
from playmart.plans import queries as jobs
from playmart.plans import summaries
from playmart.reports import queries as reports
from playmart.reports.sessions import DURATION_QUANTILES
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(folder, sql):
    return run_sql(folder, sql)[1]


def fold(text):
    return text.strip(" ").lower()


def test_fuzzy_title_matches(spark, folder):
    catalog = select(folder, "SELECT song_id, title, artist_name FROM stage_songs")
    catalog = [row for row in catalog if None not in row[:2]]
    titles = {title for _, title, _ in catalog}
    expected = []
    for artist, song in select(folder, "SELECT DISTINCT artist, song FROM stage_logs"):
        if None in (artist, song) or song in titles:
            continue
        candidates = [
            (brute_force.edit_distance(fold(song), fold(title)), song_id)
            for song_id, title, artist_name in catalog
            if artist_name is not None and fold(artist_name) == fold(artist)
        ]
        if candidates and min(candidates)[0] <= 2:
            expected.append((artist, song, *reversed(min(candidates))))
    assert expected
    assert_same_rows(audits.fuzzy_title_matches(spark, folder).collect(), expected)


def test_artist_identity_clusters(spark, folder):
    sql = "SELECT DISTINCT artist_id, artist_name FROM stage_songs WHERE artist_id IS NOT NULL"
    artists = [(artist_id, fold(name or "")) for artist_id, name in select(folder, sql)]
    edges = [
        (a, b)
        for a, name_a in artists
        for b, name_b in artists
        if a == b or name_a == name_b != ""
    ]
    clusters = brute_force.components(edges)
    sizes = Counter(clusters.values())
    expected = [
        (artist_id, cluster_id, sizes[cluster_id])
        for artist_id, cluster_id in clusters.items()
    ]
    assert_same_rows(models.artist_identity_clusters(spark, folder).collect(), expected)


def test_artist_flow_rank(spark, folder):
    flows = select(folder, plain_sql.statement("artist_flows"))
    weights = Counter(
        (src, dst) for src, dst in flows if dst is not None and src != dst
    )
    expected = brute_force.page_rank({artist for artist, _ in flows}, weights)
    scores = dict(models.artist_flow_rank(spark, folder).collect())
    assert scores == pytest.approx(expected, rel=1e-3)


def test_heavy_titles(spark, folder):
    sql = "SELECT song, count(*) FROM stage_logs WHERE song IS NOT NULL GROUP BY song"
    counts = dict(select(folder, sql))
    total = sum(counts.values())
    estimates = dict(audits.approx_heavy_titles(spark, folder).collect())
    assert {song for song, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for song, estimate in estimates.items():
        assert counts[song] >= 0.001 * total
        assert abs(estimate - counts[song]) <= math.ceil(0.0005 * total)


def test_session_quantiles(spark, folder):
    durations_by_week = dict(select(folder, plain_sql.statement("session_durations")))
    estimates = reports.approx_session_quantiles(spark, folder).collect()
    assert {row.week_start: row.sessions for row in estimates} == {
        w: len(d) for w, d in durations_by_week.items()
    }
    for row in estimates:
        durations = durations_by_week[row.week_start]
        tolerance = 0.005 * row.sessions + 1
        for column, quantile in DURATION_QUANTILES.items():
            min_rank = bisect_left(durations, row[column]) + 1
            max_rank = bisect_right(durations, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.sessions
                <= max_rank + tolerance
            )


def test_artist_listeners(spark, folder):
    sql = plain_sql.statement("exact_artist_listeners")
    exact_counts = {row[:2]: row[2] for row in select(folder, sql)}
    estimates = {
        row[:2]: row[2] for row in jobs.approx_artist_listeners(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_listener_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    plays_df = spark.range(600_000).selectExpr(
        "'A' AS artist_id",
        "int(id % 200000) AS user_id",
        "make_timestamp_ntz(2025, 1, 1 + id % 7, 0, 0, 0) AS start_ts",
    )
    sketches_df = summaries.daily_sketches(plays_df)
    assert sketches_df.agg(F.max(F.length("listeners"))).first()[0] < 9000
    estimates = [
        row.listeners for row in summaries.estimate_listeners(sketches_df).collect()
    ]
    assert estimates == pytest.approx([200_000] * 2, rel=0.05)
