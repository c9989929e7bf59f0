"""Property-based tests for star schema invariants."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.star.facts import with_dense_play_ids
from playmart.star.model import Star
from tests.compare import collect_sorted_rows
from tests.samples import listen, make_logs_df, song, make_songs_df

TITLES = st.sampled_from(["a", "a", "A", "", None])
TIMESTAMPS = st.none() | st.integers(0, 3000) | st.integers(-(2**63), 2**63 - 1)
USER_IDS = st.none() | st.text("07x", max_size=2)
EVENTS = st.lists(st.builds(listen, USER_IDS, TITLES, TIMESTAMPS), min_size=4)
SONGS = st.lists(
    st.builds(song, st.sampled_from(["S1", "S2", "", None]), TITLES), min_size=2
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(EVENTS, SONGS)
def test_one_play_per_event_song_match_regardless_of_order_or_duplicate_songs(
    spark, events, songs
):
    def collect_plays_with_ids(events, songs):
        star = Star.from_staging(
            make_logs_df(spark, events), make_songs_df(spark, songs)
        )
        return collect_sorted_rows(with_dense_play_ids(star.plays))

    distinct_songs = {(record["song_id"], record["title"]) for record in songs}
    songs_per_title = Counter(pair[1] for pair in distinct_songs if None not in pair)
    expected_count = sum(songs_per_title[event["song"]] for event in events)

    plays = collect_plays_with_ids(events, songs)
    assert [play[0] for play in plays] == list(range(1, expected_count + 1))
    assert plays == collect_plays_with_ids(events[::-1], songs[::-1] + songs)
