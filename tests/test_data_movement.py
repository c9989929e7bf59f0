"""Large jobs minimize the rows and columns they shuffle. All events here are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from playmart.audits import layouts, volumes
from playmart.operators import codes, graphs, sets, sizes
from playmart.plans import building, deliveries, queries, staging
from playmart.reports import sessions
from playmart.sources.folders import DataFolder
from playmart.star import facts
from playmart.star.dimensions import dim_user
from playmart.star.events import with_next_listens
from playmart.storage.scratch import materialize
from playmart.streaming import dedupe, trending
from playmart.streaming.batches import watch_events
from playmart.tables import DIM_ARTIST, DIM_SONG, DIM_USER, STAGE_LOGS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    make_df,
    listen,
    make_logs_df,
    song,
    make_songs_df,
    write_parquet,
)


def get_query_plan(df, mode):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the columns and partitioning of each shuffle in the DataFrames the test writes."""
    recorded, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plan = get_query_plan(df, "formatted")
        for columns, partitioning in re.findall(
            r"\) Exchange\nInput.*?: (.*)\nArguments: (.*)", plan
        ):
            recorded.append((set(re.findall(r"(\w+)#", columns)), partitioning))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return recorded


def find_shuffles_with_columns(shuffles, *columns):
    return [partitioning for names, partitioning in shuffles if names >= set(columns)]


def generate_events(count=60):
    return [
        listen(
            str(n % 3),
            f"T{n % 7}",
            n * 1000,
            session_id=n // 10,
            artist=f"A{n % 5}",
            length=9,
        )
        for n in range(count)
    ]


def materialize_logs(spark, events):
    return materialize(make_logs_df(spark, events).coalesce(1))


def test_typical_sessions_are_sorted_with_one_shuffle(spark, shuffles):
    logs_df = materialize_logs(spark, generate_events() * 2)
    ordered_df = materialize(with_next_listens(logs_df, "song", "next"))
    assert len(find_shuffles_with_columns(shuffles, "session_id")) == 1
    expected = [
        (f"T{n % 7}", f"T{(n + 1) % 7}" if n % 10 < 9 else None) for n in range(60)
    ]
    assert_same_rows(ordered_df.collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_session_is_sorted_across_multiple_tasks(spark, shuffles):
    logs_df = materialize_logs(
        spark, [event | {"session_id": 1} for event in generate_events() * 2]
    )
    ordered_df = materialize(with_next_listens(logs_df, "song", "next"))
    assert find_shuffles_with_columns(shuffles, "_block")
    expected = [(f"T{n % 7}", f"T{(n + 1) % 7}" if n < 59 else None) for n in range(60)]
    assert_same_rows(ordered_df.collect(), expected)


def test_page_rank_iterates_on_numeric_ids_and_returns_node_names(spark, monkeypatch):
    original_walk, dtypes = graphs._walk, set()
    monkeypatch.setattr(
        graphs,
        "_walk",
        lambda *args: dtypes.add(args[0].dtypes[0]) or original_walk(*args),
    )
    edges_df = make_df(
        spark, [("a", "b", 1)], source="string", target="string", weight="int"
    )
    scores = dict(
        graphs.page_rank(make_df(spark, zip("ab"), node="string"), edges_df).collect()
    )
    assert scores == pytest.approx({"a": 1 / 2.85, "b": 1.85 / 2.85}, rel=0.001)
    assert dtypes == {("node", "bigint")}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("count", "gathered"), [(1500, 0), (60, 1)])
def test_partitioning_logs_by_day_shuffles_only_to_avoid_small_files(
    spark, tmp_path, shuffles, count, gathered
):
    write_parquet(tmp_path / "stage_logs.parquet", STAGE_LOGS, generate_events(count))
    source = DataFolder(spark, str(tmp_path))
    snapshot = queries._ensure_staging_table(source, None, STAGE_LOGS).current()
    assert len(find_shuffles_with_columns(shuffles, "user_agent")) == gathered
    assert collect_sorted_rows(snapshot.read(STAGE_LOGS)) == collect_sorted_rows(
        source.read(STAGE_LOGS)
    )
    assert snapshot.days(STAGE_LOGS) == {"1970-01-01"}


@pytest.mark.usefixtures("as_if_large")
def test_delete_does_not_shuffle_remaining_events(spark, warehouse, shuffles):
    logs_df = materialize_logs(spark, generate_events(1800))
    draft = warehouse.draft()
    draft.append(STAGE_LOGS, logs_df)
    shuffles.clear()
    draft.delete(STAGE_LOGS, F.col("user_id") == "1")
    assert not find_shuffles_with_columns(shuffles, "user_agent")
    assert collect_sorted_rows(draft.read(STAGE_LOGS)) == collect_sorted_rows(
        logs_df.filter("user_id != '1'")
    )
    assert all(".zstd." in path for path in draft.read(STAGE_LOGS).inputFiles())


def test_layout_audit_sorts_by_numeric_file_id_instead_of_path(
    spark, warehouse, monkeypatch
):
    warehouse.publish_table(
        DIM_USER, dim_user(materialize_logs(spark, generate_events()))
    )
    original_per_file = layouts._per_file
    file_dtypes = {}

    def per_file_spy(df, key, is_misplaced):
        file_dtypes[key] = dict(df.dtypes)["file"]
        return original_per_file(df, key, is_misplaced)

    monkeypatch.setattr(layouts, "_per_file", per_file_spy)
    report_df = layouts.build_layout_report(warehouse.current()).filter("row_count > 0")
    assert collect_sorted_rows(
        report_df, "table_name", "row_count", "misplaced_rows"
    ) == [("dim_user", 3, 0)]
    assert file_dtypes["user_id"] == file_dtypes["time_id"] == "bigint"


@pytest.fixture
def joined_events(monkeypatch):
    """Record the number of input events for each title join."""
    original_join, counts = facts.lookup_join, []

    def lookup_join_spy(events_df, *args, **kwargs):
        counts.append(events_df.count())
        return original_join(events_df, *args, **kwargs)

    monkeypatch.setattr(facts, "lookup_join", lookup_join_spy)
    return counts


@pytest.mark.usefixtures("as_if_large")
def test_build_filters_unmatched_events_before_title_join(
    spark, warehouse, joined_events
):
    logs_df = materialize_logs(spark, [listen("1", f"T{n}", n) for n in range(600)])
    songs_df = make_songs_df(spark, [song(f"S{n}", f"T{n}") for n in range(400)])
    assert building.write_fact(warehouse.draft(), logs_df, songs_df).count() == 400
    assert joined_events == [400]


@pytest.mark.parametrize(("limit", "longest"), [(1000, 1), (10, 50)])
def test_dictionary_encoding_applies_only_within_size_limit_and_round_trips(
    spark, monkeypatch, limit, longest
):
    monkeypatch.setattr(codes, "MAX_BOOK_BYTES", limit)
    rows = [("x" * 50, "0"), ("", None), (None, "x" * 50), ("1", ""), ("1", "")]
    df = make_df(spark, rows, a="string", b="string")
    encoder = codes.DictionaryEncoder(df, "a", "b")
    assert (
        max(len(code or "") for row in encoder.encode(df).collect() for code in row)
        == longest
    )
    assert collect_sorted_rows(
        encoder.decode(encoder.encode(df))
    ) == collect_sorted_rows(df)


@pytest.fixture
def only_hashes_fit_broadcasts(monkeypatch):
    monkeypatch.setattr(sets, "fits_broadcast", lambda df: df.columns == ["_hash"])


def track_compared_row_counts(monkeypatch, module):
    """Record the row count of each batch that ``module`` compares on all columns."""
    counts = []

    def unseen_spy(batch_df, *args):
        counts.append(batch_df.count())
        return sets.unseen(batch_df, *args)

    monkeypatch.setattr(module, "unseen", unseen_spy)
    return counts


def stage_delivery_with_duplicates(spark, draft):
    """Stage 60 events, of which five are already staged and two are duplicated in a second file."""
    events = generate_events()
    draft.append(STAGE_LOGS, make_logs_df(spark, events[:5]))
    files = {"a": events, "b": events[-2:]}
    file_dfs = (
        make_logs_df(spark, files[name]).withColumn("file_path", F.lit(name))
        for name in files
    )
    return deliveries.stage_new_events(draft, materialize(sets.union_all(file_dfs)))


@pytest.mark.usefixtures("only_hashes_fit_broadcasts")
def test_staging_compares_only_duplicate_candidates(spark, warehouse, monkeypatch):
    compared_counts = track_compared_row_counts(monkeypatch, staging)
    new_df = stage_delivery_with_duplicates(spark, warehouse.draft())
    assert_same_rows(
        collect_sorted_rows(new_df, "ts", "file_path"),
        [(n * 1000, "a") for n in range(5, 60)],
    )
    assert compared_counts == [5 + 2 * 2]


@pytest.mark.usefixtures("only_hashes_fit_broadcasts")
def test_hash_collision_is_not_treated_as_duplicate(spark, warehouse):
    # Spark's hash function skips nulls, so these two events collide.
    batch_df, history_df = (
        materialize_logs(spark, [{column: "x"}]) for column in ("artist", "song")
    )
    added_df, candidates_df = staging.append_deduplicated(
        warehouse.draft(), STAGE_LOGS, batch_df, history_df
    )
    assert (
        collect_sorted_rows(added_df)
        == collect_sorted_rows(candidates_df)
        == collect_sorted_rows(batch_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_late_arriving_songs_join_only_events_with_matching_titles(
    spark, warehouse, joined_events
):
    draft = warehouse.draft()
    draft.append(STAGE_LOGS, materialize_logs(spark, generate_events(70)))
    for table in (DIM_SONG, DIM_ARTIST):
        draft.create(table)
    assert (
        deliveries.extend_catalog(
            draft, make_songs_df(spark, [song("S1", "T1")])
        ).count()
        == 10
    )
    assert joined_events == [10]


def test_version_diff_counts_appended_rows_without_comparing_them(
    spark, warehouse, shuffles
):
    users_df = dim_user(materialize_logs(spark, generate_events()))
    warehouse.publish_table(DIM_USER, users_df)
    draft = warehouse.draft()
    draft.append(DIM_USER, users_df.union(users_df))
    shuffles.clear()
    diff_df = materialize(volumes.diff_versions(warehouse.current(), draft))
    assert collect_sorted_rows(diff_df.filter("added + removed > 0")) == [
        ("dim_user", 6, 0)
    ]
    assert not find_shuffles_with_columns(shuffles, "first_name")


@pytest.mark.usefixtures("only_hashes_fit_broadcasts")
def test_resend_detection_compares_only_duplicate_candidates(
    spark, warehouse, monkeypatch
):
    compared_counts = track_compared_row_counts(monkeypatch, deliveries)
    draft = warehouse.draft()
    stage_delivery_with_duplicates(spark, draft)
    expected = [(n * 1000, "a") for n in range(5)] + [(58_000, "b"), (59_000, "b")]
    assert_same_rows(
        collect_sorted_rows(draft.read(staging.RESENT_LOGS), "ts", "file_path"),
        expected,
    )
    assert compared_counts == [5 + 2 * 2]


@pytest.fixture
def logs_with_copies(spark, monkeypatch):
    """Return a session with three identical listens, two with a hash collision and a final one."""
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    first, second, last = (
        listen("1", "T", ts, session_id=1, length=9) for ts in (0, 1000, 9000)
    )
    colliding_events = [second | {column: "x"} for column in ("auth", "first_name")]
    return materialize_logs(spark, [first] * 3 + colliding_events + [last])


def groups_only_duplicate_candidates(df):
    """Check that the plan groups by all event columns only after a semi join on the row hash."""
    pattern = r"keys=\[artist#\d+, auth#.*\n(.*Project.*\n)?.*_hash.*LeftSemi"
    return re.search(pattern, get_query_plan(df, "simple"))


def test_session_summaries_group_only_duplicate_candidates_by_all_columns(
    logs_with_copies,
):
    summary_df = sessions.summarize_sessions(logs_with_copies)
    assert groups_only_duplicate_candidates(summary_df)
    assert collect_sorted_rows(summary_df) == [(1, 1, 4, 4, 0, 9000, "NextSong", 0)]


@pytest.mark.usefixtures("only_hashes_fit_broadcasts")
def test_stream_compares_only_duplicate_candidates(
    spark, warehouse, tmp_path, monkeypatch
):
    compared_counts = track_compared_row_counts(monkeypatch, staging)
    events = generate_events()
    for batch_id, batch in enumerate([events[:30] + events[:1], events[27:]]):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", STAGE_LOGS, batch)
        stream_df = watch_events(spark, str(tmp_path / "in"))
        dedupe.keep_first_copies(warehouse, stream_df).awaitTermination()
    distinct_df = dedupe.read_distinct_events(warehouse.current())
    assert collect_sorted_rows(distinct_df) == collect_sorted_rows(
        make_logs_df(spark, events)
    ) and compared_counts == [2, 3]


def test_ranking_parallelism_scales_with_number_of_title_counts(
    spark, warehouse, tmp_path, shuffles, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 10
    monkeypatch.setattr(trending, "TOTALS_PER_TASK", 4)
    events = [listen("1", f"T{n:04d}", 0) for n in range(num_tasks - 1)]
    write_parquet(tmp_path / "in" / "0.parquet", STAGE_LOGS, events)
    stream_df = watch_events(spark, str(tmp_path / "in"))
    trending.rank_trending_titles(warehouse, stream_df, places=1).awaitTermination()
    assert any(
        re.match(rf"hashpartitioning\(song#\d+, {num_tasks}\)", partitioning)
        for _, partitioning in shuffles
    )
    rankings_df = warehouse.current().read(trending.TRENDING_TITLES)
    assert (
        collect_sorted_rows(rankings_df, "place", "song", "listens")
        == [(1, "T0000", 1)] * 4
    )


def test_skip_rates_group_only_duplicate_candidates_by_all_columns(
    logs_with_copies, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        sessions, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    assert collect_sorted_rows(sessions.skip_rates(logs_with_copies)) == [
        (None, "T", 3, 1, 1 / 3)
    ]
    assert groups_only_duplicate_candidates(captured_dfs[0])


def test_resend_audit_groups_only_duplicate_candidates_by_all_columns(
    spark, logs_with_copies
):
    audit_df = volumes.resent_events(
        logs_with_copies, make_songs_df(spark, [song("S1", "T")])
    )
    assert groups_only_duplicate_candidates(audit_df)
    assert collect_sorted_rows(audit_df.drop("event_date")) == [(1, 2, 2)]
