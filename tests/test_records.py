"""Tests for raw JSON validation. The corrupt records are synthetic."""

import gzip
import json
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from playmart.sources import raw
from playmart.sources.feeds import SONG_FEED, Feed, log_feed, read_jsonpaths_file
from playmart.sources.raw import read_documents, read_lines
from playmart.sources.records import validate_records
from playmart.tables import REJECTED_LOGS, Table, fields
from tests.compare import collect_sorted_rows
from tests.samples import JSON_PATHS, LOG_FEED, make_df, write_files


def checked(spark, texts, feed=LOG_FEED):
    """Validate raw records and return the resulting rows, keyed by input text."""
    raw_df = make_df(
        spark, [(text, text) for text in texts], file_path="string", raw_text="string"
    )
    return {row.file_path: row for row in validate_records(raw_df, feed).collect()}


def test_valid_values_are_parsed(spark):
    cases = {
        "{}": ("ts", None),
        '{"ts": null}': ("ts", None),
        '{"ts": 1540919166796.0}': ("ts", 1540919166796),
        '{"ts": 1.540919166796E12}': ("ts", 1540919166796),
        '{"ts": 9007199254740993.0}': ("ts", 9007199254740993),
        '{"ts": -9223372036854775808}': ("ts", -(2**63)),
        '{"status": "200.00"}': ("status", 200),
        '{"status": "0e999999999"}': ("status", 0),
        '{"length": "289.94037"}': ("length", float(np.float32(289.94037))),
        '{"userId": 39}': ("user_id", "39"),
        '{"userId": ' + "9" * 50 + "}": ("user_id", "9" * 50),
        '{"userId": ""}': ("user_id", ""),
        '{"userid": "1", "other": {"userId": "2"}}': ("user_id", None),
        '{"song": " a\\u00e9\\"\\\\\\ud83d\\ude00 "}': ("song", ' aé"\\😀 '),
        '{"song": "[1]"}': ("song", "[1]"),
        '{"song": "{}"}': ("song", "{}"),
        '{"song": "null"}': ("song", "null"),
        ' {"gender": "é"}\r': ("gender", "é"),
    }
    rows = checked(spark, cases)
    for text, (column, value) in cases.items():
        assert (rows[text].reason, rows[text].raw_text, rows[text][column]) == (
            None,
            None,
            value,
        )


def test_invalid_values_report_first_failing_column(spark):
    statuses = [
        "1.7",
        '"x"',
        '""',
        '" 1"',
        '"01"',
        '"1,0"',
        "true",
        "[1]",
        "2147483648",
        "1e-30",
    ]
    cases = {f'{{"status": {value}}}': ("bad_value", "status") for value in statuses}
    cases |= {
        '{"ts": 9223372036854775808}': ("bad_value", "ts"),
        '{"ts": 1.00000000000000000001}': ("bad_value", "ts"),
        '{"length": 1e39}': ("bad_value", "length"),
        '{"length": "NaN"}': ("bad_value", "length"),
        '{"length": "1f"}': ("bad_value", "length"),
        '{"song": {}}': ("bad_value", "song"),
        '{"song": ["a"]}': ("bad_value", "song"),
        '{"x": 1, "x": 2, "song": ["a"]}': ("bad_value", "song"),
        '{"gender": "abc"}': ("too_long", "gender"),
        '{"gender": "éé"}': ("too_long", "gender"),
        '{"ts": "x", "gender": 123}': ("too_long", "gender"),
    }
    rows = checked(spark, cases)
    assert {
        row.raw_text: (row.reason, row.column_name) for row in rows.values()
    } == cases


def test_record_must_be_a_single_json_object(spark):
    texts = [
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{}]}",
        "{},",
        "[{}]",
        "null",
        '""',
        "1",
        "plain",
    ]
    texts += [
        '{"a":',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"song": "x\n}',
        '{"song": "\\q"}',
    ]
    rows = checked(spark, [*texts, "", " \t\r\n"])
    errors = {text: (row.reason, row.column_name) for text, row in rows.items()}
    assert errors == dict.fromkeys(texts, ("malformed", None))


def test_malformed_detection_matches_python_json_on_fuzzed_input(spark):
    rng = Random(0)
    valid_json = '{"song": "a\\"b", "ts": 12.0, "x": [1, {"y": null}], "artist": "[c]"}'
    texts = set()
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('{}[]",:\\ \t01e', k=rng.randrange(3)))
        texts.add(valid_json[:start] + noise + valid_json[start + rng.randrange(4) :])

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    well_formed = {
        text for text, row in checked(spark, texts).items() if row.reason != "malformed"
    }
    assert well_formed == set(filter(is_json_object, texts))


def test_song_fields_are_case_sensitive_and_durations_are_rounded(spark):
    durations = {"180.5": 181, "-0.5": -1, '"99.49"': 99, '"1e-999999999"': 0}
    cases = {
        f'{{"duration": {text}}}': Decimal(value) for text, value in durations.items()
    }
    rows = checked(spark, [*cases, '{"Title": "x"}', '{"duration": 1e18}'], SONG_FEED)
    assert {text: rows[text].duration for text in cases} == cases
    assert (rows['{"Title": "x"}'].title, rows['{"Title": "x"}'].reason) == (None, None)
    assert rows['{"duration": 1e18}'].reason == "bad_value"


def test_json_paths_support_nested_values_and_special_characters(spark):
    table = Table(
        "nested", fields(a="int", b="string", c="string", d="string", e="double")
    )
    paths = ("$.x.y[1]", "$['x'][\"z\"]", "$.X", '$["it\'s `odd`."]', "$.x.missing")
    text = '{"x": {"y": [1, "2"], "z": "deep"}, "X": "upper", "it\'s `odd`.": "found"}'
    row = checked(spark, [text], Feed("nested", table, REJECTED_LOGS, paths))[text]
    assert row[:5] == (2, "deep", "upper", "found", None)


@pytest.mark.parametrize(
    "paths",
    [JSON_PATHS[1:], [*JSON_PATHS, "$.x"], ["artist", *JSON_PATHS[1:]], ["$.*"] * 18],
)
def test_invalid_json_paths_are_rejected_before_reading(paths):
    with pytest.raises(ValueError, match="JSON path"):
        log_feed(paths)


def test_read_jsonpaths_file(spark, tmp_path):
    write_files(tmp_path, {"good": json.dumps({"jsonpaths": JSON_PATHS}), "bad": "[]"})
    assert read_jsonpaths_file(spark, str(tmp_path / "good")) == JSON_PATHS
    with pytest.raises(ValueError, match="jsonpaths"):
        read_jsonpaths_file(spark, str(tmp_path / "bad"))


def test_folders_are_read_recursively_with_relative_paths(spark, tmp_path):
    files = {"a.json": "1\n2", "x=1/y/b c+%41é.json": "3\r\n", "_uploading": "4"}
    folder = write_files(tmp_path / "odd name", files)
    assert collect_sorted_rows(read_documents(spark, folder + "/")) == [
        ("a.json", "1\n2"),
        ("x=1/y/b c+%41é.json", "3\r\n"),
    ]
    (tmp_path / "odd name" / "z.json.gz").write_bytes(gzip.compress(b"5\n"))
    assert collect_sorted_rows(read_lines(spark, folder)) == [
        ("a.json", "1"),
        ("a.json", "2"),
        ("x=1/y/b c+%41é.json", "3\r"),
        ("z.json.gz", "5"),
    ]


@pytest.mark.parametrize("read", [read_documents, read_lines])
def test_large_folder_is_fully_read_in_bounded_batches(
    spark, tmp_path, monkeypatch, read
):
    files = {f"flat/{n}": "a" for n in range(7)} | {
        f"[x]/{n % 3}/{{{n}}}*": "b" for n in range(6)
    }
    folder = write_files(tmp_path, files | {"_upload/1": "c", "flat/.partial": "c"})
    original, batch_sizes = raw._records, []

    def track_batch_size(text_df, root):
        batch_sizes.append(len(text_df.inputFiles()))
        return original(text_df, root)

    monkeypatch.setattr(raw, "FILES_PER_SCAN", 4)
    monkeypatch.setattr(raw, "_records", track_batch_size)
    assert collect_sorted_rows(read(spark, folder)) == sorted(files.items())
    assert sum(batch_sizes) == len(files) and max(batch_sizes) <= 4
