"""Stored raw table, keep-first deduplication and the resumable feed load."""

import contextlib
import os

import pytest
from pyspark.sql import functions as F

from pitchside.plans import reconstruction
from pitchside.sources import feed, resume
from pitchside.sources.tables import read_feed_lines
from pitchside.sqltext import sql_text
from tests.conftest import assert_frames_match, run_sql


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_keep_first_matches_reference_sql(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    actual = reconstruction.run_keep_first_per_player_gameweek(spark, tables).toPandas()
    expected = run_sql(tables, sql_text("keep_first_per_player_gameweek"))
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_raw_table_round_trip(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    first = reconstruction.run_write_raw_table(spark, tables).toPandas()
    again = reconstruction.run_write_raw_table(spark, tables).toPandas()
    expected = run_sql(tables, sql_text("write_raw_table"))
    assert_frames_match(first, expected)
    assert_frames_match(again, expected)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_resumed_load_equals_one_full_load(spark, request, tmp_path, monkeypatch, dataset):
    tables = request.getfixturevalue(dataset)
    lines = read_feed_lines(spark, tables)
    full_out = str(tmp_path / "full")
    full, _ = feed.run_load(spark, lines, full_out)
    expected = full.toPandas()

    out = str(tmp_path / "resumable")
    # Stop after the first folder, then again after the next one, then finish.
    write = resume.write_loaded_table
    for _ in range(2):
        written = []

        def stop_after_one(*args, **kwargs):
            if written:
                raise InterruptedError
            written.append(write(*args, **kwargs))

        with monkeypatch.context() as m, contextlib.suppress(InterruptedError):
            m.setattr(resume, "write_loaded_table", stop_after_one)
            resume.resumable_load(spark, lines, out, folders_per_run=1)
    done = resume.resumable_load(spark, lines, out, folders_per_run=2).toPandas()
    assert_frames_match(done, expected)

    before = _files(out)
    again = resume.resumable_load(spark, lines, out).toPandas()
    assert _files(out) == before
    assert_frames_match(again, expected)


def test_new_gameweek_file_only_rewrites_its_folder(spark, tiny, tmp_path):
    lines = read_feed_lines(spark, tiny)
    last = lines.filter(F.col("file_path").endswith("/gw38.csv"))
    first_part = lines.join(last.select("file_path").distinct(), on="file_path", how="left_anti")
    out = str(tmp_path / "weekly")
    resume.resumable_load(spark, first_part, out)
    pending = resume.pending_folders(spark, lines, f"{out}_manifest", feed.kept_columns(lines)).collect()
    assert {(r["league"], r["season"]) for r in pending} == {
        tuple(p.split("/")[:2]) for p in [r[0] for r in last.select("file_path").distinct().collect()]
    }
    done = resume.resumable_load(spark, lines, out).toPandas()
    full, _ = feed.run_load(spark, lines, str(tmp_path / "full"))
    assert_frames_match(done, full.toPandas())


def test_files_changed_back_and_folders_removed(spark, tiny, tmp_path):
    lines = read_feed_lines(spark, tiny)
    folders = lines.select(F.substring_index("file_path", "/", 2)).distinct().orderBy(F.col("substring_index(file_path, /, 2)"))
    one, two = (r[0] for r in folders.limit(2).collect())
    fewer = lines.filter(~F.col("file_path").startswith(one) | (F.col("line_no") < 5))
    out = str(tmp_path / "feed")
    for state in (lines, fewer, lines, lines.filter(~F.col("file_path").startswith(two))):
        loaded = resume.resumable_load(spark, state, out).toPandas()
        assert_frames_match(loaded, feed.load_history(state, feed.kept_columns(state)).select(*loaded.columns).toPandas())


def test_folder_without_data_lines_and_a_stop_before_recording(spark, tiny, tmp_path, monkeypatch):
    lines = read_feed_lines(spark, tiny)
    one = lines.select(F.substring_index("file_path", "/", 2)).first()[0]
    only_headers = lines.filter(~F.col("file_path").startswith(one) | (F.col("line_no") == 1))
    shorter = lines.filter(~F.col("file_path").startswith(one) | (F.col("line_no") < 9))
    out = str(tmp_path / "feed")

    def check(state):
        loaded = resume.resumable_load(spark, state, out).toPandas()
        assert_frames_match(loaded, feed.load_history(state, feed.kept_columns(state)).select(*loaded.columns).toPandas())

    for state in (lines, only_headers, lines):
        check(state)
    record = resume.record_folders
    with monkeypatch.context() as m, contextlib.suppress(InterruptedError):

        def stop_once_stored(spark, manifest, rows, mode="append"):
            if rows[0][2] != resume.OPEN:
                raise InterruptedError
            record(spark, manifest, rows, mode)

        m.setattr(resume, "record_folders", stop_once_stored)
        resume.resumable_load(spark, shorter, out)
    check(lines)
