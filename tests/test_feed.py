"""Feed loading against a brute-force, file-by-file version written with the csv module."""

import csv
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from pitchside.sources import csv_folder, feed
from tests.conftest import assert_frames_match

INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")


def _to(kind, text):
    if text is None:
        return None
    if kind == "bigint":
        return int(text) if INT_RE.match(text) else None
    if kind == "double":
        try:
            return float(text)
        except ValueError:
            return None
    if kind == "boolean":
        t = text.strip().lower()
        return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None
    return text


def brute_force_load(tables):
    lines = pd.read_parquet(os.path.join(tables, "feed_lines.parquet"))
    files = defaultdict(dict)
    for path, no, text in lines.itertuples(index=False, name=None):
        files[path][no] = text
    parsed = {}
    for path, rows in files.items():
        header = next(csv.reader([rows[1]])) if 1 in rows else []
        name = path.split("/")[-1]
        m = re.match(r"^gw(\d+)\.csv$", name)
        kind = "merged" if name == "merged_gw.csv" else ("gameweek" if m and 1 <= int(m.group(1)) <= 38 else "other")
        data = []
        for no in sorted(k for k in rows if k > 1):
            fields = next(csv.reader([rows[no]]), [])
            data.append((no, rows[no], [f if f != "" else None for f in fields]))
        parsed[path] = (header, kind, int(m.group(1)) if kind == "gameweek" else None, data)
    # Columns present in every file; GW counts as present in gameweek files.
    sets = [set(h) | ({"GW"} if k == "gameweek" else set()) for h, k, _, _ in parsed.values()]
    kept = set.intersection(*sets)
    cols = [c for c in feed.FEED_TYPES if c in kept and c != "GW"] + sorted(c for c in kept if c not in feed.FEED_TYPES)
    cols += ["GW"] if "GW" in kept else []
    bad, folders = [], defaultdict(list)
    for path, (header, kind, gw, data) in parsed.items():
        league, season = path.split("/")[:2]
        for no, text, fields in data:
            n = max(len(fields), 1)
            if n != len(header):
                bad.append((path, no, len(header), n, "dropped" if n > len(header) else "padded", text))
            if n > len(header) or kind == "other":
                continue
            values = dict(zip(header, fields))
            row = {c: _to(feed.FEED_TYPES.get(c, "string"), values.get(c)) for c in cols}
            if kind == "gameweek":
                row["GW"] = gw
            folders[(league, season)].append((kind, gw, row))
    out = []
    for (league, season), rows in folders.items():
        kinds = {k for k, _, _ in rows}
        has_gw = any(parsed[p][1] == "gameweek" for p in parsed if p.startswith(f"{league}/{season}/"))
        merged = [r for k, _, r in rows if k == "merged"]
        merged_gws = {r["GW"] for r in merged if r["GW"] is not None}
        extra = [r for k, g, r in rows if k == "gameweek" and g not in merged_gws]
        chosen = merged + extra
        if has_gw:
            def order(r):
                def nl(v):
                    return (v is None, v if v is not None else 0)
                return (r not in merged_gw_rows, nl(r.get("kickoff_time")), nl(r.get("fixture")), nl(r.get("element")))
            merged_gw_rows = merged
            firsts = {}
            for r in sorted(chosen, key=lambda r: (order(r), repr(sorted(r.items(), key=str)))):
                firsts.setdefault((r["name"], r["GW"]), r)
            chosen = list(firsts.values())
        del kinds
        out += [{**r, "season": season, "league": league} for r in chosen]
    return cols, pd.DataFrame(out, columns=cols + ["season", "league"]), bad, parsed


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_load_history_matches_brute_force(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    cols, expected, _, _ = brute_force_load(tables)
    actual = feed.run_load_history(spark, tables).toPandas()
    assert list(actual.columns) == cols + ["season", "league"]
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_bad_lines_match_brute_force(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    _, _, bad, _ = brute_force_load(tables)
    expected = pd.DataFrame(bad, columns=["file_path", "line_no", "header_fields", "line_fields", "action", "line"])
    assert_frames_match(feed.run_bad_feed_lines(spark, tables).toPandas(), expected)


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_common_columns_and_gameweek_files(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    cols, loaded, _, parsed = brute_force_load(tables)
    common = feed.run_common_columns(spark, tables).toPandas()
    assert set(common[common.kept].column_name) == set(cols)
    assert (common.total_files == len(parsed)).all()
    found = feed.run_discover_gameweeks(spark, tables).toPandas()
    gw_files = {p for p, v in parsed.items() if v[1] == "gameweek"}
    assert set(found.file_path) == gw_files
    missing = feed.run_missing_gameweeks(spark, tables).toPandas()
    for row in missing.itertuples():
        merged = f"{row.league}/{row.season}/gws/merged_gw.csv"
        assert merged in parsed
        header, _, _, data = parsed[merged]
        assert row.gameweek not in {
            _to("bigint", dict(zip(header, f)).get("GW")) for _, _, f in data if len(f) <= len(header)
        }


def test_quoted_fields_and_padding(spark):
    # Made-up feed lines covering quoting, a long line, a short line and a header-only file.
    rows = [
        ("L/2020-21/gws/merged_gw.csv", 1, "name,team,GW,minutes,was_home"),
        ("L/2020-21/gws/merged_gw.csv", 2, '"Doe, ""JJ""",A,1,90,True'),
        ("L/2020-21/gws/merged_gw.csv", 3, "Short,B,2"),
        ("L/2020-21/gws/merged_gw.csv", 4, "Long,B,3,10,False,extra"),
        ("L/2020-21/gws/merged_gw.csv", 5, "Bad,C,4,ninety,"),
        ("L/2020-21/gws/gw5.csv", 1, "minutes,was_home,team,name"),
        ("L/2020-21/gws/gw5.csv", 2, "45,False,C,Five"),
        ("L/2020-21/gws/gw1.csv", 1, "name,team,minutes,was_home"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    out = {r["name"]: r.asDict() for r in feed.load_history(lines).collect()}
    assert set(out) == {'Doe, "JJ"', "Short", "Bad", "Five"}
    assert out['Doe, "JJ"']["minutes"] == 90 and out['Doe, "JJ"']["was_home"] is True
    assert out["Short"]["minutes"] is None and out["Short"]["GW"] == 2
    assert out["Bad"]["minutes"] is None and out["Bad"]["was_home"] is None
    assert out["Five"]["GW"] == 5 and out["Five"]["team"] == "C"
    bad = {r["line_no"]: r["action"] for r in feed.bad_feed_lines(lines).collect()}
    assert bad == {3: "padded", 4: "dropped"}


def test_csv_folder_reads_back_as_the_line_table(spark, tiny, tmp_path):
    lines = feed.read_feed_lines(spark, tiny)
    csv_folder.write_csv_folder(lines, str(tmp_path))
    for path, group in lines.toPandas().groupby("file_path"):
        assert (tmp_path / path).read_text(encoding="utf-8") == "\n".join(group.sort_values("line_no")["line"]) + "\n"
    assert_frames_match(csv_folder.read_csv_folder(spark, str(tmp_path)).toPandas(), lines.toPandas())


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_loaded_csv_folder_equals_the_loaded_feed(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    assert_frames_match(csv_folder.run_load_csv_folder(spark, tables).toPandas(), feed.run_load_history(spark, tables).toPandas())


def test_large_csv_files_are_split_and_other_files_ignored(spark, tmp_path):
    root, out = tmp_path / "csv", str(tmp_path / "out")
    folder = root / "Ü+ 1" / "2020-21" / "gws"
    folder.mkdir(parents=True)
    rows = [f'{k},"Name, {k}",T{k % 7},{k % 38 + 1}' for k in range(20_000)]
    (folder / "merged_gw.csv").write_text("\r\n".join(["element,name,team,GW", *rows]), encoding="utf-8")
    (folder / "cleaned_players.csv").write_text("first_name\nx\n")
    (folder / "gw39.csv").write_text("other\nx\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        lines = csv_folder.read_csv_folder(spark, str(root))
        assert len(lines.inputFiles()) > 1  # each task stored the lines it read
        assert [r.line for r in lines.orderBy("line_no").collect()] == ["element,name,team,GW", *rows]
        loaded = csv_folder.load_csv_folder(spark, str(root), out)
        assert loaded.count() == 20_000 and set(loaded.columns) == {"element", "name", "team", "GW", "season", "league"}
        assert {tuple(r) for r in loaded.select("league", "name", "GW").limit(5).collect()} <= {("Ü+ 1", f"Name, {k}", k % 38 + 1) for k in range(20_000)}
        (folder / "gw7.csv").write_text("element,name,team\n1,N,T\n")
        (folder / "merged_gw.csv").unlink()
        assert [r.GW for r in csv_folder.load_csv_folder(spark, str(root), out).collect()] == [7]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
