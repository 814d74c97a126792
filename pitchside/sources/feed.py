"""Loading the raw CSV feed: one row per line of many per-season and per-gameweek files.

Files live at ``<league>/<season>/gws/merged_gw.csv`` (a whole season) and
``<league>/<season>/gws/gw<N>.csv`` (one gameweek).  Headers drift between
files, so fields are matched to columns by header name, never by position.

Everything runs as Spark jobs over the line table:

* lines are split into fields with a quote-aware regular expression (a comma
  inside double quotes does not split, ``""`` is an escaped quote);
* each data line is joined to its file's header;
* a line with more fields than its header is dropped, a shorter one padded;
* values are cast with ``try_cast`` so an unparsable number becomes NULL;
* each league-season folder is rebuilt from its merged file plus the
  gameweek files the merged file lacks, keeping the first row per player and
  gameweek (merged rows first).

Only the header column names that survive in every file are collected to the
driver, to build the typed projection.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.plans.quality import load_summary
from pitchside.session import fresh_folder
from pitchside.operators.joins import broadcast_if_small
from pitchside.sources.tables import read_feed_lines, spread

log = logging.getLogger(__name__)

MERGED_FILE = "merged_gw.csv"
GAMEWEEK_FILE = r"^gw([0-9]+)\.csv$"
MAX_GAMEWEEK = 38

# Known feed columns with their types, in the order a loaded table lists them.
# Columns not listed here that survive in every file are kept as text after these.
FEED_TYPES = {
    "name": "string",
    "position": "string",
    "team": "string",
    "assists": "bigint",
    "bonus": "bigint",
    "bps": "bigint",
    "clean_sheets": "bigint",
    "creativity": "double",
    "element": "bigint",
    "fixture": "bigint",
    "goals_conceded": "bigint",
    "goals_scored": "bigint",
    "ict_index": "double",
    "influence": "double",
    "kickoff_time": "string",
    "minutes": "bigint",
    "opponent_team": "bigint",
    "own_goals": "bigint",
    "penalties_missed": "bigint",
    "penalties_saved": "bigint",
    "red_cards": "bigint",
    "round": "bigint",
    "saves": "bigint",
    "selected": "bigint",
    "team_a_score": "bigint",
    "team_h_score": "bigint",
    "threat": "double",
    "total_points": "bigint",
    "transfers_balance": "bigint",
    "transfers_in": "bigint",
    "transfers_out": "bigint",
    "value": "bigint",
    "was_home": "boolean",
    "yellow_cards": "bigint",
    "xP": "double",
    "GW": "bigint",
}

# A field: a quoted run (with "" as an escaped quote) or anything up to the next comma.
# Each match starts at a comma, so a comma is put in front of the line.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def split_fields(line: str | Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and unescape doubled quotes; an empty field is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def with_file_info(df: DataFrame) -> DataFrame:
    """Add league, season, kind ('merged', 'gameweek' or 'other') and gameweek number from ``file_path``."""
    parts = F.split("file_path", "/")
    name = F.element_at(parts, -1)
    gw = F.regexp_extract(name, GAMEWEEK_FILE, 1)
    number = gw.try_cast("bigint")
    is_gw = F.coalesce(number.between(1, MAX_GAMEWEEK), F.lit(False))
    return df.select(
        "*",
        F.element_at(parts, 1).alias("league"),
        F.element_at(parts, 2).alias("season"),
        F.when(name == MERGED_FILE, "merged").when(is_gw, "gameweek").otherwise("other").alias("kind"),
        F.when(is_gw, number).alias("file_gw"),
    )


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per file: league, season, kind and gameweek number."""
    return with_file_info(lines.select("file_path").distinct())


def discover_gameweeks(lines: DataFrame) -> DataFrame:
    """Single-gameweek files per league and season, even those holding only a header."""
    return (
        file_catalog(lines)
        .filter(F.col("kind") == "gameweek")
        .select("league", "season", F.col("file_gw").alias("gameweek"), "file_path")
    )


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header column names, in file order."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_path", F.transform(split_fields("line"), unquote).alias("header")
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Distinct (file, column name) pairs; GW counts as present in every gameweek file."""
    catalog = file_catalog(lines)
    named = headers(lines).select("file_path", F.explode("header").alias("column_name"))
    gw_files = catalog.filter(F.col("kind") == "gameweek").select("file_path", F.lit("GW").alias("column_name"))
    return named.filter(F.col("column_name").isNotNull()).unionByName(gw_files).distinct()


def common_columns(lines: DataFrame) -> DataFrame:
    """Per header column: how many files carry it, of how many, and whether it survives the union."""
    total = lines.select(F.count_distinct("file_path")).first()[0]
    per_column = header_columns(lines).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files_with_column")
    )
    return per_column.select(
        "column_name",
        "files_with_column",
        F.lit(total).cast("bigint").alias("total_files"),
        (F.col("files_with_column") == F.lit(total)).alias("kept"),
    )


def kept_columns(lines: DataFrame) -> list[str]:
    """Names of the columns present in every file, in load order.

    One small job: the distinct header variants with their file counts, plus
    the total number of files, are collected; headers are few.
    """
    variants = (
        with_file_info(headers(lines))
        .groupBy("header", "kind")
        .agg(F.count(F.lit(1)).alias("files"))
        .select("header", "kind", "files")
    )
    total = lines.agg(F.count_distinct("file_path").alias("files")).select(
        F.lit(None).cast("array<string>").alias("header"), F.lit(None).cast("string").alias("kind"), "files"
    )
    rows = variants.unionByName(total).collect()
    total_files = sum(r["files"] for r in rows if r["header"] is None)
    present: dict[str, int] = {}
    for r in rows:
        if r["header"] is None:
            continue
        names = {c for c in r["header"] if c is not None} | ({"GW"} if r["kind"] == "gameweek" else set())
        for c in names:
            present[c] = present.get(c, 0) + r["files"]
    kept = {c for c, n in present.items() if n == total_files}
    known = [c for c in FEED_TYPES if c in kept and c != "GW"]
    extra = sorted(c for c in kept if c not in FEED_TYPES)
    return known + extra + (["GW"] if "GW" in kept else [])


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw fields, header, and both field counts."""
    data = lines.filter(F.col("line_no") > 1).select(
        "file_path", "line_no", "line", split_fields("line").alias("fields")
    )
    return data.join(broadcast_if_small(headers(lines)), on="file_path", how="inner").select(
        "*",
        F.size("header").alias("header_fields"),
        F.greatest(F.size("fields"), F.lit(1)).alias("line_fields"),
    )


def bad_feed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's: dropped if longer, padded if shorter."""
    parsed = parsed_lines(lines)
    return parsed.filter(F.col("line_fields") != F.col("header_fields")).select(
        "file_path",
        "line_no",
        F.col("header_fields").cast("bigint").alias("header_fields"),
        F.col("line_fields").cast("bigint").alias("line_fields"),
        F.when(F.col("line_fields") > F.col("header_fields"), "dropped").otherwise("padded").alias("action"),
        "line",
    )


def file_layouts(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per file: kind, stamps and the 1-based position of each wanted column in its header (0 if absent).

    Positions are looked up once per file rather than once per line.
    """
    return with_file_info(headers(lines)).select(
        "file_path",
        "league",
        "season",
        "kind",
        "file_gw",
        F.size("header").alias("header_fields"),
        *[F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"_pos_{i}") for i, c in enumerate(columns)],
    )


def typed_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Kept data lines as typed rows stamped with league, season, kind and file gameweek."""
    # Unquoting the whole array once keeps each column's expression small, so the
    # generated code for a wide feed stays compact.
    data = spread(lines.filter(F.col("line_no") > 1)).select(
        "file_path", F.transform(split_fields("line"), unquote).alias("fields")
    )
    rows = (
        data.join(broadcast_if_small(file_layouts(lines, columns)), on="file_path", how="inner")
        .filter(F.col("kind") != "other")
        .filter(F.greatest(F.size("fields"), F.lit(1)) <= F.col("header_fields"))
    )
    out = []
    for i, c in enumerate(columns):
        raw = F.get(F.col("fields"), F.col(f"_pos_{i}") - 1)
        value = raw.try_cast(FEED_TYPES.get(c, "string"))
        if c == "GW":
            value = F.when(F.col("kind") == "gameweek", F.col("file_gw")).otherwise(value)
        out.append(value.alias(c))
    return rows.select(*out, "season", "league", "kind", "file_gw", "file_path")


def reconstruct_seasons(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rebuild each league-season folder from its merged file and gameweek files.

    A folder with only a merged file is taken whole.  A folder with gameweek
    files takes the merged rows plus the gameweek files whose number is absent
    from the merged GW values, then keeps the first row per (name, GW):
    merged rows first, then kickoff time, fixture and element, NULLs last.

    Both steps are windows: one over (league, season, GW) and one over
    (league, season, GW, name).  The second's keys contain the first's, so
    the rows are parsed once and shuffled once.
    """
    folder = ["league", "season"]
    # One row per folder that holds gameweek files, even header-only ones.
    gw_folders = catalog.filter(F.col("kind") == "gameweek").select(*folder).distinct()
    gw_folders = gw_folders.withColumn("_has_gw", F.lit(True))
    by_gameweek = Window.partitionBy(*folder, "GW")
    merged_here = F.max((F.col("kind") == "merged").cast("int")).over(by_gameweek)
    ties = [c for c in rows.columns if c not in ("kind",)]
    order = [(F.col("kind") != "merged").asc()] + [F.col(c).asc_nulls_last() for c in ("kickoff_time", "fixture", "element") if c in rows.columns]
    order += [F.col(c).asc_nulls_last() for c in ties]
    first = F.row_number().over(Window.partitionBy(*folder, "GW", "name").orderBy(*order))
    flagged = rows.join(gw_folders, on=folder, how="left").select("*", merged_here.alias("_merged_here"))
    kept = flagged.filter((F.col("kind") == "merged") | (F.col("_merged_here") == 0))
    ranked = kept.select("*", first.alias("_rank"))
    return ranked.filter(F.col("_has_gw").isNull() | (F.col("_rank") == 1)).drop("_has_gw", "_merged_here", "_rank")


def missing_gameweeks(lines: DataFrame) -> DataFrame:
    """Gameweek files whose number is absent from their folder's merged file."""
    rows = typed_rows(lines, ["GW"])
    merged_gws = (
        rows.filter((F.col("kind") == "merged") & F.col("GW").isNotNull())
        .select("league", "season", F.col("GW").alias("gameweek"))
        .distinct()
    )
    catalog = file_catalog(lines)
    with_merged = catalog.filter(F.col("kind") == "merged").select("league", "season").distinct()
    return (
        discover_gameweeks(lines)
        .join(with_merged, on=["league", "season"], how="left_semi")
        .join(merged_gws, on=["league", "season", "gameweek"], how="left_anti")
    )


def load_history(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The loaded gameweek table: kept columns, then season and league."""
    cols = columns or kept_columns(lines)
    rebuilt = reconstruct_seasons(typed_rows(lines, cols), file_catalog(lines))
    return rebuilt.select(*cols, "season", "league")


def write_loaded_table(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store a loaded table with one folder per season and league.

    ``dynamic`` replaces only the season-league folders present in ``df``;
    otherwise the whole table is replaced.
    """
    (
        df.sortWithinPartitions("GW", "team", "name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("season", "league")
        .parquet(path)
    )


def read_loaded_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns, F.col("season").cast("string"), F.col("league").cast("string"))


def quarantine_bad_lines(lines: DataFrame, path: str) -> None:
    """Write the lines that do not match their header apart from the loaded table."""
    bad_feed_lines(lines).write.mode("overwrite").parquet(path)


def run_load(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed, replace the stored table at ``out`` and return it with its load summary."""
    cols = kept_columns(lines)
    write_loaded_table(load_history(lines, cols), out)
    quarantine_bad_lines(lines, f"{out}_quarantine")
    stored = read_loaded_table(spark, out, cols)
    summary = load_summary(stored)
    log.info("loaded %s", summary.first().asDict())
    return stored, summary


def run_discover_gameweeks(spark: SparkSession, tables: str) -> DataFrame:
    return discover_gameweeks(read_feed_lines(spark, tables))


def run_missing_gameweeks(spark: SparkSession, tables: str) -> DataFrame:
    return missing_gameweeks(read_feed_lines(spark, tables))


def run_bad_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_feed_lines(spark, tables)
    folder = fresh_folder(spark, "feed_quarantine")
    quarantine_bad_lines(lines, folder)
    return spark.read.parquet(folder)


def run_common_columns(spark: SparkSession, tables: str) -> DataFrame:
    return common_columns(read_feed_lines(spark, tables))


def run_load_history(spark: SparkSession, tables: str) -> DataFrame:
    stored, _ = run_load(spark, read_feed_lines(spark, tables), fresh_folder(spark, "loaded_gameweeks"))
    return stored
