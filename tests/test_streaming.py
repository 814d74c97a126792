"""Streaming jobs: publish the tables as files in two stages and compare the final state."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pitchside.streaming import ingest


def publish(table: pa.Table, order, folder: str, parts: range, n_parts: int = 4):
    """Write the rows as ``n_parts`` files cut by ``order``; only the given parts are published."""
    os.makedirs(folder, exist_ok=True)
    key = pd.Series(order if not isinstance(order, str) else table.column(order).to_pandas())
    cut = pd.cut(key.rank(method="dense"), n_parts, labels=False).to_numpy()
    for k in parts:
        pq.write_table(table.filter(pa.array(cut == k)), os.path.join(folder, f"part-{k:03d}.parquet"))


def staged_run(run, tables, name, order, tmp_path):
    source = str(tmp_path / "published")
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    publish(table, order, source, range(0, 2))
    run(source)
    publish(table, order, source, range(2, 4))
    return run(source)


def test_ingest_leaves_out_a_copy_in_a_later_file(spark, tiny, tmp_path):
    source, folder = str(tmp_path / "published"), str(tmp_path / "job")
    table = pq.read_table(os.path.join(tiny, "player_gameweeks.parquet"))
    os.makedirs(source)
    pq.write_table(table, f"{source}/first.parquet")
    stored = ingest.ingest_gameweeks(spark, source, folder).count()
    pq.write_table(table.slice(0, 50), f"{source}/second.parquet")
    assert ingest.ingest_gameweeks(spark, source, folder).count() == stored
