"""Streams over the decision log: whole-stream results, batch sizes, restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from equiaudit.compare import diff_rows
from equiaudit.plans import streams_sql
from equiaudit.sources.tables import read_table
from equiaudit.streaming import decisions as stream
from tests.conftest import duck


def _arrival_chunks(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Split the stored log, in stored order, into chunk files in a fresh folder."""
    table = pq.read_table(os.path.join(data_dir, "decisions.parquet"))
    staging = tempfile.mkdtemp(prefix="log-chunks-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return staging, paths


def _release(paths: list[str], source: str) -> None:
    for p in paths:
        os.link(p, os.path.join(source, os.path.basename(p)))


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_dedup_resumes_without_loss_or_repeats(spark, mid_dir, files_per_trigger):
    schema = read_table(spark, mid_dir, "decisions").schema
    _, paths = _arrival_chunks(mid_dir, 6)
    source = tempfile.mkdtemp(prefix="log-source-")
    out = tempfile.mkdtemp(prefix="dedup-")
    _release(paths[:2], source)
    stream.deduplicate_log(spark, source, schema, out, files_per_trigger)
    _release(paths[2:], source)
    got = stream.deduplicate_log(spark, source, schema, out, files_per_trigger)
    expected = duck(mid_dir).execute(streams_sql.DEDUPLICATED_LOG).fetchall()
    assert not diff_rows([tuple(r) for r in got.collect()], expected)


def test_monitor_matches_the_table_at_rest(spark, mid_dir):
    schema = read_table(spark, mid_dir, "decisions").schema
    _, paths = _arrival_chunks(mid_dir, 5)
    source = tempfile.mkdtemp(prefix="log-source-")
    out = tempfile.mkdtemp(prefix="monitor-")
    apps = read_table(spark, mid_dir, "credit_applications")
    _release(paths[:3], source)
    stream.daily_decline_monitor(spark, source, schema, apps, out, files_per_trigger=1)
    _release(paths[3:], source)
    got = stream.daily_decline_monitor(spark, source, schema, apps, out, files_per_trigger=2)
    con = duck(mid_dir)
    expected = con.execute(streams_sql.DAILY_DECLINES).fetchall()
    assert got.columns == [c[0] for c in con.description]
    assert not diff_rows([tuple(r) for r in got.collect()], expected)
