"""Upload audits, subgroup scans, retraining experiments and large category dictionaries."""

from __future__ import annotations

import csv
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from equiaudit.ml.features import TablePrep
from equiaudit.operators.subgroups import compounded_gaps
from equiaudit.plans import upload_audit
from equiaudit.sources.raw_text import CSV_NULL_TOKENS


def _expected_audit(file, lines):
    """Rows, bad lines, SPD size, DI, MI and IFS of one file, line by line."""
    headers = sorted((r.line_id, r.text) for r in lines if r.line_no == 1)
    names = [n.strip().lower() for n in next(csv.reader([headers[0][1]], skipinitialspace=True))] if headers else []
    wanted = [c.strip().lower() for c in (file.target, *file.sensitive)]
    if not set(wanted) <= set(names):
        return (None,) * 6
    bad, cells = 0, Counter()
    for r in lines:
        if r.line_id == headers[0][0] or not r.text.strip(" ") or r.text.strip(" ") == headers[0][1].strip(" "):
            continue
        values = [None if v.strip() in CSV_NULL_TOKENS else v.strip() for v in next(csv.reader([r.text], skipinitialspace=True))]
        if len(values) != len(names):
            bad += 1
            continue
        target, *group = [values[names.index(c)] for c in wanted]
        if target is not None:
            cells[tuple(group), int(target == file.positive_label)] += 1
    n, size, pos = sum(cells.values()), Counter(), Counter()
    for (g, y), k in cells.items():
        size[g] += k
        pos[g] += k * y

    def pairs(groups, rest):
        total, hits = sum(size[g] for g in rest), sum(pos[g] for g in rest)
        return [(g, pos[g] / size[g], (hits - pos[g]) / (total - size[g])) for g in groups]

    large = [g for g in size if size[g] >= 20]
    gaps = pairs(large, large) if len(large) > 1 else []
    ys = Counter({y: sum(k for (_, z), k in cells.items() if z == y) for y in (0, 1)})
    valid = [g for g in size if size[g] >= 10]
    return (n, bad, max((abs(q - p) for _, p, q in gaps), default=None), min((p / q for _, p, q in gaps if q), default=None),
            sum(k / n * math.log(k * n / (size[g] * ys[y])) for (g, y), k in cells.items()) if n else None,
            1 - sum(size[g] / n * abs(p - q) for g, p, q in pairs(valid, size)) if len(valid) > 1 else None)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_upload_audit_against_line_by_line(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    rows = upload_audit.audit_uploads(spark, data_dir, str(tmp_path)).collect()
    lines = {}
    for r in spark.read.parquet(f"{data_dir}/upload_lines.parquet").collect():
        lines.setdefault(r.file_name, []).append(r)
    files = {r.file_name: r for r in spark.read.parquet(f"{data_dir}/upload_files.parquet").collect()}
    assert {r.file_name for r in rows} == set(files)
    for r in rows:
        expected = _expected_audit(files[r.file_name], lines.get(r.file_name, []))
        got = (r.n_rows, r.n_bad, None if r.spd is None else abs(r.spd), r.di, r.mi, r.ifs)
        assert got == tuple(x if x is None else pytest.approx(x, abs=1e-9) for x in expected), r.file_name
    warned = spark.read.parquet(f"{tmp_path}/warnings").count()
    assert warned == sum((r.spd is None) + (r.di is None) for r in rows)


def test_compounded_gaps_against_brute_force(spark):
    cells = [("f", "x", "p", 30, 3), ("f", "x", "q", 25, 10), ("f", "y", "p", 40, 20), ("m", "x", "p", 50, 25),
             ("m", "y", "q", 60, 40), ("m", "y", "p", 5, 5), ("f", "y", "q", 19, 0)]
    data = [(a, b, c, int(i < pos)) for a, b, c, n, pos in cells for i in range(n)]
    names = ("a", "b", "c")
    got = {(r.attributes, r.a, r.b, r.c): r for r in compounded_gaps(
        spark.createDataFrame(data, "a string, b string, c string, y int"), names, "y", 20).collect()}
    ratio = {}
    for subset in (s for k in (1, 2, 3) for s in combinations(range(3), k)):
        groups = {}
        for row in data:
            groups.setdefault(tuple(row[i] if i in subset else None for i in range(3)), []).append(row[3])
        groups = {g: ys for g, ys in groups.items() if len(ys) >= 20}
        for g, ys in groups.items():
            rest = [y for h, other in groups.items() if h != g for y in other]
            ratio[(",".join(names[i] for i in subset), *g)] = (sum(ys) / len(ys)) / (sum(rest) / len(rest)) if sum(rest) else None
    assert set(got) == set(ratio)
    for key, r in got.items():
        broader = [v for k, v in ratio.items() if k != key and v is not None and all(x in (None, y) for x, y in zip(k[1:], key[1:]))]
        assert r.ratio == pytest.approx(ratio[key]) and r.broader_ratio == (pytest.approx(min(broader)) if broader else None)
        assert r.flagged == (r.ratio < 0.8) and r.compounded == (r.flagged and bool(broader) and r.ratio < min(broader) - 1e-12)


def test_preparation_of_many_categories(spark, tmp_path):
    rows = spark.range(20_000).select(F.format_string("v%05d", "id").alias("name"), F.format_string("k%d", F.col("id") % 3).alias("kind"), "id")
    model = TablePrep(textCols=["kind", "name"], scale=False).fit(rows)
    assert model.statistics()["codes"] == {"kind": ["k0", "k1", "k2"]}
    PipelineModel([model]).write().overwrite().save(str(tmp_path / "first"))
    (tmp_path / "first").rename(tmp_path / "moved")
    loaded = PipelineModel.load(str(tmp_path / "moved"))
    loaded.write().save(str(tmp_path / "again"))
    for m in (model, loaded, PipelineModel.load(str(tmp_path / "again"))):
        coded = m.transform(rows.union(spark.createDataFrame([("new", "new", -1)], "name string, kind string, id long")))
        assert coded.where((F.col("name") != F.col("id")) | (F.col("kind") != F.greatest(F.lit(-1), F.col("id") % 3))).count() == 0
        assert coded.count() == 20_001
