"""Cost proxies: table footprints against file metadata, layer totals against a regrouping."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from loanlens.plans import metrics


def test_table_rows_match_file_metadata(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for r in metrics.table_footprint(spark, root).collect():
        meta = pq.ParquetFile(os.path.join(root, f"{r['table_name']}.parquet")).metadata
        assert r["row_count"] == meta.num_rows
        assert r["cell_count"] == r["row_count"] * r["column_count"]


def test_layer_totals_and_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    expected = defaultdict(lambda: [0, 0, 0])
    for r in metrics.table_footprint(spark, root).collect():
        e = expected[r["layer"]]
        e[0] += 1
        e[1] += r["row_count"]
        e[2] += r["cell_count"]
    actual = [tuple(r) for r in metrics.layer_footprint(spark, root).collect()]
    assert {a[0]: list(a[1:]) for a in actual} == dict(expected)
    cells = [a[3] for a in actual]
    assert cells == sorted(cells, reverse=True)
