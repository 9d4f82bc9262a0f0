"""Helpers for tests: tiny table folders and row comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

DUMP_SCHEMA = pa.schema([("record_id", pa.int64()), ("file_name", pa.string()), ("value", pa.string())])
SNAPSHOT_SCHEMA = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("value", pa.string())])


def tables_folder(**tables) -> str:
    """Write each ``name=(schema, rows)`` as ``<tmp>/<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="linkrank-tables-")
    for name, (schema, rows) in tables.items():
        cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def dump_folder(values, file_name="f0.txt") -> str:
    rows = [(i + 1, file_name, v) for i, v in enumerate(values)]
    return tables_folder(revision_dump=(DUMP_SCHEMA, rows))


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def as_map(rows, key, value):
    return {r[key]: r[value] for r in rows}
