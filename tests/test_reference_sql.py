"""Each query that has reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from railreach import jobs
from railreach.reference_sql import names, reference_sql
from railreach.tables import TABLES


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: hasattr(v, "year") and not isinstance(v, pd.Timestamp)).any():
            out[c] = pd.to_datetime(s)
    for c in columns:
        if pd.api.types.is_numeric_dtype(out[c]) and not pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
        elif out[c].dtype == object or pd.api.types.is_string_dtype(out[c]):
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    if any(pd.api.types.is_datetime64_any_dtype(out[c]) for c in columns):
        for c in columns:
            if pd.api.types.is_datetime64_any_dtype(out[c]):
                out[c] = out[c].astype("datetime64[us]")
    return out.sort_values(columns, na_position="last", kind="stable").reset_index(drop=True)


def _duck(root, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.execute(reference_sql(name)).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, folder, name):
    root = data_root / folder
    got = getattr(jobs, name)(spark, str(root)).toPandas()
    want = _duck(root, name)
    assert sorted(got.columns) == sorted(want.columns)
    columns = list(got.columns)
    got, want = _normalise(got, columns), _normalise(want, columns)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9)
