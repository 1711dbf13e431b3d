import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from glycolens.session import build_session

TABLES = ["readings", "payloads", "profiles", "meals", "doses", "states", "routes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="glycolens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="glycolens-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from '{path}'")
    return con


def _text(v):
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([_text(x) for x in v])
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float) and v == 0:
        v = 0.0  # -0.0 and 0.0 are the same number
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64").astype("Int64").where(s.notna())
        elif s.dtype == object or pd.api.types.is_bool_dtype(s):
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                df[c] = pd.to_datetime(s).astype("datetime64[us]").astype("int64").astype("Int64").where(s.notna())
            else:
                df[c] = s.astype(object).map(_text)
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6):
    """Same rows as a multiset, comparing numbers with a relative tolerance."""
    cols = list(expected.columns)
    a = _normalise(actual[cols])
    b = _normalise(expected[cols])
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    # Rows are ordered by every column; floats by a rounded copy, so that
    # values within the tolerance sort alike.
    floats = [c for c in cols if pd.api.types.is_float_dtype(b[c])]
    key = [c for c in cols if c not in floats] + [f"_sort_{c}" for c in floats]
    for df in (a, b):
        for c in floats:
            df[f"_sort_{c}"] = df[c].astype("float64").round(6)
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xx = x.astype("float64").to_numpy()
            yy = y.astype("float64").to_numpy()
            both_nan = pd.isna(xx) & pd.isna(yy)
            close = abs(xx - yy) <= rel * (1 + abs(yy))
            bad = ~(both_nan | close)
            assert not bad.any(), f"column {c}: {list(zip(xx[bad][:5], yy[bad][:5]))}"
        else:
            same = (x.astype(object) == y.astype(object)) | (x.isna() & y.isna())
            assert same.all(), f"column {c}: {list(zip(x[~same][:5], y[~same][:5]))}"
