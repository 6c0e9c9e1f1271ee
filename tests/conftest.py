import datetime as dt
import os

import pytest

from keelson.session import build_session

TABLES = [
    "forum_users",
    "keyed_user_lines",
    "keyed_comment_lines",
    "forum_comments",
    "post_dump",
    "access_log",
    "service_log",
    "publication_lines",
    "library_export_lines",
    "pub_records_xml",
    "daily_prices",
    "word_list",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="keelson-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf001):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
