import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from thermocline.session import build_session

TABLES = [
    "country_codes", "unit_factors", "panel_lines", "series_lines", "emission_facts",
    "feed_messages", "stations", "disaster_events",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="thermocline-test-")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_for(data_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
