import os
import tempfile

import pytest

from kiln.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables_01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="kiln-tests")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(table_dir: str, sql: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in os.listdir(table_dir):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(table_dir, f)}'")
        return con.execute(sql).fetchall()

    return run
