import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import sample_dir, write_tables
from vigia.session import build_session
from vigia.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a time zone with DST to expose any logic that is not pure wall-clock arithmetic.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Disable partition coalescing and broadcast joins so that small data is shuffled as it would be on a cluster."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr("vigia.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given rows as input tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
