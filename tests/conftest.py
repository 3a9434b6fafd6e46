"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from assaylake.plans.lake import Lake
from assaylake.session import build_session, temporary_settings
from assaylake.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# Disable automatic broadcasts and partition coalescing so small inputs use large-data query plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tiny tables, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema or raw table name and rows, treating datetimes as UTC."""

    def create_df(schema: str, rows: list[tuple]) -> DataFrame:
        utc_rows = [
            tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
            for row in rows
        ]
        return spark.createDataFrame(utc_rows, SCHEMAS.get(schema, schema))

    return create_df


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def data_kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, data_kind, run_case) -> dict[str, Future]:
    """Run the module's `run_case` for each selected `case` on one dataset and return the futures.

    The edge-case dataset uses `LARGE_DATA_SETTINGS`. Cases run concurrently because jobs on tiny
    tables mostly wait for the scheduler.
    """
    data_dir = request.getfixturevalue(f"{data_kind}_dir")
    cases = {
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    }
    settings = LARGE_DATA_SETTINGS if data_kind == "odd" else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case, data_dir) for case in sorted(cases)}


@pytest.fixture(scope="session")
def database(spark):
    """Load a DataFrame as `clients` in a new in-memory Derby database and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )

    def load_clients(df: DataFrame) -> str:
        url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
        df.coalesce(1).write.jdbc(f"{url};create=true", "clients")
        return url

    return load_clients
