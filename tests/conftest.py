import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokecast.jobs.training import train_on_all
from spokecast.session import build_session
from spokecast.settings import Settings
from spokecast.sources.tables import rental_history
from spokecast.storage.database import Database
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("spokecast tests", "OFF", conf)


@pytest.fixture(scope="session")
def data_folder():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return folder


@pytest.fixture(scope="session")
def small_tables(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_rows_by_table()
    )


@pytest.fixture(scope="module")
def run_ahead(spark):
    """Yield a function that runs queries concurrently and returns a blocking result getter.

    On small tables, a single query uses little more than one core.
    """
    pool = ThreadPoolExecutor(4)

    def run_query(query, folder):
        result = query(spark, folder)
        return spark.createDataFrame(result.toArrow(), result.schema)

    def submit_queries(queries, folder):
        futures = {query: pool.submit(run_query, query, folder) for query in queries}
        return lambda query: futures[query].result()

    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark, tmp_path):
    return Settings(spark, str(tmp_path / "home"))


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path / "database"))


@pytest.fixture(scope="session")
def linear_model_path(spark, small_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    settings = Settings(spark, path, model_path=path)
    train_on_all(rental_history(spark, small_tables), settings, "linear")
    return path


@pytest.fixture
def serving(spark, tmp_path, linear_model_path, database):
    """Return settings with a saved linear model and an empty database."""
    return Settings(
        spark, str(tmp_path / "home"), model_path=linear_model_path, database=database
    )
