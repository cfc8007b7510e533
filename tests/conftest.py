from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import sample_data_dir
from tripmart.session import create_small_df, get_or_create_session
from tripmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Shared Spark session. Deliberately uses a DST time zone, since results must be time zone independent."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the smallest sample dataset and the edge-case tables."""
    return (
        sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue("odd_folder")
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        return create_small_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df
