import os

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_edge_case_tables
from wardlight.session import build_session
from wardlight.sources.code_book import read_code_book


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("wardlight-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def code_book(spark, tiny_dir):
    return read_code_book(spark, tiny_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the standard and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def delivery_folder(tiny_dir, tmp_path_factory):
    """Write each row of the smallest ``visit_files`` table as a CSV file and return the directory."""
    output_dir = tmp_path_factory.mktemp("deliveries")
    for row in pq.read_table(f"{tiny_dir}/visit_files.parquet").to_pylist():
        (output_dir / f"{row['file_id']}.csv").write_bytes(row["content"])
    return str(output_dir)
