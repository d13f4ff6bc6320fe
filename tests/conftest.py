import os
import uuid
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import build_session
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse
from tests.odd_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "orderloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog=False)


@pytest.fixture
def prefix() -> str:
    """Return a unique prefix that isolates each test's catalog namespaces."""
    return f"t{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def reads(monkeypatch: pytest.MonkeyPatch) -> dict[str, list[list[str]]]:
    """Record the partitions scanned by each read, keyed by table path. Skip reads with none."""
    reads_by_path = defaultdict(list)
    original_read = Table.read

    def spy_read(table, partitions=None):
        if partition_dirs := table.folders(partitions):
            reads_by_path[table.path].append(list(partition_dirs))
        return original_read(table, partition_dirs)

    monkeypatch.setattr(Table, "read", spy_read)
    return reads_by_path
