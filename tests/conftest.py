import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelwright.operators.skew import MAX_GROUP_ROWS_SETTING
from reelwright.session import build_session, create_small_df
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.store import Store
from tests.builders import fill_defaults
from tests.plans import get_physical_plan

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def source_dir() -> str:
    """Return the directory of generated source tables. ``TEST_DATA_SET`` overrides the default, sf0.01."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def target_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def table(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a source table DataFrame from partial rows."""
    return lambda name, rows: create_small_df(
        spark, fill_defaults(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def make_source(spark, tmp_path) -> Callable[..., str]:
    """Write tables from partial rows to the test's source directory. Tables never specified are empty."""
    source_path = tmp_path / "source"
    source_path.mkdir()

    def write_tables(**tables: list[dict]) -> str:
        for name in SCHEMAS:
            path = source_path / f"{name}.parquet"
            if name in tables or not path.exists():
                write_rows(name, fill_defaults(name, tables.get(name, [])), path)
        return str(source_path)

    return write_tables


@pytest.fixture
def deliver(spark, tmp_path) -> Callable[..., str]:
    """Append a Parquet file of partial rows to each given table's directory and return the source directory."""
    source_path = tmp_path / "growing"
    row_counts = Counter()
    for name in SCHEMAS:
        (source_path / f"{name}.parquet").mkdir(parents=True)

    def append_batch(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            path = source_path / f"{name}.parquet" / f"from-{row_counts[name]}.parquet"
            write_rows(name, fill_defaults(name, rows, row_counts[name]), path)
            row_counts[name] += len(rows)
        return str(source_path)

    return append_batch


def write_rows(table_name: str, rows: list[dict], path: Path) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(DataType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Record the partitions read from each stored table during the test."""
    partitions = defaultdict(set)
    original_read_folders = Store.read_folders

    def spy_read_folders(store: Store, table: str, folders: list[str]) -> DataFrame:
        partitions[table].update(folder.rpartition("=")[2] for folder in folders)
        return original_read_folders(store, table, folders)

    monkeypatch.setattr(Store, "read_folders", spy_read_folders)
    return partitions


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def few_tasks(settings) -> None:
    """Reduce shuffle partitions: each streaming task has its own state store, which is slow for tiny inputs."""
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(params=["small groups", "hot groups"])
def any_group_size(request, settings) -> None:
    """Run a test twice: with defaults, and with groups of more than two rows split across uncoalesced partitions."""
    if request.param == "hot groups":
        settings(
            {
                MAX_GROUP_ROWS_SETTING: "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes to Parquet or checkpoints."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans
