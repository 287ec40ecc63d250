from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from mealmill.session import settings
from mealmill.sources import stored
from tests import support


@pytest.fixture(scope="session", autouse=True)
def spark():
    return support.start_session()


@pytest.fixture
def table(spark):
    """Build an input table as a DataFrame: ``table("foods", rows)``."""
    return lambda name, rows: spark.createDataFrame(
        support.make_arrow_table(name, rows)
    )


@pytest.fixture
def data(tmp_path):
    """Write a new data directory and return its path: ``data(foods=rows)``."""
    counter = count()
    return lambda **tables: support.write_tables(
        tmp_path / f"data-{next(counter)}", **tables
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_on_cluster(spark):
    with settings(spark, support.CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame subsequently written as Parquet, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def stop_before_write(monkeypatch):
    """Make a job fail once, after writing the data files of its n-th commit but before publishing the manifest."""

    def inject_failure(commit_number: int) -> None:
        commit_counter = count(1)
        original_publish_text = stored.publish_text

        def publish_or_fail(spark, path, text):
            if "/replay/" not in path and next(commit_counter) == commit_number:
                raise support.Stopped
            original_publish_text(spark, path, text)

        monkeypatch.setattr(stored, "publish_text", publish_or_fail)

    return inject_failure
