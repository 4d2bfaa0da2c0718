"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; tests that read tables need it set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from registrum.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("registrum-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def write_tables(spark, tmp_path):
    """Write small source tables built by a test; tables not given are written empty.

    Rows are dicts of the columns that matter to the test; the rest take the
    declared type with NULL (or a neutral default for columns the sources
    promise to fill).
    """
    import datetime as dt

    from registrum.sources.schemas import SOURCES, reading_schema

    defaults = {
        "lds_start_date_time": dt.datetime(2026, 1, 1), "date_recorded": dt.datetime(2026, 1, 1),
        "is_dummy_patient": False, "registered_practice_code": "P1",
        "episode_type_source_code": "Regular", "organisation_code_publisher": "P1",
        "cluster_description": "x", "code_description": "x", "source": "national", "bnf_name": "x",
    }

    def write(tables: dict) -> str:
        folder = tmp_path / "tables"
        for name, schema in SOURCES.items():
            rows = tables.get(name, [])
            full = []
            for i, r in enumerate(rows):
                row = []
                for f in schema.fields:
                    if f.name in r:
                        row.append(r[f.name])
                    elif f.name in defaults:
                        row.append(defaults[f.name])
                    elif f.name == "id":
                        row.append(f"{name}-{i}")
                    else:
                        row.append(None)
                full.append(tuple(row))
            spark.createDataFrame(full, reading_schema(schema)).write.parquet(
                str(folder / f"{name}.parquet"))
        return str(folder)

    return write
