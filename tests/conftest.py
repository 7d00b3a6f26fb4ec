import hashlib
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from faultline import schemas


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("faultline-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="faultline-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def sha(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def frame(spark, rows, name):
    schema = schemas.TABLES[name]
    return spark.createDataFrame(rows, schema)
