import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tillscope.operators.joins import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose hidden time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it saves.
    # Checksum and _SUCCESS files are also disabled to reduce per-job overhead.
    jvm_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillscope-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", f"{temp_dir}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: sample data at three scale factors, plus edge-case and empty tables."""
    paths = {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    paths["awkward"] = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    paths["empty"] = write_empty_tables(tmp_path_factory.mktemp("empty"))
    return paths


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting):
    """Force the large-table code paths on small inputs: key salting, shuffle joins and uncoalesced partitions."""
    setting(HOT_KEY_ROWS_SETTING, "3")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
