import pytest

from modelyard.runtime.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Provide a shared SparkSession in a daylight saving time zone; results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which does not benefit the suite's thousands of short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
