import pytest

from patronage.operators import hot_keys, joins
from patronage.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        # The tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler only wastes CPU.
        patch.setenv(
            "_JAVA_OPTIONS",
            "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a small data directory of edge cases: nulls, duplicates, boundary timestamps and hot keys."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory in which every table is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small tables: disable broadcast joins and salt hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(hot_keys, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(hot_keys, "SMALLEST_LANE", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default settings and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
