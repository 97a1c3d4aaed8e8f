import pytest


@pytest.fixture
def many_partitions(set_conf):
    """Prevent AQE from coalescing a test's small shuffle partitions into one."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 7)
