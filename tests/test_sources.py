import pytest

from pacewatch.sources.jdbc import jdbc_scan


def test_partitioned_jdbc_read_needs_bounds(spark):
    # The URL is made up for the test; the check fails before any connection is tried.
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:postgresql://db.example.invalid/warehouse", "SELECT 1 AS x",
                  partition_column="x", lower_bound=0)
