"""Session sizing for large runs."""

from tidemark.session import MB, scale_settings


def test_partitions_grow_with_input():
    small = scale_settings(10 * MB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    hundred_tb = scale_settings(100 * 1024**4)
    assert int(hundred_tb["spark.sql.shuffle.partitions"]) == 409_600
    one_tb = scale_settings(1024**4)
    assert int(one_tb["spark.sql.shuffle.partitions"]) == 4096
    assert one_tb["spark.sql.adaptive.skewJoin.enabled"] == "true"
