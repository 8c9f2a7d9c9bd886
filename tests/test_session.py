import tempfile

from gridweather.session import recommended_conf, shuffle_partitions


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions(0, 8) == 16
    assert shuffle_partitions(100 * 1024 ** 4, 8) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    conf = recommended_conf(10 * 1024 ** 3, 64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "128"
