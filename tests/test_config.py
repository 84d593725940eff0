"""The recommended cluster settings are valid Spark options."""

from __future__ import annotations

from ridelake.config import cluster_conf


def test_cluster_conf_is_accepted_by_spark(spark):
    conf = cluster_conf(64)
    previous = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
            assert spark.conf.get(k) == v
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
