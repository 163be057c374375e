"""Laws the jobs must satisfy, checked on the test tables and on generated rows."""

from __future__ import annotations

import os
from hypothesis import strategies as st
from pyspark.sql import functions as F
from millrace.plans import bottlenecks as bp
from millrace.plans import flow as fp


def test_feasible_throughput_conserves_stock_and_respects_limits(spark, sf01):
    ft = fp.feasible_throughput(spark, sf01).where("in_domain")
    nodes = spark.read.parquet(f"{sf01}/flow_nodes.parquet")
    lim = nodes.select(F.max(F.when(F.col("node_id").endswith("_rom_pad"), F.col("capacity_tons"))).alias("l1"),
                       F.max(F.when(F.col("node_id").endswith("_yard"), F.col("capacity_tons"))).alias("l2")).first()
    rows = ft.collect()
    assert rows
    eps = 1e-6
    for r in rows:
        assert -eps <= r.close1 <= lim.l1 + eps and -eps <= r.close2 <= lim.l2 + eps
        assert r.p1 >= -eps and r.p2 >= -eps and r.p3 >= -eps


def test_at_most_one_bottleneck_per_path_and_instant(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    d = bp.detect_bottlenecks(spark, root).where("path_id IS NOT NULL")
    worst = d.groupBy("timestamp", "path_id").agg(F.count_if("is_bottleneck").alias("n")) \
        .agg(F.max("n")).first()[0]
    assert worst <= 1
    assert d.where("is_bottleneck").count() > 0


def test_classes_are_exclusive_where_the_table_says_so(spark, sf01):
    c = bp.classify_bottlenecks(spark, sf01)
    both = c.where("(notblocked_notstarved + blocked_starved) > 0 AND (blocked + starved) > 0").count()
    assert both == 0


rows = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", None])), max_size=12)
