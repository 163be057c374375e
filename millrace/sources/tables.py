"""Declared schemas of the input tables and a projecting table reader.

Every table is read with its declared schema, so no job depends on schema
inference, and with an optional column list so the Parquet scan reads only
the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("mac_address", T.StringType()),
    T.StructField("registration_timestamp", T.DoubleType()),
])

GYM_LOGINS = T.StructType([
    T.StructField("mac_address", T.StringType()),
    T.StructField("gym", T.LongType()),
    T.StructField("login", T.DoubleType()),
    T.StructField("logout", T.DoubleType()),
])

ENVELOPES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

DATE_LOOKUP = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("dayofweek", T.IntegerType()),
    T.StructField("dayofmonth", T.IntegerType()),
    T.StructField("dayofyear", T.IntegerType()),
    T.StructField("week_part", T.StringType()),
])

FLOW_NODES = T.StructType([
    T.StructField("node_id", T.StringType()),
    T.StructField("node_type", T.StringType()),
    T.StructField("use_case_id", T.StringType()),
    T.StructField("capacity_tons", T.DoubleType()),
])

FLOW_HISTORY = T.StructType([
    T.StructField("node_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

DAILY_FLOW = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("attr_name", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("attr_value", T.DoubleType()),
])

NODE_LINKS = T.StructType([
    T.StructField("use_case_id", T.StringType()),
    T.StructField("parent_node_id", T.StringType()),
    T.StructField("child_node_id", T.StringType()),
    T.StructField("is_parent_active", T.IntegerType()),
    T.StructField("is_child_active", T.IntegerType()),
    T.StructField("edge_seq", T.LongType()),
])

GRAPH_PATHS = T.StructType([
    T.StructField("path_id", T.StringType()),
    T.StructField("path_weight", T.DoubleType()),
    T.StructField("path_array", T.ArrayType(T.StringType())),
])

NODE_STATUS = T.StructType([
    T.StructField("node_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("is_starved", T.BooleanType()),
    T.StructField("is_blocked", T.BooleanType()),
    T.StructField("is_deferred_bottleneck", T.LongType()),
    T.StructField("chain_id", T.StringType()),
])

METRIC_READINGS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("metric_id", T.StringType()),
    T.StructField("metric_value", T.StringType()),
    T.StructField("seq", T.LongType()),
])

NODE_RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("evaluation_node", T.StringType()),
    T.StructField("metric_id", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
    T.StructField("truth_value", T.StringType()),
    T.StructField("rule_explanation", T.StringType()),
    T.StructField("short_rule_desc", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("active_window_start", T.TimestampType()),
    T.StructField("active_window_end", T.TimestampType()),
    T.StructField("rule_seq", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "registrations": REGISTRATIONS,
    "gym_logins": GYM_LOGINS,
    "envelopes": ENVELOPES,
    "date_lookup": DATE_LOOKUP,
    "flow_nodes": FLOW_NODES,
    "flow_history": FLOW_HISTORY,
    "daily_flow": DAILY_FLOW,
    "node_links": NODE_LINKS,
    "graph_paths": GRAPH_PATHS,
    "node_status": NODE_STATUS,
    "metric_readings": METRIC_READINGS,
    "node_rules": NODE_RULES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Batch read of a named table with its declared schema.

    ``columns`` projects early so the Parquet reader prunes the rest.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def scan_table(spark: SparkSession, source: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table by name, or a Parquet path when ``source`` contains a '/'."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(*columns) if columns else df
