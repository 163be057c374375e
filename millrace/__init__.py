"""Spark-native analytics for device telemetry and production value chains.

Sub-packages:

* ``sources``   - reading the input tables and landed files.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame building blocks (merges, joins,
  aggregates, windows, rule evaluation, graph walks).
* ``plans``     - named jobs that read tables from a folder and compose operators.
* ``streaming`` - incremental pipeline: landed files -> raw -> clean -> summary.
"""

__version__ = "0.1.0"
