"""Readers and writers: declared-schema scans, CSV, partitioned and merged tables."""

from hoopframe.sources.tables import read_table
from hoopframe.sources.csv import read_csv, write_csv
from hoopframe.sources.sinks import merge_latest, write_partitioned

__all__ = ["read_table", "read_csv", "write_csv", "merge_latest", "write_partitioned"]
