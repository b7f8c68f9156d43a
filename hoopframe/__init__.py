"""hoopframe: Spark jobs for two-sided match data such as basketball box scores.

The library turns raw team game logs, player box scores, player profiles and
team ratings into clean tables, per-game feature tables (pre-game form,
top-player attributes, season ratings, indicator encodings), feature
statistics, MLlib classifiers and result tables. Every function takes and
returns Spark DataFrames; nothing is gathered on the driver.
"""

__all__ = ["schemas", "session"]
