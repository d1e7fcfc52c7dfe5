"""tideline: Spark-native analytics for river-gauge and rainfall bulletins.

The library turns bulletin material (word boxes, table cells, spreadsheet rows and
raw bulletin readings) into typed, repaired per-station time series, derives
forecasting features, trains and scores MLlib forecasters, and audits the results.
Every operator is a ``DataFrame -> DataFrame`` function; the ``plans`` package
composes them into jobs that read and write tables.
"""

from tideline.session import Workspace, build_session, workspace

__all__ = ["Workspace", "build_session", "workspace"]
