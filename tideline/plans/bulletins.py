"""Jobs that extract bulletin records from layout material (word boxes, table cells).

Text path: words -> lines -> metadata, boilerplate flags, merged wrapped rows,
basin headings -> level records (page 1), rainfall pairs (page 2) and raw page
lines (later pages).  Table path: cells -> raw reading records.  OCR path:
boxes -> lines -> loose level records.  All paths meet in the raw reading layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import bulletins as bt, layout
from tideline.session import workspace
from tideline.sources.tables import read_table


def _words(spark, root):
    return read_table(spark, root, "word_boxes")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark)
    return ws.materialize(("text_lines", root), lambda: layout.words_to_lines(_words(spark, root)), "text_lines")


def ocr_lines(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark)
    return ws.materialize(("ocr_lines", root), lambda: layout.ocr_boxes_to_lines(_words(spark, root)), "ocr_lines")


def _dictionary(spark, root):
    g = read_table(spark, root, "gauge_stations")
    return g.select("station").distinct(), g.select("basin").distinct()


def words_to_lines(spark: SparkSession, root: str) -> DataFrame:
    return text_lines(spark, root)


def ocr_boxes_to_lines(spark: SparkSession, root: str) -> DataFrame:
    return ocr_lines(spark, root)


def report_meta(spark: SparkSession, root: str) -> DataFrame:
    return layout.report_meta(text_lines(spark, root).unionByName(ocr_lines(spark, root)))


def flag_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    return layout.flag_boilerplate(text_lines(spark, root)).select("source", "page", "line_no", "is_boilerplate")


def _merged(spark, root):
    return layout.merge_wrapped_lines(layout.flag_boilerplate(text_lines(spark, root)))


def merge_wrapped_lines(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).select("source", "page", "line_no", "text")


def _headed(spark, root):
    ws = workspace(spark)
    return ws.materialize(("headed", root),
                          lambda: layout.carry_basin_heading(_merged(spark, root).filter(~F.col("is_boilerplate"))),
                          "headed_lines")


def carry_basin_heading(spark: SparkSession, root: str) -> DataFrame:
    return _headed(spark, root)


def _level_records(spark, root):
    stations, basins = _dictionary(spark, root)
    return bt.extract_level_records(_headed(spark, root), stations, basins)


def extract_level_records(spark: SparkSession, root: str) -> DataFrame:
    return _level_records(spark, root)


def match_station_suffix(spark: SparkSession, root: str) -> DataFrame:
    stations, basins = _dictionary(spark, root)
    parsed = bt.parse_level_lines(_headed(spark, root).filter(F.col("page") == 1)).filter("matched")
    return bt.match_station_suffix(parsed, stations, basins)


def infer_basin_prefix(spark: SparkSession, root: str) -> DataFrame:
    _, basins = _dictionary(spark, root)
    parsed = bt.parse_level_lines(_headed(spark, root).filter(F.col("page") == 1)).filter("matched")
    return bt.infer_basin_prefix(parsed, basins).select("source", "line_no", "river_basin")


def extract_rainfall_pairs(spark: SparkSession, root: str) -> DataFrame:
    return bt.extract_rainfall_pairs(text_lines(spark, root))


def extract_table_bulletins(spark: SparkSession, root: str) -> DataFrame:
    cells = read_table(spark, root, "table_cells")
    rec = bt.extract_table_records(cells, report_meta(spark, root))
    return rec.select("source", "page", "table_no", "row_no", *bt.TABLE_FIELDS)


def conform_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    cells = read_table(spark, root, "table_cells")
    tables = bt.extract_table_records(cells, report_meta(spark, root))
    return bt.conform_raw_readings(read_table(spark, root, "bulletin_rows"), read_table(spark, root, "sheet_rows"), tables)


def _text_records(spark, root):
    lines = text_lines(spark, root)
    levels = _level_records(spark, root).withColumn("page_number", F.lit(1))
    rain = bt.extract_rainfall_pairs(lines).withColumn("page_number", F.lit(2))
    later = lines.filter(F.col("page") >= 3).select(
        "source", "line_no", F.lit("raw_page_line").alias("record_type"), F.col("text").alias("raw_text"),
        F.col("page").alias("page_number"))
    recs = levels.unionByName(rain, allowMissingColumns=True).unionByName(later, allowMissingColumns=True)
    meta = report_meta(spark, root)
    return recs.join(meta, "source", "left")


def extract_text_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """Level, rainfall and raw-line records of text bulletins with report metadata and
    URL, listing title, date and time where the catalog names the report.  A PDF report
    of which no line could be read gives one ``error`` record."""
    from tideline.plans import catalog
    recs = _text_records(spark, root)
    cat = catalog.catalog_by_key(spark, root)
    failed = _reports(spark, root).filter(~F.col("is_read")).drop("is_read").withColumns(
        {"record_type": F.lit("error"), "raw_text": F.lit("no line of text found")})
    return (recs.join(cat, recs["source"] == cat["file_key"], "left").drop("file_key")
            .unionByName(failed, allowMissingColumns=True))


def _reports(spark, root):
    """PDF reports that are listed or have words, with their listing and whether a line was read."""
    from tideline.plans import catalog
    cat = catalog.catalog_by_key(spark, root).withColumnRenamed("file_key", "source")
    names = cat.select("source").union(_words(spark, root).select("source")).distinct().filter(F.col("source").endswith(".pdf"))
    read = text_lines(spark, root).select("source", F.lit(True).alias("is_read")).distinct()
    return (names.join(cat, "source", "left").join(read, "source", "left")
            .withColumn("is_read", F.coalesce("is_read", F.lit(False))))


def extraction_log(spark: SparkSession, root: str) -> DataFrame:
    """What each PDF report yielded: one row per report with its outcome and record counts.

    The extracted records, with one ``error`` record for each failed report, are written as a table.
    """
    records = workspace(spark).materialize(("text_records", root), lambda: extract_text_bulletins(spark, root), "text_records")
    later = layout.flag_boilerplate(text_lines(spark, root)).filter((F.col("page") > 2) & ~F.col("is_boilerplate"))
    kinds = {"n_level": "water_level", "n_level_raw": "water_level_raw", "n_rainfall": "rainfall",
             "n_rainfall_raw": "rainfall_raw", "n_page_lines": "page_line"}
    counts = (records.select("source", "record_type").union(later.select("source", F.lit("page_line")))
              .groupBy("source").agg(*[F.count_if(F.col("record_type") == kind).alias(name) for name, kind in kinds.items()]))
    return _reports(spark, root).join(counts, "source", "left").select(
        "source", "url", F.col("list_title").alias("title"), F.when(F.col("is_read"), "read").otherwise("error").alias("outcome"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in kinds])


def extract_ocr_bulletins(spark: SparkSession, root: str) -> DataFrame:
    return bt.extract_ocr_records(ocr_lines(spark, root), report_meta(spark, root))


def prefer_text_records(spark: SparkSession, root: str) -> DataFrame:
    return bt.prefer_text_records(_text_records(spark, root), extract_ocr_bulletins(spark, root))


_TABLE_FIELDS = ["river_basin", "river", "station", "unit", "alert_level", "minor_flood", "major_flood",
                 "water_level_prev", "water_level_now", "remarks", "flow_trend", "rainfall"]

EXTRACT_TABLE_BULLETINS_SQL = """
WITH t AS (
  SELECT source, page, table_no, row_no,
         list_transform(cells, lambda c: regexp_replace(c, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS c
  FROM table_cells)
SELECT source, page, table_no, row_no, """ + ", ".join(
    f"nullif(c[{i + 1}], '') AS {name}" for i, name in enumerate(_TABLE_FIELDS)) + """
FROM t
WHERE len(c) >= 10 AND (list_contains(c, 'm') OR list_contains(c, 'ft')) AND lower(c[5]) IS DISTINCT FROM 'alert'
"""

CONFORM_RAW_READINGS_SQL = """
WITH tb AS (""" + EXTRACT_TABLE_BULLETINS_SQL + """)
SELECT 'bulletin' AS origin, seq AS origin_id, date, time, river_basin, river, station, unit, alert_level,
       minor_flood, major_flood, water_level_prev, water_level_now, remarks, flow_trend, rainfall, source
FROM bulletin_rows
UNION ALL
SELECT 'sheet', row_id, NULL, NULL, NULL, river, station, NULL, NULL, NULL, NULL, NULL, level, NULL, NULL, NULL, source
FROM sheet_rows
UNION ALL
SELECT 'table', NULL, NULL, NULL, river_basin, river, station, unit, alert_level, minor_flood, major_flood,
       water_level_prev, water_level_now, remarks, flow_trend, rainfall, source
FROM tb
"""
