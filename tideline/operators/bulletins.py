"""Bulletin records from page lines, table rows and spreadsheet rows.

Dictionary lookups that compare by prefix or suffix (station names, basin names)
are equi-joins: each text is exploded into its character suffixes or prefixes and
joined to the dictionary on equality, so no text is ever paired with every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import text as tx
from tideline.operators.layout import LEVEL_ROW
from tideline.sources.tables import RAW_READING_FIELDS

RB_CODE = r"\(RB\s?[0-9]+\)"
# Codes of the rainfall legend that are not station names.
RAINFALL_CODES = ["NA", "ND", "NR", "TR"]
RAIN_PAIR = r"(?<![A-Za-z])([A-Z][a-z]+(?: [A-Z][a-z]+)*) (-?[0-9]+(?:\.[0-9]+)?|NA)(?![0-9A-Za-z.])"


def _suffixes(text: F.Column) -> F.Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substring(text, i, 1 << 30))


def _prefixes(text: F.Column) -> F.Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substring(text, 1, i))


def longest_name_at_end(texts: DataFrame, text_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """For each distinct text, the longest name it ends with (case-sensitive), or NULL."""
    cands = texts.select(text_col).distinct().select(text_col, F.explode(_suffixes(F.col(text_col))).alias("_sfx"))
    hits = cands.join(names.select(F.col(name_col).alias("_sfx")).distinct(), "_sfx")
    best = hits.groupBy(text_col).agg(F.max_by("_sfx", F.length("_sfx")).alias("_match"))
    return texts.select(text_col).distinct().join(best, text_col, "left")


def names_at_start(texts: DataFrame, text_col: str, names: DataFrame, name_col: str, pick: str = "first") -> DataFrame:
    """For each distinct text, the name it starts with: the smallest name in
    ascending order (``pick='first'``) or the longest (``pick='longest'``)."""
    cands = texts.select(text_col).distinct().select(text_col, F.explode(_prefixes(F.col(text_col))).alias("_pfx"))
    hits = cands.join(names.select(F.col(name_col).alias("_pfx")).distinct(), "_pfx")
    chosen = F.min("_pfx") if pick == "first" else F.max_by("_pfx", F.length("_pfx"))
    best = hits.groupBy(text_col).agg(chosen.alias("_match"))
    return texts.select(text_col).distinct().join(best, text_col, "left")


def match_station_suffix(prefixes: DataFrame, stations: DataFrame, basins: DataFrame) -> DataFrame:
    """Split each level-row prefix into tributary and the longest known station
    ending it.  '(RB n)' codes are removed first; the remainder, less a leading
    basin name, is the tributary.  Without a match the prefix is the station.

    ``stations`` has ``station``; ``basins`` has ``basin``.
    """
    p = prefixes.select("prefix").distinct().withColumn(
        "_clean", F.trim(F.regexp_replace("prefix", RB_CODE, "")))
    st = longest_name_at_end(p, "_clean", stations, "station").withColumnRenamed("_match", "_station")
    d = p.join(st, "_clean", "left")
    rest = F.trim(F.expr("substring(_clean, 1, length(_clean) - length(_station))"))
    d = d.withColumn("_rest", F.when(F.col("_station").isNotNull(), rest))
    bs = names_at_start(d.filter(F.col("_rest").isNotNull()), "_rest", basins, "basin", pick="longest").withColumnRenamed("_match", "_basin")
    d = d.join(bs, "_rest", "left")
    trib = F.trim(F.when(F.col("_basin").isNotNull(), F.expr("substring(_rest, length(_basin) + 1)")).otherwise(F.col("_rest")))
    return d.select("prefix", F.coalesce(F.col("_station"), F.col("_clean")).alias("station"),
                    F.nullif(trib, F.lit("")).alias("tributary"))


def infer_basin_prefix(rows: DataFrame, basins: DataFrame) -> DataFrame:
    """``river_basin`` for rows without a heading basin: the first basin, in
    ascending order, that the row's prefix starts with (case-sensitive)."""
    need = rows.filter(F.col("basin").isNull())
    found = names_at_start(need, "prefix", basins, "basin", pick="first").withColumnRenamed("_match", "_inferred")
    out = rows.join(found, "prefix", "left")
    return out.withColumn("river_basin", F.coalesce(F.col("basin"), F.col("_inferred"))).drop("_inferred")


def _num(c: F.Column) -> F.Column:
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), c.cast("double"))


def parse_level_lines(lines: DataFrame) -> DataFrame:
    """Apply the level-row grammar; adds ``matched`` and the parsed fields."""
    def g(i):
        return F.regexp_extract("text", LEVEL_ROW, i)

    m = F.coalesce(F.col("text").rlike(LEVEL_ROW), F.lit(False))
    return lines.withColumn("matched", m).withColumns({
        "prefix": F.when(m, F.trim(g(1))), "unit": F.when(m, g(2)),
        "alert_level": F.when(m, _num(g(3))), "minor_flood_level": F.when(m, _num(g(4))),
        "major_flood_level": F.when(m, _num(g(5))), "water_level_prev": F.when(m, _num(g(6))),
        "water_level_now": F.when(m, _num(g(7))), "water_level_status": F.when(m, F.trim(g(8))),
        "rainfall_mm": F.when(m, _num(g(9))),
    })


LEVEL_RECORD_COLUMNS = [
    "source", "line_no", "record_type", "river_basin", "tributary", "station", "unit", "alert_level",
    "minor_flood_level", "major_flood_level", "water_level_prev", "water_level_now", "water_level_status",
    "rainfall_mm", "raw_text",
]


def extract_level_records(lines: DataFrame, stations: DataFrame, basins: DataFrame) -> DataFrame:
    """Page-one lines (with their heading ``basin``) to 'water_level' records, or
    'water_level_raw' records carrying the unparsed text."""
    parsed = parse_level_lines(lines.filter(F.col("page") == 1))
    matched = parsed.filter("matched")
    split = match_station_suffix(matched, stations, basins)
    rec = infer_basin_prefix(matched.join(split, "prefix", "left"), basins)
    rec = rec.select(F.lit("water_level").alias("record_type"), F.lit(None).cast("string").alias("raw_text"),
                     *[c for c in rec.columns if c not in ("record_type", "raw_text")])
    raw = parsed.filter(~F.col("matched")).select(
        "source", "line_no", F.lit("water_level_raw").alias("record_type"), F.col("text").alias("raw_text"))
    return rec.select(*LEVEL_RECORD_COLUMNS).unionByName(raw, allowMissingColumns=True).select(*LEVEL_RECORD_COLUMNS)


def extract_rainfall_pairs(lines: DataFrame) -> DataFrame:
    """Page-two lines to one 'rainfall' record per (capitalised name, amount) pair;
    lines without a pair give one 'rainfall_raw' record that holds only the text."""
    d = lines.filter((F.col("page") == 2) & ~F.trim("text").startswith("(") & ~F.col("text").contains("Notation"))
    d = d.withColumn("_pairs", F.filter(F.regexp_extract_all("text", F.lit(RAIN_PAIR), 0),
                                        lambda m: ~F.regexp_extract(m, r"^(.*) (\S+)$", 1).isin(RAINFALL_CODES)))
    pairs = d.select("source", "line_no", F.posexplode("_pairs").alias("pos", "m")).select(
        "source", "line_no", (F.col("pos") + 1).cast("int").alias("pair_no"), F.lit("rainfall").alias("record_type"),
        F.regexp_extract("m", r"^(.*) (\S+)$", 1).alias("gauging_station"),
        _num(F.regexp_extract("m", r"^(.*) (\S+)$", 2)).alias("rainfall_mm"), F.lit(None).cast("string").alias("raw_text"))
    raw = d.filter(F.size("_pairs") == 0).select(
        "source", "line_no", F.lit(None).cast("int").alias("pair_no"), F.lit("rainfall_raw").alias("record_type"),
        F.lit(None).cast("string").alias("gauging_station"), F.lit(None).cast("double").alias("rainfall_mm"),
        F.col("text").alias("raw_text"))
    return pairs.unionByName(raw)


TABLE_FIELDS = ["river_basin", "river", "station", "unit", "alert_level", "minor_flood", "major_flood",
                "water_level_prev", "water_level_now", "remarks", "flow_trend", "rainfall"]


def extract_table_records(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Table rows to raw reading records: cells trimmed, rows with at least ten
    cells, a unit cell and a fifth cell other than 'alert'; cells map by position;
    date and time come from the report metadata of the source."""
    d = cells.withColumn("_c", F.transform("cells", lambda c: tx.strip(c)))
    keep = ((F.size("_c") >= 10) & F.exists("_c", lambda c: c.isin("m", "ft"))
            & F.coalesce(F.lower(F.get("_c", 4)) != "alert", F.lit(True)))
    d = d.filter(keep)
    fields = {name: F.nullif(F.get("_c", i), F.lit("")) for i, name in enumerate(TABLE_FIELDS)}
    d = d.select("source", "page", "table_no", "row_no", *[v.alias(k) for k, v in fields.items()])
    m = meta.select("source", F.col("date_text").alias("date"), F.col("time_text").alias("time"))
    return d.join(m, "source", "left")


_OCR_NUMBER = r"\s+(-?[0-9]+(?:\.[0-9]+)?|N\.?A\.?)"
OCR_ROW = (r"(?i)^(.+?)\s+(m|ft)" + 5 * _OCR_NUMBER + r"\s+([A-Za-z][A-Za-z ]*?)(?:\s+(-?[0-9]+(?:\.[0-9]+)?|-))?(?:\s+(?:rising|falling|steady|normal))?\s*$")


def extract_ocr_records(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """OCR lines to level records with a looser, case-insensitive grammar that
    accepts 'N.A'; the whole prefix (edge punctuation stripped) is the station,
    basin and river stay blank, unmatched lines are dropped."""
    def g(i):
        return F.regexp_extract("text", OCR_ROW, i)

    d = lines.filter(F.col("text").rlike(OCR_ROW))
    m = meta.select("source", F.col("date_text").alias("date"), F.col("time_text").alias("time"))
    rec = d.select(
        "source", "page", "line_no",
        F.regexp_replace(F.trim(g(1)), r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "").alias("station"),
        g(2).alias("unit"), g(3).alias("alert_level"), g(4).alias("minor_flood"), g(5).alias("major_flood"),
        g(6).alias("water_level_prev"), g(7).alias("water_level_now"), F.trim(g(8)).alias("remarks"),
        F.nullif(g(9), F.lit("")).alias("rainfall"))
    return rec.join(m, "source", "left")


def conform_raw_readings(bulletin_rows: DataFrame, sheet_rows: DataFrame, table_records: DataFrame) -> DataFrame:
    """Stack bulletin, spreadsheet and table records into the fifteen-column text
    layout, tagged with ``origin`` and ``origin_id``; values unchanged."""
    cols = [F.col(c).cast("string").alias(c) for c in RAW_READING_FIELDS]
    b = bulletin_rows.select(F.lit("bulletin").alias("origin"), F.col("seq").alias("origin_id"), *cols)
    s = sheet_rows.select(F.lit("sheet").alias("origin"), F.col("row_id").alias("origin_id"), "river", "station",
                          F.col("level").alias("water_level_now"), "source")
    t = table_records.select(F.lit("table").alias("origin"), F.lit(None).cast("long").alias("origin_id"),
                             *[c for c in table_records.columns if c in RAW_READING_FIELDS])
    out = b.unionByName(s, allowMissingColumns=True).unionByName(t, allowMissingColumns=True)
    return out.select("origin", F.col("origin_id").cast("long"), *[F.col(c).cast("string") for c in RAW_READING_FIELDS])


def report_key(col: str = "source") -> F.Column:
    """A report's key: its file name without the extension."""
    return F.regexp_replace(F.col(col), r"\.[^./]*$", "")


def prefer_text_records(text: DataFrame, ocr: DataFrame) -> DataFrame:
    """All text records, plus OCR records of reports whose text extraction gave no
    level or rainfall record."""
    good = text.filter(F.col("record_type").isin("water_level", "rainfall")).select(report_key().alias("_key")).distinct()
    o = ocr.withColumn("_key", report_key()).join(good, "_key", "left_anti").drop("_key")
    cols = ["source", "origin", "station", "water_level_now"]
    t = text.select("source", F.lit("text").alias("origin"), F.col("station").cast("string"),
                    F.col("water_level_now").cast("string"))
    return t.unionByName(o.select("source", F.lit("ocr").alias("origin"), F.col("station").cast("string"),
                                  F.col("water_level_now").cast("string"))).select(*cols)
