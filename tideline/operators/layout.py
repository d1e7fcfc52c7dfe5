"""Page layout: positioned words to ordered text lines, and line classification.

Grouping words into lines is a sequential rule (each decision depends on the
line built so far), so it runs as a fold over one page's words with Spark's
``aggregate`` higher-order function.  A page is the unit of work: pages are
small and independent, so the corpus spreads over as many tasks as it has pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_EXTENSIONS = [".pdf"]
IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png"]

# Line openings (compared ignoring case) that mark bulletin headers and legends.
BOILERPLATE_PREFIXES = ["Hydrology", "DATE", "TIME", "Station", "Rainfall for", "Prepared by", "Notation"]
# A bracketed note giving the rainfall period, such as "(24 hrs ...)".
PERIOD_NOTE = r"\(.*hrs.*\)"

_NUM = r"(?:-?[0-9]+(?:\.[0-9]+)?|NA)"
# A level row: prefix, unit, alert, minor, major, earlier and current level, remark, rainfall.
LEVEL_ROW = (r"^(.+?)\s+(m|ft)\s+(" + _NUM + r")\s+(" + _NUM + r")\s+(" + _NUM + r")\s+(" + _NUM + r")\s+("
             + _NUM + r")\s+([A-Za-z][A-Za-z ]*?)\s+(-?[0-9]+(?:\.[0-9]+)?|-)$")


def has_extension(col: str, extensions) -> F.Column:
    low = F.lower(F.col(col))
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | low.endswith(ext)
    return cond


def _group_lines(words: DataFrame, tol: float, anchor_first: bool) -> DataFrame:
    """Fold each page's words (in y, x order) into lines; see the two public wrappers.

    A word either joins the line before it or starts one, so a line is a run of words and
    the fold only notes where runs start: its cost grows with a page's words, not their square.
    """
    page_words = words.groupBy("source", "page").agg(
        F.array_sort(F.collect_list(F.struct(F.col("y"), F.col("x"), F.coalesce(F.col("text"), F.lit("")).alias("text")))).alias("w"))
    init = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum_y"), F.lit(0).alias("n"), F.lit(0.0).alias("first_y"),
                    F.array().cast("array<int>").alias("starts"))

    def step(acc, w):
        mean_y = acc["sum_y"] / acc["n"]
        ref = acc["first_y"] if anchor_first else mean_y
        dist = F.abs(w["y"] - ref)
        joins = (acc["n"] > 0) & ((dist < F.lit(tol)) if anchor_first else (dist <= F.lit(tol)))
        return F.struct(
            (acc["at"] + 1).alias("at"),
            F.when(joins, acc["sum_y"] + w["y"]).otherwise(w["y"]).alias("sum_y"),
            F.when(joins, acc["n"] + 1).otherwise(F.lit(1)).alias("n"),
            F.when(joins, acc["first_y"]).otherwise(w["y"]).alias("first_y"),
            F.when(joins, acc["starts"]).otherwise(F.concat(acc["starts"], F.array(acc["at"]))).alias("starts"))

    def line_text(starts, start, i):
        run = F.slice("w", start + 1, F.coalesce(F.get(starts, i + 1), F.size("w")) - start)
        across = F.array_sort(F.transform(run, lambda w, ord: F.struct(w["x"].alias("x"), ord.alias("ord"), w["text"].alias("text"))))
        return F.array_join(F.transform(F.filter(across, lambda w: w["text"] != ""), lambda w: w["text"]), " ")

    # Bound as the one element of an array, the fold runs once a page and not once a line.
    texts = F.transform(F.array(F.aggregate("w", init, step)["starts"]),
                        lambda starts: F.transform(starts, lambda start, i: line_text(starts, start, i)))[0]
    kept = page_words.select("source", "page", F.filter(texts, lambda t: t != "").alias("texts"))
    return kept.select("source", "page", F.posexplode("texts").alias("pos", "text")).select(
        "source", "page", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def words_to_lines(words: DataFrame, tol: float = 2.2) -> DataFrame:
    """Lines of text pages: a word joins the current line when its y is within
    ``tol`` (inclusive) of the line's running mean y; words are visited in (y, x)
    order and each line reads left to right.  Empty lines vanish."""
    return _group_lines(words.filter(has_extension("source", TEXT_EXTENSIONS)), tol, anchor_first=False)


def ocr_boxes_to_lines(words: DataFrame, tol: float = 15.0) -> DataFrame:
    """Lines of OCR pages: a box joins the current line when strictly within ``tol``
    of the y of the line's first box."""
    return _group_lines(words.filter(has_extension("source", IMAGE_EXTENSIONS)), tol, anchor_first=True)


def boilerplate_flag() -> F.Column:
    text = F.trim(F.col("text"))
    cond = (text == "") | F.col("text").isNull() | F.col("text").rlike(PERIOD_NOTE)
    for p in BOILERPLATE_PREFIXES:
        cond = cond | F.lower(text).startswith(p.lower())
    return F.coalesce(cond, F.lit(True))


def flag_boilerplate(lines: DataFrame) -> DataFrame:
    """Adds ``is_boilerplate``: blank lines, header and legend openings, period notes."""
    return lines.withColumn("is_boilerplate", boilerplate_flag())


def numeric_token_count(text: F.Column) -> F.Column:
    return F.size(F.filter(F.split(F.trim(text), r"\s+"), lambda t: t.rlike(r"^(-?[0-9]+(\.[0-9]+)?|NA)$")))


def has_unit_token(text: F.Column) -> F.Column:
    return F.exists(F.split(F.trim(text), r"\s+"), lambda t: t.isin("m", "ft"))


def merge_wrapped_lines(flagged: DataFrame, min_tokens: int = 7) -> DataFrame:
    """Rejoin level rows that the layout split over two lines.

    A candidate (unit token, fewer than ``min_tokens`` numeric or NA tokens, not
    already a full level row) absorbs the next line of its page unless that line
    is boilerplate; an absorbed line cannot absorb.  Within a run of consecutive
    eligible lines the 1st, 3rd, ... absorb, so this is a gaps-and-islands window
    over the page, not a loop.
    """
    w = Window.partitionBy("source", "page").orderBy("line_no")
    cand = (has_unit_token(F.col("text")) & (numeric_token_count(F.col("text")) < min_tokens)
            & ~F.coalesce(F.col("text").rlike(LEVEL_ROW), F.lit(False)))
    d = flagged.withColumn("_next_text", F.lead("text").over(w)).withColumn("_next_bp", F.lead("is_boilerplate").over(w))
    d = d.withColumn("_elig", cand & F.col("_next_text").isNotNull() & ~F.coalesce(F.col("_next_bp"), F.lit(True)))
    d = d.withColumn("_rn", F.row_number().over(w))
    d = d.withColumn("_er", F.sum(F.col("_elig").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # run id: position minus count of eligible rows so far is constant along a run of eligible rows
    d = d.withColumn("_run", F.col("_rn") - F.col("_er"))
    wr = Window.partitionBy("source", "page", "_run", "_elig").orderBy("line_no")
    d = d.withColumn("_pos_in_run", F.row_number().over(wr))
    d = d.withColumn("_absorbs", F.col("_elig") & (F.col("_pos_in_run") % 2 == 1))
    d = d.withColumn("_absorbed", F.coalesce(F.lag("_absorbs").over(w), F.lit(False)))
    merged = F.when(F.col("_absorbs"), F.concat_ws(" ", F.col("text"), F.col("_next_text"))).otherwise(F.col("text"))
    return d.filter(~F.col("_absorbed")).select("source", "page", "line_no", merged.alias("text"), "is_boilerplate")


def carry_basin_heading(merged: DataFrame) -> DataFrame:
    """Headings (at most five words, no digit, no unit token) set the basin for the
    following lines of the page, unless they contain 'RB' or open with '('.  Returns
    the non-heading lines with the basin in force."""
    words = F.size(F.split(F.trim(F.col("text")), r"\s+"))
    heading = (words <= 5) & ~F.col("text").rlike("[0-9]") & ~has_unit_token(F.col("text"))
    sets = heading & ~F.col("text").contains("RB") & ~F.trim(F.col("text")).startswith("(")
    w = Window.partitionBy("source", "page").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    d = merged.withColumn("_heading", heading).withColumn(
        "basin", F.last(F.when(sets, F.trim(F.col("text"))), ignorenulls=True).over(w))
    return d.filter(~F.col("_heading")).select("source", "page", "line_no", "text", "basin")


DATE_FIELD = r"(?i)DATE\s*:\s*([0-9A-Za-z]+[-/][0-9A-Za-z]+[-/][0-9]+)"
TIME_FIELD = r"(?i)TIME\s*:\s*([0-9]{1,2}[:.][0-9]{2}(?:\s*[AaPp]\.?\s*[Mm]\.?)?)"
RAIN_PERIOD = r"(?i)ending at\s+(.+?)\s+on\s+([0-9A-Za-z]+[-/][0-9A-Za-z]+[-/][0-9]+)"


def report_meta(lines: DataFrame) -> DataFrame:
    """Per source: the first DATE, TIME and rainfall-period stamps of pages 1 and 2,
    page 2 values replacing page 1 values field by field."""
    def first_match(pattern, group):
        val = F.nullif(F.trim(F.regexp_extract("text", pattern, group)), F.lit(""))
        return F.min_by(val, F.when(val.isNotNull(), F.col("line_no")))

    per_page = lines.filter(F.col("page").isin(1, 2)).groupBy("source", "page").agg(
        first_match(DATE_FIELD, 1).alias("date_text"), first_match(TIME_FIELD, 1).alias("time_text"),
        first_match(RAIN_PERIOD, 2).alias("rain_end_date"), first_match(RAIN_PERIOD, 1).alias("rain_end_time"))
    fields = ["date_text", "time_text", "rain_end_date", "rain_end_time"]
    meta = per_page.groupBy("source").agg(*[
        F.coalesce(F.max(F.when(F.col("page") == 2, F.col(f))), F.max(F.when(F.col("page") == 1, F.col(f)))).alias(f)
        for f in fields])
    sources = lines.select("source").distinct()
    return sources.join(meta, "source", "left")
