"""Layout grouping and bulletin grammars on small rows built here."""

from tideline.operators import bulletins as bt, layout


def words(spark, items, source="r.pdf", page=1):
    return spark.createDataFrame([(source, page, float(x), float(y), t) for x, y, t in items],
                                 "source string, page int, x double, y double, text string")


def test_words_to_lines_running_mean(spark):
    df = words(spark, [(1, 10, "a"), (2, 12, "b"), (3, 14, "c")])
    got = [(r.line_no, r.text) for r in layout.words_to_lines(df).orderBy("line_no").collect()]
    assert got == [(1, "a b"), (2, "c")]


def test_words_to_lines_orders_by_x_and_drops_empty(spark):
    df = words(spark, [(5, 10, "right"), (1, 10.5, "left"), (3, 30, ""), (1, 50, "next")])
    got = [(r.line_no, r.text) for r in layout.words_to_lines(df).orderBy("line_no").collect()]
    assert got == [(1, "left right"), (2, "next")]


def test_ocr_lines_anchor_on_first_box(spark):
    df = words(spark, [(1, 100, "a"), (2, 114, "b"), (3, 115, "c")], source="r.jpg")
    got = [(r.line_no, r.text) for r in layout.ocr_boxes_to_lines(df).orderBy("line_no").collect()]
    assert got == [(1, "a b"), (2, "c")]


def lines(spark, texts, page=1, source="r.pdf"):
    return spark.createDataFrame([(source, page, i + 1, t) for i, t in enumerate(texts)],
                                 "source string, page int, line_no int, text string")


def test_merge_wrapped_lines(spark):
    df = layout.flag_boilerplate(lines(spark, [
        "Alder m 3 4 5", "1.2 1.4 Normal 0.0",
        "Birch m 1 2 3 4 5 Normal 1.0", "Cedar m 1 2 3 4 5 Normal -",
        "Elm m 1", "Fir m 2", "Gum m 3",
        "Oak m 1", "Notation : NA"]))
    got = [r.text for r in layout.merge_wrapped_lines(df).orderBy("line_no").collect()]
    assert got == ["Alder m 3 4 5 1.2 1.4 Normal 0.0", "Birch m 1 2 3 4 5 Normal 1.0", "Cedar m 1 2 3 4 5 Normal -",
                   "Elm m 1 Fir m 2", "Gum m 3 Oak m 1", "Notation : NA"]


def test_flag_boilerplate(spark):
    df = lines(spark, ["", "DATE : 1-Jan-2024", "station unit", "(24 hrs ending)", "Alder m 1 2 3 4 5 Normal 1"])
    got = [r.is_boilerplate for r in layout.flag_boilerplate(df).orderBy("line_no").collect()]
    assert got == [True, True, True, True, False]


def test_basin_headings(spark):
    df = lines(spark, ["Allum Basin", "Alder m 1 2 3 4 5 Normal 1", "(Upper Reach)", "Birch m 1 2 3 4 5 Normal 1",
                       "Kel Basin", "Cedar m 1 2 3 4 5 Normal 1"])
    got = [(r.text.split()[0], r.basin) for r in layout.carry_basin_heading(df).orderBy("line_no").collect()]
    assert got == [("Alder", "Allum Basin"), ("Birch", "Allum Basin"), ("Cedar", "Kel Basin")]


def test_level_record_and_station_suffix(spark):
    stations = spark.createDataFrame([("Alder",), ("Upper Alder",)], "station string")
    basins = spark.createDataFrame([("North Fork",), ("Allum Basin",)], "basin string")
    df = spark.createDataFrame([("r.pdf", 1, 1, "North Fork Upper Alder m 3.0 4.0 5.0 NA 1.4 Normal -", None),
                                ("r.pdf", 1, 2, "not a row", None)],
                               "source string, page int, line_no int, text string, basin string")
    rec = {r.line_no: r for r in bt.extract_level_records(df, stations, basins).collect()}
    r = rec[1]
    assert (r.record_type, r.station, r.water_level_prev, r.water_level_now, r.rainfall_mm, r.unit) == \
        ("water_level", "Upper Alder", None, 1.4, None, "m")
    assert r.river_basin == "North Fork"
    assert rec[2].record_type == "water_level_raw" and rec[2].raw_text == "not a row"
    split = bt.match_station_suffix(spark.createDataFrame([("North Fork (RB 3) Upper Alder",), ("Zed",)], "prefix string"),
                                    stations, spark.createDataFrame([("North",)], "basin string"))
    got = {r.prefix: (r.station, r.tributary) for r in split.collect()}
    assert got == {"North Fork (RB 3) Upper Alder": ("Upper Alder", "Fork"), "Zed": ("Zed", None)}


def test_rainfall_pairs(spark):
    df = lines(spark, ["Alder 12.5 Birch Weir NA", "(legend)", "nothing here", "X 3 NA 4"], page=2)
    got = sorted((r.line_no, r.pair_no, r.record_type, r.gauging_station, r.rainfall_mm)
                 for r in bt.extract_rainfall_pairs(df).collect())
    assert got == [(1, 1, "rainfall", "Alder", 12.5), (1, 2, "rainfall", "Birch Weir", None),
                   (3, None, "rainfall_raw", None, None), (4, None, "rainfall_raw", None, None)]
