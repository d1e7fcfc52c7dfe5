"""How often an operator moves its rows: side tables with a row for each group stay out of the way.

The session's broadcast threshold is off here, as if every table were too large for it.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.operators import cleaning, features as ft, models as md, series


@pytest.fixture
def rows(spark, tmp_path):
    data = [(i, f"s{i % 3}", f"r{i % 2}", f"f{i // 10}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(i % 7), 0.5, 3.0 if i % 2 else None, 5.0)
            for i in range(60)]
    spark.createDataFrame(data, "seq LONG, station STRING, river STRING, source STRING, ts TIMESTAMP_NTZ, water_level_now DOUBLE, "
                                "rainfall DOUBLE, minor_flood DOUBLE, major_flood DOUBLE").write.parquet(str(tmp_path / "rows"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.read.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lags_move_rows_once(rows):
    assert moves(series.with_neighbors(rows, ["station"], ["ts", "seq"], series.time_bucket("ts"), {"lv": F.col("water_level_now")}, depth=2, position=True)) == 1


def test_fills_move_rows_once(rows):
    assert moves(series.with_fills(rows, ["source"], ["seq"], series.seq_bucket("seq"), {"v": F.col("minor_flood")}, backward=True)) == 1


def test_large_tables_are_dealt_to_more_tasks(rows, monkeypatch):
    """Sorts stay as small as they are for small tables, and rows still move once."""
    few = [series.with_neighbors(rows, ["station"], ["ts", "seq"], series.time_bucket("ts"), {"lv": F.col("water_level_now")}, depth=2),
           series.with_fills(rows, ["source"], ["seq"], series.seq_bucket("seq"), {"v": F.col("minor_flood")})]
    monkeypatch.setattr(series, "TASK_ROWS", 3)
    many = [series.with_neighbors(rows, ["station"], ["ts", "seq"], series.time_bucket("ts"), {"lv": F.col("water_level_now")}, depth=2),
            series.with_fills(rows, ["source"], ["seq"], series.seq_bucket("seq"), {"v": F.col("minor_flood")})]
    for small, large in zip(few, many):
        assert moves(large) == 1
        assert large.rdd.getNumPartitions() == 20
        assert sorted(large.collect()) == sorted(small.collect())


def test_small_side_tables_need_no_python_tasks(rows):
    side = series.sent(rows.groupBy("station").agg(F.max("ts").alias("last")))
    plan = side._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan
    assert side.count() == 3


def test_threshold_modes_leave_rows_in_place(rows):
    filled = cleaning.impute_thresholds_mode(rows, ["minor_flood"])
    assert moves(filled) == 0
    assert filled.filter("minor_flood IS NULL").count() == 0


def test_features_move_rows_once(rows):
    assert moves(ft.build_features(rows)[0]) == 1


def test_large_training_sets_stay_in_place(rows, monkeypatch):
    monkeypatch.setattr(md, "PARTITION_ROWS", 10)
    large = md.spread(rows)
    assert "Exchange" not in large._jdf.queryExecution().executedPlan().toString()
    assert large.count() == rows.count()


def test_splits_of_written_features_leave_rows_in_place(rows, tmp_path):
    """Features know their rows' positions, so no split has to move and sort them again."""
    ft.build_features(rows)[0].write.parquet(str(tmp_path / "features"))
    features = rows.sparkSession.read.parquet(str(tmp_path / "features"))
    assert features.count() == 54
    for split in (ft.time_index, ft.chrono_split, ft.index_cutoff_split, ft.stride_sample, ft.pad_short_series, ft.latest_window):
        kept = split(features, indexed=True)
        assert moves(kept) == 0
        columns = sorted(kept.columns)
        assert sorted(kept.select(columns).collect(), key=repr) == sorted(split(features).select(columns).collect(), key=repr)


def test_positions_of_long_series_count_the_rows_that_stay(rows, monkeypatch):
    """Series in several buckets, and rows without a level among them."""
    monkeypatch.setattr(series, "BUCKET_ROWS", 4)
    gaps = rows.withColumn("water_level_now", F.when(F.col("seq") % 7 != 0, F.col("water_level_now")))
    features = ft.build_features(gaps)[0]
    stored = features.select("seq", "time_idx", "series_len").collect()
    assert sorted(stored) == sorted(ft.time_index(features).select("seq", "time_idx", "series_len").collect())
    assert len(stored) < 54


def test_tree_training_moves_only_its_inputs(rows, monkeypatch):
    dealt, spread = [], md.spread
    monkeypatch.setattr(md, "spread", lambda df, *fits: dealt.append(df.columns) or spread(df, *fits))
    wide = rows.select("*", F.lit("train").alias("split"), *[(F.col("seq") % 5).alias(c) for c in md.MODEL_FEATURES if c not in rows.columns])
    md.train_gbt(wide, max_iter=1, max_depth=1)
    assert dealt == [[*md.MODEL_FEATURES, md.TARGET]]
