"""CSV round trips, partitioned overwrite and newest-version merges."""

import datetime
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from hoopframe.plans.games import ingest_team_game_log
from hoopframe.sources.csv import read_csv, write_csv
from hoopframe.sources import sinks
from hoopframe.sources.sinks import (
    finish_replacement, latest_per_key, load_seasons, merge_latest, write_partitioned,
)
from tests.builders import game, log_df

SCHEMA = "GAME_ID string, GAME_DATE date, SEASON int, PCT double, NAME string, N long"


def rows():
    return [("0022100001", datetime.date(2021, 11, 1), 2021, 0.1 + 0.2, "Team, A", 3),
            ("0022200002", datetime.date(2022, 11, 1), 2022, None, None, None),
            ("12345678901", datetime.date(2023, 1, 1), 2022, 1e-300, 'Quote "Q"', -1)]


def test_csv_round_trip_restores_types(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/games"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_keeps_empty_texts_line_breaks_and_backslashes_apart(spark):
    texts = [None, "", " both sides ", "two\nlines\r\n", "C:\\new", "a\\\\n", 'end\\', '"\\"', "\\\n,"]
    df = spark.createDataFrame(list(enumerate(texts)), "N long, NAME string")
    path = tempfile.mkdtemp(prefix="csv-") + "/texts"
    write_csv(df, path)
    assert [r["NAME"] for r in read_csv(spark, path, df.schema).orderBy("N").collect()] == texts
    lines = sum(spark.read.text(path).groupBy(F.input_file_name()).count().select("count").toPandas()["count"] - 1)
    assert lines == len(texts)


def test_csv_ignores_index_column_and_repairs_ids(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(",N,GAME_ID,PCT\n0,5,22100001,0.5\n1,6,0022100002,\n")
    back = read_csv(spark, folder, spark.createDataFrame([], "GAME_ID string, PCT double, N long").schema)
    got = sorted(back.collect())
    assert [tuple(r) for r in got] == [("0022100001", 0.5, 5), ("0022100002", None, 6)]


def test_partition_overwrite_leaves_other_seasons(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    df = spark.createDataFrame(rows(), SCHEMA)
    write_partitioned(df, path, ["SEASON"])
    before = sorted(os.listdir(f"{path}/SEASON=2021"))
    write_partitioned(df.where("SEASON = 2022").withColumn("N", F.lit(9).cast("long")), path, ["SEASON"])
    assert sorted(os.listdir(f"{path}/SEASON=2021")) == before
    back = spark.read.parquet(path)
    assert back.where("SEASON = 2022").select("N").distinct().collect()[0]["N"] == 9
    assert back.count() == 3


def test_latest_per_key_and_idempotent_merge(spark):
    schema = "K long, V string, TS timestamp"
    t = datetime.datetime
    stored = [(1, "a", t(2021, 1, 1)), (2, "b", t(2021, 1, 1))]
    batch = [(1, "a2", t(2021, 2, 1)), (2, "old", t(2020, 1, 1)), (3, "c", t(2021, 1, 1)),
             (3, "c", t(2021, 1, 1))]
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    spark.createDataFrame(stored, schema).write.parquet(path)
    b = spark.createDataFrame(batch, schema)
    once = sorted(merge_latest(spark, path, b, ["K"], "TS").collect())
    twice = sorted(merge_latest(spark, path, b, ["K"], "TS").collect())
    assert once == twice
    assert [(r["K"], r["V"]) for r in once] == [(1, "a2"), (2, "b"), (3, "c")]
    direct = latest_per_key(spark.createDataFrame(stored + batch, schema), ["K"], "TS").collect()
    assert sorted(direct) == once


@pytest.mark.parametrize("parts", [[], ["P"]])
def test_a_replacement_cut_short_loses_no_rows(spark, monkeypatch, parts):
    path = tempfile.mkdtemp(prefix="crash-") + "/t"
    schema, day = "K long, V string, P int, TS timestamp", datetime.datetime
    write_partitioned(spark.createDataFrame([(k, "old", k % 2, day(2021, 1, 1)) for k in range(6)], schema), path, ["P"] if parts else [])
    batch = spark.createDataFrame([(1, "new", 1, day(2021, 2, 1))], schema)

    def dies_after_removing_files(spark, path, partition_cols):
        shutil.rmtree(f"{path}/P=1" if partition_cols else path)
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_publish", dies_after_removing_files)
        with pytest.raises(RuntimeError):
            merge_latest(spark, path, batch, ["K"], "TS", parts)
    assert finish_replacement(spark, path, parts)
    assert not finish_replacement(spark, path, parts)
    stored = {r["K"]: r["V"] for r in spark.read.schema(schema).parquet(path).collect()}
    assert stored == {k: "new" if k == 1 else "old" for k in range(6)}


SEASON_ROWS = "K long, V string, SEASON int, TS timestamp"


def season_table(spark, rows):
    path = tempfile.mkdtemp(prefix="seasons-") + "/t"
    write_partitioned(spark.createDataFrame(rows, SEASON_ROWS), path, ["SEASON"])
    return path


def stored_rows(spark, path):
    return sorted((r["K"], r["V"], r["SEASON"]) for r in spark.read.schema(SEASON_ROWS).parquet(path).collect())


def test_a_row_that_leaves_its_season_leaves_no_copy_there(spark):
    day = datetime.datetime
    path = season_table(spark, [(1, "a", 2020, day(2021, 1, 1)), (2, "b", 2021, day(2021, 1, 1))])
    batch = spark.createDataFrame([(1, "a2", 2021, day(2021, 2, 1))], SEASON_ROWS)
    for _ in range(2):
        merge_latest(spark, path, batch, ["K"], "TS", ["SEASON"])
        assert stored_rows(spark, path) == [(1, "a2", 2021), (2, "b", 2021)]


def test_a_merge_moves_plain_rows(spark, monkeypatch):
    day, plans = datetime.datetime(2021, 1, 1), []
    path = season_table(spark, [(1, "a", 2020, day)])
    replace = sinks.replace_staged

    def seen(spark, rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(spark, rows, *rest)

    monkeypatch.setattr(sinks, "replace_staged", seen)
    merge_latest(spark, path, spark.createDataFrame([(1, "b", 2020, day)], SEASON_ROWS), ["K"], "TS", ["SEASON"])
    assert stored_rows(spark, path) == [(1, "b", 2020)]
    # Plans are printed from the result down: values are compared after the shuffle only.
    assert plans[0].rindex("partial_max") < plans[0].index("Exchange hashpartitioning")


def test_loading_again_replaces_only_the_seasons_asked_for(spark):
    day = datetime.datetime(2021, 1, 1)
    path = season_table(spark, [(k, "old", 2019 + k % 3, day) for k in range(6)])
    rows = spark.createDataFrame([(1, "new", 2020, day), (9, "not asked for", 2019, day)], SEASON_ROWS)
    back = load_seasons(spark, rows, path, [2020, 2021, 2030])
    assert [(r["K"], r["V"]) for r in back.collect()] == [(1, "new")]
    assert stored_rows(spark, path) == [(0, "old", 2019), (1, "new", 2020), (3, "old", 2019)]
    new = tempfile.mkdtemp(prefix="seasons-") + "/not/yet"
    assert load_seasons(spark, rows, new, [2020]).count() == 1


def test_an_emptied_season_stays_empty_if_the_job_died_before(spark, monkeypatch):
    day = datetime.datetime
    path = season_table(spark, [(1, "a", 2020, day(2021, 1, 1)), (2, "b", 2021, day(2021, 1, 1))])
    batch = spark.createDataFrame([(1, "a2", 2021, day(2021, 2, 1))], SEASON_ROWS)

    def dies(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_stored_folder", dies)
        with pytest.raises(RuntimeError):
            merge_latest(spark, path, batch, ["K"], "TS", ["SEASON"])
    assert finish_replacement(spark, path, ["SEASON"])
    assert stored_rows(spark, path) == [(1, "a2", 2021), (2, "b", 2021)]


def test_an_ingest_rerun_for_one_season_leaves_the_others(spark):
    """A made-up game turns from a regular-season into a playoff game; another season's feed is gone."""
    a, b = (1, "A"), (2, "B")
    old = game("0022000001", datetime.date(2021, 1, 5), a, b) + game("0022100001", datetime.date(2021, 11, 5), a, b)
    new = game("0022100001", datetime.date(2021, 11, 5), a, b, season_type="Playoffs", ingested=datetime.datetime(2022, 1, 1))
    folder = tempfile.mkdtemp(prefix="ingest-")
    for name, rows in (("old", old), ("new", new)):
        log_df(spark, rows).write.parquet(f"{folder}/{name}/team_game_log.parquet")
    ingest_team_game_log(spark, f"{folder}/old", table=f"{folder}/t")
    again = ingest_team_game_log(spark, f"{folder}/new", [2021], f"{folder}/t")
    assert {r["SEASON_TYPE"] for r in again.collect()} == {"Playoffs"} and again.count() == 2
    stored = spark.read.schema(again.schema).parquet(f"{folder}/t")
    assert sorted((r["GAME_ID"], r["SEASON_TYPE"]) for r in stored.collect()) == (
        [("0022000001", "Regular Season")] * 2 + [("0022100001", "Playoffs")] * 2)
