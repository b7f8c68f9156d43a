"""Splits, folds, metrics and model workflows on rows with a planted signal."""

import random

import pytest
from pyspark.sql import functions as F

from hoopframe.ml import models as M
from hoopframe.ml.metrics import confusion_metrics
from hoopframe.ml.scaling import fit_population_scaler
from hoopframe.ml.split import stratified_folds, train_test_split
from hoopframe.plans import models
from hoopframe.plans.form import form_features
from hoopframe.schemas import FORM_FEATURES


def test_split_is_stable_and_sized(spark):
    df = spark.range(4000).select(F.format_string("00221%05d", "id").alias("GAME_ID"))
    a = train_test_split(df, "GAME_ID", 0.3, 42)
    b = train_test_split(df.repartition(7).orderBy(F.rand(3)), "GAME_ID", 0.3, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("SPLIT = 'test'").count() / 4000
    assert abs(share - 0.3) <= 3 * (0.3 * 0.7 / 4000) ** 0.5 + 0.005
    c = train_test_split(df, "GAME_ID", 0.3, 7)
    assert a.exceptAll(c).count() > 0
    sub = train_test_split(df.limit(100), "GAME_ID", 0.3, 42)
    assert sub.exceptAll(a).count() == 0


def test_stratified_folds_balance(spark):
    df = spark.range(1003).select(F.col("id").cast("string").alias("GAME_ID"),
                                  (F.col("id") % 3 == 0).cast("double").alias("LABEL"))
    counts = stratified_folds(df, "GAME_ID", "LABEL", 5).groupBy("LABEL", "FOLD").count().collect()
    by_label = {}
    for r in counts:
        by_label.setdefault(r["LABEL"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in by_label.values())


def test_confusion_example(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] + [(0, 0)]
    m = confusion_metrics(spark.createDataFrame(rows, "LABEL int, PREDICTION int")).first()
    assert (m["TP"], m["FN"], m["FP"], m["TN"]) == (3, 1, 1, 1)
    assert m["ACCURACY"] == pytest.approx(0.666667, abs=1e-6)
    assert m["F1"] == pytest.approx(0.75) and m["BALANCED_ACCURACY"] == pytest.approx(0.625)
    empty = confusion_metrics(spark.createDataFrame([(1, 1)], "LABEL int, PREDICTION int")).first()
    assert empty["BALANCED_ACCURACY"] is None


def planted(spark, n=1500, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2, x3 = rnd.gauss(0, 1), rnd.gauss(5, 2), rnd.gauss(0, 1)
        y = 1.0 if x1 + 0.5 * (x2 - 5) + rnd.gauss(0, 0.5) > 0 else 0.0
        rows.append((f"g{i}", x1, x2, None if i % 50 == 0 else x3, y))
    df = spark.createDataFrame(rows, "GAME_ID string, x1 double, x2 double, x3 double, LABEL double")
    return train_test_split(df, "GAME_ID", 0.3, 42)


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    z = [r["x_Z"] for r in fit_population_scaler(df, ["x"]).transform(df).orderBy("x").collect()]
    m, s = 1.5, (1.25) ** 0.5            # nulls count as 0 before the moments are taken
    assert z == pytest.approx([(0 - m) / s, (1 - m) / s, (2 - m) / s, (3 - m) / s])


@pytest.mark.parametrize("kind", ["forest", "svm"])
def test_models_learn_planted_signal(spark, kind):
    t = planted(spark)
    train, test = t.where("SPLIT = 'train'"), t.where("SPLIT = 'test'")
    cols = ["x1", "x2", "x3"]
    if kind == "forest":
        scored = M.score(M.fit_forest(train, cols, trees=20, depth=4), test)
        assert scored.where((F.col("PROBABILITY") < 0) | (F.col("PROBABILITY") > 1)).count() == 0
    else:
        scored = M.svm_scores(M.fit_linear_svm(train, cols, 1.0), test)
    acc = confusion_metrics(scored).first()["ACCURACY"]
    assert acc > 0.8


def test_penalty_search_has_one_task_per_core_however_the_rows_lie(spark, monkeypatch):
    cores, seen, fit = spark.sparkContext.defaultParallelism, set(), models.LinearSVC.fit

    def counted(self, rows):
        seen.add(rows.rdd.getNumPartitions())
        return fit(self, rows)

    monkeypatch.setattr(models.LinearSVC, "fit", counted)
    monkeypatch.setattr(models, "SVM_FEATURES", ["x1", "x2", "x3"])
    monkeypatch.setattr(M, "SVM_ITERATIONS", 3)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(kept, (str(3 * cores), "false")):
            spark.conf.set(k, v)
        models.svm_grid_search(planted(spark, n=100), cs=(1.0,), folds=2)
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert seen == {cores}


def test_network_runs_and_scores_every_row(spark):
    t = planted(spark, n=400)
    model = M.fit_network(t.where("SPLIT = 'train'"), ["x1", "x2", "x3"], hidden=(8,), iterations=30)
    scored = M.score(model, t)
    assert scored.count() == 400
    assert confusion_metrics(scored).first()["ACCURACY"] > 0.7


def test_scoring_jobs_use_the_saved_model(spark, sf001, tmp_path, monkeypatch):
    form = form_features(spark, sf001).withColumn("LABEL", F.col("HOME_TEAM_WIN").cast("double")).cache()
    M.fit_logistic(form, FORM_FEATURES).save(str(tmp_path / "model"))
    monkeypatch.setattr(models, "train_forest_pregame", lambda *_: pytest.fail("trained a model"))
    scored = {r["GAME_ID"]: r for r in models.score_games(spark, sf001, str(tmp_path / "model")).collect()}
    assert len(scored) == form.count()
    assert all(0 <= r["PROBABILITY"] <= 1 and r["PREDICTION"] == int(r["PROBABILITY"] > 0.5) for r in scored.values())
    since = form.agg(F.percentile_approx(F.col("GAME_DATE"), 0.5)).first()[0]
    recent = models.refresh_predictions(spark, sf001, since, str(tmp_path / "model")).collect()
    assert len(recent) == form.where(F.col("GAME_DATE") >= since).count() > 0
    assert all(abs(r["PROBABILITY"] - scored[r["GAME_ID"]]["PROBABILITY"]) < 1e-9 for r in recent)
