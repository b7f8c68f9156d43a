"""Model jobs: splits, metrics, classifiers on form and rating features,
the SVM and its penalty search, hold-out seasons and scoring saved models.

Training tables are written to the shared work folder before fitting, so the
many passes an MLlib fit makes read a table instead of recomputing windows
and joins, and a lost executor does not replay the feature pipeline.
"""

from __future__ import annotations

import datetime

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.ml import models as M
from hoopframe.ml.metrics import confusion_metrics
from hoopframe.ml.scaling import fit_population_scaler
from hoopframe.ml.split import stratified_folds, train_test_split
from hoopframe.operators.form import pregame_form
from hoopframe.plans.common import save_table
from hoopframe.plans.form import form_features
from hoopframe.plans.games import GAMES_SQL_CTE, load_games, regular_season
from hoopframe.plans.ratings import RATING_FEATURES, RATING_YEARS, team_rating_dataset
from hoopframe.plans.common import feed
from hoopframe.schemas import FORM_FEATURES, SVM5
from hoopframe.session import run_folder

SVM_FEATURES = [f"HOME_{c}" for c in SVM5] + [f"AWAY_{c}" for c in SVM5]


# --- split ----------------------------------------------------------------

def train_test_split_job(spark: SparkSession, root: str, test_fraction: float = 0.05,
                         seed: int = 42) -> DataFrame:
    """Every game tagged train or test by a seeded hash of its id (5% test)."""
    games = load_games(spark, root).select("GAME_ID")
    return train_test_split(games, "GAME_ID", test_fraction, seed)


# Seeded hash split of games, 5% held out.
TRAIN_TEST_SPLIT_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT GAME_ID, CASE WHEN CAST(concat('0x', substr(md5('42:' || GAME_ID), 1, 8)) AS BIGINT) / 4294967296.0 < 0.05
                     THEN 'test' ELSE 'train' END AS SPLIT FROM games"""


# --- metrics --------------------------------------------------------------

def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and scores of a field-goal-share rule: predict a home
    win when the home side's share of both sides' FG% is above one half."""
    g = load_games(spark, root).where(
        F.col("HOME_FG_PCT").isNotNull() & F.col("AWAY_FG_PCT").isNotNull()
        & ((F.col("HOME_FG_PCT") + F.col("AWAY_FG_PCT")) > 0))
    p = F.col("HOME_FG_PCT") / (F.col("HOME_FG_PCT") + F.col("AWAY_FG_PCT"))
    scored = g.select((p > 0.5).cast("int").alias("PREDICTION"),
                      F.col("HOME_TEAM_WIN").alias("LABEL"))
    return confusion_metrics(scored)


# Confusion metrics of the field-goal-share rule.
CLASSIFICATION_METRICS_SQL = "WITH " + GAMES_SQL_CTE + """,
s AS (SELECT CAST(HOME_FG_PCT / (HOME_FG_PCT + AWAY_FG_PCT) > 0.5 AS INTEGER) AS p, HOME_TEAM_WIN AS y
      FROM games WHERE HOME_FG_PCT IS NOT NULL AND AWAY_FG_PCT IS NOT NULL AND HOME_FG_PCT + AWAY_FG_PCT > 0),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS TP, count(*) FILTER (WHERE y = 0 AND p = 1) AS FP,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS FN, count(*) FILTER (WHERE y = 0 AND p = 0) AS TN FROM s)
SELECT TP, FP, FN, TN, (TP + TN) / NULLIF(TP + FP + FN + TN, 0) AS ACCURACY,
       2 * TP / NULLIF(2 * TP + FP + FN, 0) AS F1,
       (TP / NULLIF(TP + FN, 0) + TN / NULLIF(TN + FP, 0)) / 2 AS BALANCED_ACCURACY FROM c"""


# --- training tables ----------------------------------------------------------

def _with_split(df: DataFrame, test_fraction: float, seed: int = 42) -> DataFrame:
    return train_test_split(df, "GAME_ID", test_fraction, seed).withColumn(
        "LABEL", F.col("HOME_TEAM_WIN").cast("double"))


def form_training_table(spark: SparkSession, root: str, test_fraction: float = 0.05) -> DataFrame:
    """Pre-game form rows with the label and a 5% seeded test split, written once."""
    t = _with_split(form_features(spark, root).select("GAME_ID", "HOME_TEAM_WIN", *FORM_FEATURES),
                    test_fraction)
    return save_table(spark, t, "form_training")


def rating_training_table(spark: SparkSession, root: str, years=RATING_YEARS,
                          test_fraction: float = 0.05) -> DataFrame:
    """Game-plus-ratings rows with the label and a seeded split, written once."""
    ds = team_rating_dataset(load_games(spark, root), feed(spark, root, "team_ratings"), years)
    return save_table(spark, _with_split(ds, test_fraction), "rating_training")


def _save(model: PipelineModel, spark: SparkSession, name: str, test_scored: DataFrame) -> str:
    path = run_folder(spark, name)
    model.write().overwrite().save(f"{path}/model")
    confusion_metrics(test_scored).write.mode("overwrite").parquet(f"{path}/test_metrics")
    return path


def train_forest_pregame(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Fit the forest on the form table's training rows; returns the saved
    model folder and the test-row predictions."""
    t = form_training_table(spark, root)
    model = M.fit_forest(t.where("SPLIT = 'train'"), FORM_FEATURES)
    test = M.score(model, t.where("SPLIT = 'test'"))
    return _save(model, spark, "forest_pregame", test), test


def forest_pregame(spark: SparkSession, root: str) -> DataFrame:
    """Random forest on pre-game form; predictions for the held-out games."""
    return train_forest_pregame(spark, root)[1]


def neural_net_pregame(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network (64, 256, 1024, 64) on pre-game form; held-out predictions."""
    t = form_training_table(spark, root)
    model = M.fit_network(t.where("SPLIT = 'train'"), FORM_FEATURES)
    test = M.score(model, t.where("SPLIT = 'test'"))
    _save(model, spark, "neural_net_pregame", test)
    return test


def forest_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Random forest on same-game box values plus season ratings (descriptive:
    the features contain the game's result); held-out predictions."""
    t = rating_training_table(spark, root)
    model = M.fit_forest(t.where("SPLIT = 'train'"), RATING_FEATURES)
    test = M.score(model, t.where("SPLIT = 'test'"))
    _save(model, spark, "forest_team_ratings", test)
    return test


def neural_net_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network on same-game box values plus season ratings; held-out predictions."""
    t = rating_training_table(spark, root)
    model = M.fit_network(t.where("SPLIT = 'train'"), RATING_FEATURES)
    test = M.score(model, t.where("SPLIT = 'test'"))
    _save(model, spark, "neural_net_team_ratings", test)
    return test


def holdout_season_eval(spark: SparkSession, root: str, season: int = 2022,
                        first_season: int = 2013) -> DataFrame:
    """Forest trained on ratings seasons before ``season`` and scored on that
    season alone, with training moments: accuracy and F1 of the hold-out."""
    ds = team_rating_dataset(load_games(spark, root), feed(spark, root, "team_ratings"),
                             range(first_season, season + 1))
    t = save_table(spark, ds.withColumn("LABEL", F.col("HOME_TEAM_WIN").cast("double")),
                   "holdout_training")
    model = M.fit_forest(t.where(F.col("SEASON") < season), RATING_FEATURES)
    scored = M.score(model, t.where(F.col("SEASON") == season))
    m = confusion_metrics(scored)
    rows = t.where(F.col("SEASON") == season).agg(F.count(F.lit(1)).alias("ROWS"))
    return rows.join(m).select(F.lit(season).cast("int").alias("SEASON"), "ROWS", "ACCURACY", "F1")


def form_model(spark: SparkSession, root: str, path: str | None) -> PipelineModel:
    """The form model saved at ``path``; without one, a forest is trained and saved first."""
    return PipelineModel.load(path or f"{train_forest_pregame(spark, root)[0]}/model")


def score_games(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every game of the form table with the model saved at ``model_path``."""
    model = form_model(spark, root, model_path)
    form = form_features(spark, root).withColumn("LABEL", F.col("HOME_TEAM_WIN"))
    return M.score(model, form)


# --- linear SVM -------------------------------------------------------------------

def svm_table(spark: SparkSession, root: str, until: datetime.date | None = None,
              test_fraction: float = 0.3) -> DataFrame:
    """Games with both sides' FG%, FT%, 3P%, assists and rebounds, label and a
    30% seeded split, written once."""
    g = load_games(spark, root)
    if until is not None:
        g = g.where(F.col("GAME_DATE") <= F.lit(until))
    t = _with_split(g.select("GAME_ID", "HOME_TEAM_WIN", *SVM_FEATURES), test_fraction)
    return save_table(spark, t, "svm_training")


def linear_svm_fit(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Linear SVM with penalty 1 on same-game figures; signed scores of held-out games.
    The model is saved with its scaler and the test balanced accuracy."""
    t = svm_table(spark, root)
    train = t.where("SPLIT = 'train'")
    model = M.fit_linear_svm(train, SVM_FEATURES, c)
    test = M.svm_scores(model, t.where("SPLIT = 'test'"))
    _save(model, spark, "linear_svm", test)
    return test


def svm_grid_search(t: DataFrame, cs=(0.1, 1.0, 10.0), folds: int = 5, seed: int = 42):
    """Stratified k-fold search of the SVM penalty on balanced accuracy.

    Features are standardized once with the training moments and the folds
    are a column, so every candidate sees the same folds. The (penalty, fold)
    fits are independent Spark jobs and are submitted concurrently, which
    hides the per-iteration scheduling latency of the optimizer. Rows lie in one
    partition per core: every step of every fit starts a task for each and sends
    its sum to the driver, so neither grows with the table. Returns the
    per-penalty mean scores, the best index (ties to the smaller penalty)
    and the best model refit on all training rows.
    """
    train = t.where("SPLIT = 'train'")
    scaler = fit_population_scaler(train, SVM_FEATURES)
    assembler = VectorAssembler(inputCols=[f"{c}_Z" for c in SVM_FEATURES], outputCol="features")
    prepared = assembler.transform(scaler.transform(stratified_folds(train, "GAME_ID", "LABEL",
                                                                     folds, seed)))
    prepared = (prepared.select("LABEL", "FOLD", "features")
                .repartition(t.sparkSession.sparkContext.defaultParallelism).cache())
    n = prepared.count()
    fold_rows = n * (folds - 1) / folds

    def fold_score(task):
        c, f = task
        svm = LinearSVC(featuresCol="features", labelCol="LABEL", standardization=False,
                        maxIter=M.SVM_ITERATIONS, tol=1e-4, regParam=1.0 / (c * fold_rows))
        model = svm.fit(prepared.where(F.col("FOLD") != f))
        held = model.transform(prepared.where(F.col("FOLD") == f)).select(
            "LABEL", F.col("prediction").cast("int").alias("PREDICTION"))
        return c, M.balanced_accuracy(held)

    tasks = [(c, f) for c in cs for f in range(folds)]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        results = list(pool.map(fold_score, tasks))
    scores = []
    for c in cs:
        vals = [v for cc, v in results if cc == c and v is not None]
        scores.append(sum(vals) / len(vals) if vals else float("nan"))
    best = max(range(len(cs)), key=lambda i: (scores[i], -cs[i]))
    refit = LinearSVC(featuresCol="features", labelCol="LABEL", standardization=False,
                      maxIter=M.SVM_ITERATIONS, tol=1e-6,
                      regParam=1.0 / (cs[best] * n)).fit(prepared)
    prepared.unpersist()
    return scores, best, PipelineModel(stages=[scaler, assembler, refit])


def linear_svm_grid(spark: SparkSession, root: str,
                    until: datetime.date = datetime.date(2023, 4, 10)) -> DataFrame:
    """Penalty search over C in 0.1, 1, 10 for games up to 2023-04-10; the
    best model is refit, saved, and scored on the held-out games."""
    cs = (0.1, 1.0, 10.0)
    t = svm_table(spark, root, until)
    scores, best, model = svm_grid_search(t, cs)
    test = M.svm_scores(model, t.where("SPLIT = 'test'"))
    _save(model, spark, "linear_svm_grid", test)
    test_ba = M.balanced_accuracy(test)
    rows = [(float(c), float(scores[i]), i == best, float(test_ba) if i == best and test_ba is not None else None)
            for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "C double, CV_BALANCED_ACCURACY double, BEST boolean, "
                                       "TEST_BALANCED_ACCURACY double")


def refresh_predictions(spark: SparkSession, root: str,
                        since: datetime.date = datetime.date(2022, 10, 1),
                        model_path: str | None = None) -> DataFrame:
    """Scheduled end-to-end run over the whole team log.

    Validates the raw log and writes flagged rows to a quarantine table,
    writes the current team-game table, the games table and the pre-game
    feature table, scores games from ``since`` on with the model saved at
    ``model_path`` (without one, a forest is trained), and writes the predictions. Every table is written
    whole, so a rerun on the same input writes the same tables.
    """
    from hoopframe.operators.form import pregame_form
    from hoopframe.operators.cleaning import current_team_rows
    from hoopframe.operators.games import GAME_COLUMNS, pair_sides
    from hoopframe.plans.games import regular_season
    from hoopframe.plans.quality import flag_team_game_log

    folder = run_folder(spark, "refresh")
    log = feed(spark, root, "team_game_log")
    save_table(spark, flag_team_game_log(log), "quarantine", ["rule"], f"{folder}/quarantine")
    current = save_table(spark, current_team_rows(log), "current", ["SEASON"], f"{folder}/current")
    games = save_table(spark, pair_sides(current).select(*GAME_COLUMNS), "games", ["SEASON"],
                       f"{folder}/games")
    features = save_table(spark, pregame_form(regular_season(games)), "features", (),
                          f"{folder}/features")
    model = form_model(spark, root, model_path)
    recent = features.where(F.col("GAME_DATE") >= F.lit(since)).withColumn("LABEL", F.col("HOME_TEAM_WIN"))
    scored = M.score(model, recent, keep=("GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "AWAY_TEAM_ID"))
    return save_table(spark, scored, "predictions", (), f"{folder}/predictions")


# --- back-test ------------------------------------------------------------------

def walk_forward_predictions(rows: DataFrame) -> DataFrame:
    """Every season's rows but the first one's, each predicted by a model
    trained on all earlier seasons only.

    ``rows`` is a stored table with ``GAME_ID, SEASON, GAME_DATE, LABEL`` and the
    form features. Only the list of seasons reaches the driver.
    """
    keep = ["GAME_ID", "SEASON", "GAME_DATE"]
    seasons = sorted(r["SEASON"] for r in rows.select("SEASON").distinct().collect())
    scored = rows.limit(0).select(*keep, F.lit(0.0).alias("PROBABILITY"), F.lit(0).alias("PREDICTION"),
                                  F.col("LABEL").cast("int"))
    for season in seasons[1:]:
        model = M.fit_logistic(rows.where(F.col("SEASON") < season), FORM_FEATURES)
        scored = scored.unionByName(M.score(model, rows.where(F.col("SEASON") == season), keep))
    return scored


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per season and month of models that know earlier seasons only;
    the prediction of every game is stored."""
    form = pregame_form(regular_season(load_games(spark, root)), keep_season=True)
    rows = save_table(spark, form.select("GAME_ID", "SEASON", "GAME_DATE", *FORM_FEATURES,
                                         F.col("HOME_TEAM_WIN").cast("double").alias("LABEL")), "backtest_form")
    predicted = save_table(spark, walk_forward_predictions(rows), "backtest_predictions")
    right = (F.col("PREDICTION") == F.col("LABEL")).cast("double")
    return predicted.groupBy("SEASON", F.month("GAME_DATE").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("GAMES"), F.sum("LABEL").alias("HOME_WINS"), F.avg(right).alias("ACCURACY"))
