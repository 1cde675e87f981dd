"""Supervised CLV jobs: split, features, scalers, MLlib regressors, search, neural net.

All train on customers whose split hash puts them in training and score the
rest. Models are saved under fixed names, in place of earlier ones, or to a new
folder ``model_dir``, and loaded back for scoring.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareworth.operators import neural
from fareworth.operators import regression as reg
from fareworth.operators import transactions as tx_ops
from fareworth.operators.lifetime import regression_metrics as metrics_of
from fareworth.operators.split import is_train, split_customers as split_of
from fareworth.sources.outputs import latest_version, output_folder, replace_output
from fareworth.sources.tables import Tables
from fareworth.session import materialize

KEY = "user_id"
VALIDATION_SEED = 1

# Names of saved models.
BOOSTED, STACKED, NEURAL = "boosted_clv_model", "stacked_clv_model", "neural_clv_model"


def save_model(spark: SparkSession, name: str, save: Callable[[str], None], model_dir: str | None = None) -> str:
    """Save a model under its name, or to the new folder ``model_dir``; returns its path."""
    if model_dir:
        save(model_dir)
        return model_dir
    replace_output(spark, output_folder(spark, name), save)
    return latest_version(spark, output_folder(spark, name))


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV features with the split flag, materialized for the several passes of a fit."""
    clv = tx_ops.clv_features(Tables(spark, data_dir).bookings)
    return materialize(clv.withColumn("is_train", is_train(F.col(KEY))))


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 training and test assignment of customers."""
    return split_of(tx_ops.clv_features(Tables(spark, data_dir).bookings), KEY)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature array and label per customer, in the order the models expect."""
    return reg.assemble_features(tx_ops.clv_features(Tables(spark, data_dir).bookings))


def normalize_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's features divided by their largest absolute value."""
    return reg.normalize_max(assemble_features(spark, data_dir))


def _assembled_split(spark: SparkSession, data_dir: str):
    assembled = reg.assemble_features(features_table(spark, data_dir), keep=("is_train",))
    return assembled, assembled.where(F.col("is_train")), assembled.where(~F.col("is_train"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled to the range seen on training customers."""
    assembled, train, _ = _assembled_split(spark, data_dir)
    return reg.minmax_scale(assembled, reg.feature_ranges(train)).select(KEY, "features", "label")


def _score_test(model, test: DataFrame) -> DataFrame:
    return model.transform(reg.with_vector(test)).select(KEY, "label", "prediction")


def lasso_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on standardised features, penalty by 5-fold CV; test predictions."""
    _, train, test = _assembled_split(spark, data_dir)
    return _score_test(reg.cv_linear(1.0).fit(reg.with_vector(train)), test)


def elastic_net_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (l1 share 0.25, tolerance 1e-3), penalty by 5-fold CV; test predictions."""
    _, train, test = _assembled_split(spark, data_dir)
    return _score_test(reg.cv_linear(0.25, tol=1e-3).fit(reg.with_vector(train)), test)


def _fit_boosted(spark: SparkSession, data_dir: str):
    _, train, test = _assembled_split(spark, data_dir)
    return reg.boosted_trees().fit(reg.with_vector(train)), test


def boosted_trees_clv(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Gradient-boosted trees (100 trees, depth 3), saved; test predictions."""
    model, test = _fit_boosted(spark, data_dir)
    save_model(spark, BOOSTED, lambda path: model.write().save(path), model_dir)
    return _score_test(model, test)


def regression_metrics(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None
                       ) -> DataFrame:
    """MSE and R2 of a prediction table; by default the boosted trees' test predictions."""
    preds = predictions if predictions is not None else boosted_trees_clv(spark, data_dir)
    return metrics_of(preds, "label", "prediction")


def _labelled(table: DataFrame) -> DataFrame:
    return table.withColumn("label", F.col(reg.LABEL).cast("double"))


def supervised_clv_stacked(spark: SparkSession, data_dir: str, model_dir: str | None = None
                           ) -> DataFrame:
    """Fit the stacked pipeline on training customers, save it, reload it and report test error."""
    table = _labelled(features_table(spark, data_dir))
    train, test = table.where(F.col("is_train")), table.where(~F.col("is_train"))
    model = reg.stacked_pipeline().fit(train.drop(reg.LABEL))
    path = save_model(spark, STACKED, lambda path: model.write().save(path), model_dir)
    scored = PipelineModel.load(path).transform(test.drop(reg.LABEL))
    m = metrics_of(scored, "label", "prediction")
    n_train = train.count()
    return m.select(F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_test"), "mse", "r2")


def search_clv_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Search preprocessing and regressors by CV error, stop after five rounds without gain,
    save the best pipeline; one row per evaluated candidate."""
    table = _labelled(features_table(spark, data_dir)).drop(reg.LABEL)
    train = table.where(F.col("is_train"))
    result = reg.search_pipelines(train)
    path = save_model(spark, "searched_clv_model", lambda path: result.model.write().save(path), model_dir)
    best = result.best.describe()
    rows = [(i, desc, err, imp, desc == best, path) for i, desc, err, imp in result.rounds]
    return spark.createDataFrame(rows, "round int, candidate string, cv_mse double, "
                                       "improved boolean, is_best boolean, model_path string")


def _neural_split(spark: SparkSession, data_dir: str):
    assembled, train, test = _assembled_split(spark, data_dir)
    inner = is_train(F.col(KEY), VALIDATION_SEED, 0.8)
    return train.where(inner), train.where(~inner), test


def train_neural(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Select a network shape on validation users, train it, save it; returns the model path."""
    fit_rows, valid, _ = _neural_split(spark, data_dir)
    model, _ = neural.select_and_fit(fit_rows, valid)
    return save_model(spark, NEURAL, lambda path: neural.save(model, spark, path), model_dir)


def neural_clv_regressor(spark: SparkSession, data_dir: str, model_dir: str | None = None
                         ) -> DataFrame:
    """Feed-forward network chosen on validation users, trained 100 epochs, saved, reloaded
    and used to score test customers."""
    _, _, test = _neural_split(spark, data_dir)
    path = train_neural(spark, data_dir, model_dir)
    return neural.score(test, neural.load(spark, path)).select(KEY, "label", "prediction")


def auto_clv_regressor(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       target: str = reg.LABEL, key: str = KEY) -> DataFrame:
    """Train on all numeric non-key columns of the feature table for ``target``; the pipeline
    (casting, imputation, model) is saved as one folder and reloaded to score test users."""
    table = features_table(spark, data_dir)
    labelled = table.withColumn("label", F.col(target).cast("double"))
    features = [c for c in reg.auto_features(table.drop("is_train"), target, key)]
    train = labelled.where(F.col("is_train")).drop(target)
    test = labelled.where(~F.col("is_train")).drop(target)
    model, _ = reg.auto_regressor(train, features)
    path = save_model(spark, "auto_clv_model", lambda path: model.write().save(path), model_dir)
    return PipelineModel.load(path).transform(test).select(key, "label", "prediction")


def score_saved_model(spark: SparkSession, data_dir: str, name: str = BOOSTED, model_dir: str | None = None) -> DataFrame:
    """Score test customers with a model that an earlier job saved under ``name``, or in ``model_dir``.

    If there is none yet, the job that saves it runs first.
    """
    find = lambda: model_dir or latest_version(spark, output_folder(spark, name))
    if not find():
        {BOOSTED: boosted_trees_clv, STACKED: supervised_clv_stacked, NEURAL: train_neural}[name](spark, data_dir)
    path = find()
    if name == STACKED:
        test = _labelled(features_table(spark, data_dir)).where(~F.col("is_train")).drop(reg.LABEL)
        return PipelineModel.load(path).transform(test).select(KEY, "label", "prediction")
    _, _, test = _assembled_split(spark, data_dir)
    if name == NEURAL:
        return neural.score(test, neural.load(spark, path)).select(KEY, "label", "prediction")
    return _score_test(GBTRegressionModel.load(path), test)


def score_external_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         load_model: Callable[[], Callable] | None = None) -> DataFrame:
    """Score test customers' six features with a model trained elsewhere.

    ``load_model`` runs once per Python worker and returns the predicting
    function of a model of any library (see ``neural.score_loaded``). Without
    it, the network saved in ``model_dir`` or under its name by an earlier job
    is used; if there is none, one is trained and saved first.
    """
    _, _, test = _assembled_split(spark, data_dir)
    if load_model is not None:
        return neural.score_loaded(test, load_model).select(KEY, "prediction")
    path = model_dir or latest_version(spark, output_folder(spark, NEURAL)) or train_neural(spark, data_dir)
    return neural.score(test, neural.load(spark, path)).select(KEY, "prediction")


def feature_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test customer's six features as a JSON object in model order (nulls kept)."""
    table = features_table(spark, data_dir).where(~F.col("is_train"))
    record = F.to_json(F.struct(*[F.col(c) for c in reg.FEATURES]), {"ignoreNullFields": "false"})
    return table.select(KEY, record.alias("record"))
