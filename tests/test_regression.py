"""Supervised CLV: split, feature arrays, scalers, models against the mean, persistence."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareworth.operators import neural
from fareworth.operators.lifetime import regression_metrics
from fareworth.plans import reference_sql, regression
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job", ["split_customers", "assemble_features"])
def test_matches_reference_sql(spark, duck, request, which, job):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(regression, job)(spark, data_dir), duck(data_dir), reference_sql(job))


def test_split_ignores_partitioning(spark, sf01):
    a = sorted(tuple(r) for r in regression.split_customers(spark, sf01).collect())
    b = sorted(tuple(r) for r in regression.split_customers(spark, sf01).repartition(7).collect())
    assert a == b
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.75 < share < 0.85


def test_metrics_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (None, 1.0), (5.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert (r["n"], r["skipped"]) == (3, 1)
    assert r["mse"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(1 - (2 / 3) / np.var([1.0, 3.0, 5.0]))
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert regression_metrics(const).first()["r2"] is None


def _beats_mean(spark, sf_dir, preds):
    table = regression.features_table(spark, sf_dir)
    mean = table.where("is_train").agg(F.avg("target_revenue")).first()[0]
    p = preds.toPandas()
    assert ((p.label - p.prediction) ** 2).mean() < ((p.label - mean) ** 2).mean()


@pytest.mark.parametrize("job", ["lasso_clv", "elastic_net_clv", "boosted_trees_clv"])
def test_models_beat_training_mean(spark, sf01, job):
    _beats_mean(spark, sf01, getattr(regression, job)(spark, sf01))


def test_backprop_matches_finite_differences():
    rng = np.random.default_rng(0)
    w = neural.init_weights(3, (4, 2), seed=1)
    x = rng.normal(size=(7, 3))
    y = rng.normal(size=7)

    def loss(ws):
        return float(np.mean((neural.forward(ws, x)[-1][:, 0] - y) ** 2))

    grads = neural.gradients(w, x, y)
    for k in range(len(w)):
        flat = w[k].ravel()
        for i in range(flat.size):
            plus = [a.copy() for a in w]
            minus = [a.copy() for a in w]
            plus[k].ravel()[i] += 1e-6
            minus[k].ravel()[i] -= 1e-6
            num = (loss(plus) - loss(minus)) / 2e-6
            assert grads[k].ravel()[i] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_neural_fit_save_load(spark, sf01, tmp_path):
    fit_rows, valid, test = regression._neural_split(spark, sf01)
    model = neural.fit_mlp(fit_rows, (16,), epochs=30)
    path = str(tmp_path / "net")
    neural.save(model, spark, path)
    again = neural.load(spark, path)
    a = neural.score(test, model).select("user_id", "prediction").toPandas().sort_values("user_id")
    b = neural.score(test, again).select("user_id", "prediction").toPandas().sort_values("user_id")
    assert np.allclose(a.prediction.to_numpy(), b.prediction.to_numpy(), rtol=0, atol=1e-12)
    _beats_mean(spark, sf01, neural.score(test, model).select("user_id", "label", "prediction"))


def test_scores_with_a_model_of_another_library(spark, sf001):
    def load_model():
        weights = np.arange(1.0, 7.0)  # made up for the test
        return lambda x: x @ weights

    got = regression.score_external_model(spark, sf001, load_model=load_model).toPandas().set_index("user_id")
    want = regression.assemble_features(spark, sf001).toPandas().set_index("user_id").features.loc[got.index]
    assert len(got) and np.allclose(got.prediction, np.nan_to_num(np.array(want.tolist(), float)) @ np.arange(1.0, 7.0))


def test_stacked_pipeline_reports_one_row(spark, sf001, tmp_path):
    out = regression.supervised_clv_stacked(spark, sf001, str(tmp_path / "stacked")).collect()
    assert len(out) == 1
    table = regression.features_table(spark, sf001)
    assert out[0]["n_train"] == table.where("is_train").count()
    assert out[0]["n_test"] == table.where("not is_train").count()


def test_search_stops_after_stale_rounds(spark, sf001, tmp_path):
    out = regression.search_clv_models(spark, sf001, str(tmp_path / "search")).toPandas()
    assert out.is_best.sum() == 1
    last_gain = out[out.improved]["round"].max()
    assert out["round"].max() - last_gain <= 5
