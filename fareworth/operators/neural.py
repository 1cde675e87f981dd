"""Feed-forward neural regressor trained with Spark: local steps, then model averaging.

MLlib has no neural regressor, so this one is small and explicit: a
multilayer perceptron with ReLU hidden layers and a linear output, trained on
standardised features and label with squared error and Adam. Each Spark job
sends out the current weights; every partition streams its rows in Arrow
batches, runs a few epochs of mini-batch steps over each, and returns its
weights and row count. Spark averages them, so the driver gets one set only.

Network shapes are compared on a validation share of the training users; the
best is trained for the full number of epochs. Saved models are one-row
Parquet tables of the weights, so they live on the shared file system and
load back exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareworth.session import materialize, ship_package

DEFAULT_SHAPES = ((16,), (32, 16), (64, 32))
EPOCHS = 100
SELECT_EPOCHS = 20
EPOCHS_PER_ROUND = 5
BATCH = 64
LEARNING_RATE = 1e-3
SEED = 0


@dataclass
class MLP:
    """Weights of a fitted network and the standardisation it was trained with."""

    shape: tuple
    weights: list = field(default_factory=list)
    x_mean: np.ndarray | None = None
    x_std: np.ndarray | None = None
    y_mean: float = 0.0
    y_std: float = 1.0

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def shapes(self) -> list[tuple[int, ...]]:
        return [w.shape for w in self.weights]

    def predict(self, x: np.ndarray) -> np.ndarray:
        h = (np.nan_to_num(x) - self.x_mean) / self.x_std
        z = forward(self.weights, h)[-1][:, 0]
        return z * self.y_std + self.y_mean


def init_weights(n_in: int, shape: tuple, seed: int = SEED) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *shape, 1]
    out = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(rng.normal(0, np.sqrt(2.0 / a), (a, b)))
        out.append(np.zeros(b))
    return out


def forward(weights, x):
    acts = [x]
    h = x
    n_layers = len(weights) // 2
    for k in range(n_layers):
        h = h @ weights[2 * k] + weights[2 * k + 1]
        if k < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return acts


def gradients(weights, x, y):
    acts = forward(weights, x)
    n_layers = len(weights) // 2
    delta = (acts[-1][:, 0] - y)[:, None] * (2.0 / len(y))
    grads = [None] * len(weights)
    for k in range(n_layers - 1, -1, -1):
        grads[2 * k] = acts[k].T @ delta
        grads[2 * k + 1] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ weights[2 * k].T) * (acts[k] > 0)
    return grads


def _unflatten(flat, shapes):
    out, i = [], 0
    for s in shapes:
        n = int(np.prod(s))
        out.append(flat[i:i + n].reshape(s))
        i += n
    return out


def _train_partition(flat0, shapes, epochs, seed, x_mean, x_std, y_mean, y_std, n_feat):
    """Adam steps over the rows of a partition, one Arrow batch in memory at a time.

    Yields a row per weight: its position, its value times the rows seen, and the rows seen.
    """
    def run(batches):
        w = _unflatten(np.array(flat0, dtype=np.float64), shapes)
        m = [np.zeros_like(a) for a in w]
        v = [np.zeros_like(a) for a in w]
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        step = rows = 0
        for b in batches:
            if not b.num_rows:
                continue
            cols = [b.column(f"x{i}").to_numpy(zero_copy_only=False) for i in range(n_feat)]
            x = (np.nan_to_num(np.column_stack(cols).astype(np.float64)) - x_mean) / x_std
            y = (b.column("y").to_numpy(zero_copy_only=False).astype(np.float64) - y_mean) / y_std
            rows += len(y)
            for _ in range(epochs):
                order = rng.permutation(len(y))
                for s in range(0, len(y), BATCH):
                    idx = order[s:s + BATCH]
                    g = gradients(w, x[idx], y[idx])
                    step += 1
                    for k in range(len(w)):
                        m[k] = 0.9 * m[k] + 0.1 * g[k]
                        v[k] = 0.999 * v[k] + 0.001 * g[k] ** 2
                        mh = m[k] / (1 - 0.9 ** step)
                        vh = v[k] / (1 - 0.999 ** step)
                        w[k] = w[k] - LEARNING_RATE * mh / (np.sqrt(vh) + 1e-8)
        if rows:
            flat = np.concatenate([a.ravel() for a in w])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * rows),
                 pa.array(np.full(len(flat), float(rows)))], names=["pos", "w", "n"])
    return run


def _design(df: DataFrame, features: str = "features", label: str = "label", n_feat: int = 6):
    cols = [F.element_at(F.col(features), i + 1).cast("double").alias(f"x{i}") for i in range(n_feat)]
    return df.select(*cols, F.col(label).cast("double").alias("y"))


def fit_mlp(train: DataFrame, shape: tuple, epochs: int = EPOCHS, n_feat: int = 6,
            seed: int = SEED) -> MLP:
    """Train one network shape on rows with a features array and a label."""
    ship_package(train.sparkSession)
    design = materialize(_design(train, n_feat=n_feat))
    stats = design.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(n_feat)],
                       *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(n_feat)],
                       F.avg("y").alias("my"), F.stddev_pop("y").alias("sy")).first()
    x_mean = np.array([stats[f"m{i}"] or 0.0 for i in range(n_feat)])
    x_std = np.array([stats[f"s{i}"] or 1.0 for i in range(n_feat)])
    x_std[x_std == 0] = 1.0
    y_mean = float(stats["my"] or 0.0)
    y_std = float(stats["sy"] or 1.0) or 1.0
    weights = init_weights(n_feat, shape, seed)
    shapes = [w.shape for w in weights]
    flat = np.concatenate([w.ravel() for w in weights])
    done = 0
    rnd = 0
    while done < epochs:
        local = min(EPOCHS_PER_ROUND, epochs - done)
        # Spark averages the weights: the driver gets one number for each, however many partitions.
        rows = design.mapInArrow(
            _train_partition(flat.tolist(), shapes, local, seed + rnd, x_mean, x_std, y_mean,
                             y_std, n_feat),
            "pos int, w double, n double").groupBy("pos").agg(
                (F.sum("w") / F.sum("n")).alias("w")).collect()
        for r in rows:
            flat[r["pos"]] = r["w"]
        done += local
        rnd += 1
    design.unpersist()
    return MLP(tuple(shape), _unflatten(flat, shapes), x_mean, x_std, y_mean, y_std)


def validation_mse(model: MLP, df: DataFrame) -> float:
    scored = score(df, model)
    return float(scored.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0])


def select_and_fit(train: DataFrame, valid: DataFrame, shapes=DEFAULT_SHAPES,
                   epochs: int = EPOCHS, select_epochs: int = SELECT_EPOCHS):
    """Compare shapes on the validation rows, then train the best for ``epochs``."""
    trials = []
    for shape in shapes:
        trial = fit_mlp(train, shape, select_epochs)
        trials.append((validation_mse(trial, valid), shape))
    best = min(trials)[1]
    return fit_mlp(train.unionByName(valid), best, epochs), trials


def save(model: MLP, spark: SparkSession, path: str) -> None:
    """Write the network as a one-row Parquet table to a new folder."""
    row = {"shape": list(model.shape), "layer_shapes": [list(s) for s in model.shapes()],
           "weights": model.flat().tolist(), "x_mean": model.x_mean.tolist(),
           "x_std": model.x_std.tolist(), "y_mean": model.y_mean, "y_std": model.y_std}
    schema = ("shape array<int>, layer_shapes array<array<int>>, weights array<double>, "
              "x_mean array<double>, x_std array<double>, y_mean double, y_std double")
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> MLP:
    r = spark.read.parquet(path).first()
    shapes = [tuple(s) for s in r["layer_shapes"]]
    return MLP(tuple(r["shape"]), _unflatten(np.asarray(r["weights"], dtype=np.float64), shapes),
               np.asarray(r["x_mean"]), np.asarray(r["x_std"]), float(r["y_mean"]),
               float(r["y_std"]))


def score(df: DataFrame, model: MLP, features: str = "features", n_feat: int = 6) -> DataFrame:
    """Add ``prediction``; the network is built once per Python worker and applied to batches."""
    payload = (model.shape, [w.tolist() for w in model.weights], model.x_mean.tolist(),
               model.x_std.tolist(), model.y_mean, model.y_std)

    def build():
        shape, ws, xm, xs, ym, ys = payload
        return MLP(shape, [np.asarray(w) for w in ws], np.asarray(xm), np.asarray(xs), ym, ys).predict

    return score_loaded(df, build, features, n_feat)


def score_loaded(df: DataFrame, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 features: str = "features", n_feat: int = 6) -> DataFrame:
    """Add ``prediction`` by a model of any library.

    ``load_model`` runs once per Python worker and returns a function from an
    array with a row of features per customer to their predictions. Null
    features are 0.
    """
    ship_package(df.sparkSession)

    def make_predict_fn():
        predict = load_model()
        return lambda x: predict(x.astype(np.float64))

    udf = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=4096,
                            input_tensor_shapes=[[n_feat]])
    filled = F.transform(F.col(features), lambda v: F.coalesce(v, F.lit(0.0)))
    return df.withColumn("prediction", udf(filled))


__all__ = ["MLP", "fit_mlp", "load", "save", "score", "score_loaded", "select_and_fit", "validation_mse"]
