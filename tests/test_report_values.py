"""Values of the reports and of the holdout curve against a separate calculation."""

import numpy as np
import pandas as pd
import pytest

from fareworth.operators import lifetime as lt
from fareworth.operators import reports
from fareworth.plans import lifetime
from tests.test_lifetime import fine_mean_events

KEYS = ["grouping", "grp"]


@pytest.fixture(scope="module")
def customers():
    """Made-up customers with score and segment; some have no row in the other tables."""
    make = np.random.default_rng(12)
    score = make.integers(0, 5, 400)
    return pd.DataFrame({"user_id": np.arange(400), "score": score, "segment": np.where(score < 3, "Low-Value", "High-Value"),
                         "age": [None if a < 12 else int(a) for a in make.integers(5, 80, 400)],
                         "city": [None if c == 0 else f"c{c:02d}" for c in make.integers(0, 30, 400)],
                         "prob_alive": make.uniform(size=400), "risk": make.integers(0, 6, 400), "competitors": make.integers(0, 5, 400)})


def both(df):
    """Rows under their score and under their segment."""
    return pd.concat([df.assign(grouping="score", grp=df.score.astype(str)), df.assign(grouping="segment", grp=df.segment)])


def frames(spark, customers, *columns):
    known = customers[customers.user_id % 7 != 0]
    ddl = {"age": "int", "city": "string", "prob_alive": "double", "risk": "int", "competitors": "int"}
    plain = {"int": int, "string": str, "double": float}
    rows = [(int(user), *(None if pd.isna(v) else plain[ddl[c]](v) for c, v in zip(columns, values)))
            for user, *values in known[["user_id", *columns]].itertuples(index=False)]
    return (spark.createDataFrame(customers[["user_id", "score", "segment"]]),
            spark.createDataFrame(rows, ", ".join(["user_id long", *(f"{c} {ddl[c]}" for c in columns)])), both(known))


def test_age_report(spark, customers):
    segments, profile, rows = frames(spark, customers, "age")
    got = reports.age_report(segments, profile).toPandas().set_index(KEYS).sort_index()
    ages = rows.assign(age=rows.age.astype(float)).groupby(KEYS).age
    assert got.users.tolist() == ages.size().tolist() and got.n.tolist() == ages.count().tolist()
    for column, want in (("mean", ages.mean()), ("std", ages.std()), ("min", ages.min()), ("q25", ages.quantile(0.25)),
                         ("q50", ages.quantile(0.5)), ("q75", ages.quantile(0.75)), ("max", ages.max())):
        assert got[column].astype(float).tolist() == pytest.approx(want.tolist()), column


def test_city_report(spark, customers):
    segments, profile, rows = frames(spark, customers, "city")
    got = reports.city_report(segments, profile).toPandas()
    want = []
    for (grouping, grp), group in rows.dropna(subset=["city"]).groupby(KEYS):
        ranked = sorted((-n, city) for city, n in group.city.value_counts().items())[:20]
        want += [(grouping, grp, city, -n, i + 1) for i, (n, city) in enumerate(ranked)]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want)


@pytest.mark.parametrize("report, columns", [(reports.churn_report, ["prob_alive", "risk"]), (reports.competitor_report, ["competitors"])])
def test_churn_and_competitor_reports(spark, customers, report, columns):
    segments, table, rows = frames(spark, customers, *columns)
    got = report(segments, table).toPandas().set_index(KEYS).sort_index()
    groups = rows.groupby(KEYS)
    assert got.users.tolist() == groups.size().tolist()
    for column in columns:
        for kind in ("mean", "min", "max"):
            assert got[f"{column}_{kind}"].tolist() == pytest.approx(groups[column].agg(kind).tolist())


def test_holdout_curve(spark, sf001):
    rows = lifetime.calibration_holdout(spark, sf001)
    m = lt.fit_bgnbd(rows, "frequency_cal", "recency_cal", "T_cal")
    rows = rows.toPandas()
    rows = rows[rows.frequency_cal <= 6]

    def predicted(r):
        x = r.frequency_cal
        odds = m.a / (m.b + x - 1) * ((m.alpha + r.T_cal) / (m.alpha + r.recency_cal)) ** (m.r + x) if x else 0
        return fine_mean_events(m.a, m.b + x, m.r + x, r.duration_holdout / (m.alpha + r.T_cal)) / (1 + odds)

    want = rows.assign(predicted=[predicted(r) for r in rows.itertuples()]).groupby("frequency_cal")
    got = lifetime.holdout_curve(spark, sf001).toPandas().set_index("frequency_cal").sort_index()
    assert got.users.tolist() == want.size().tolist()
    assert got.actual.tolist() == pytest.approx(want.frequency_holdout.mean().tolist())
    assert got.predicted.tolist() == pytest.approx(want.predicted.mean().tolist(), rel=1e-6)
