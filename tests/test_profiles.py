"""Account-holder profile steps against DuckDB references and hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareworth.functions.names import name_score
from fareworth.operators import profiles as prof
from fareworth.plans import profiles, reference_sql
from tests.compare import assert_same_rows

JOBS = ["dedup_passengers", "account_ages", "preferred_class_quota", "modal_stations",
        "station_cities", "home_city", "candidate_passengers"]

PASSENGER_DDL = ("user_id long, created_at timestamp_ntz, updated_at timestamp_ntz, name string, "
                 "age int, gender string, food_choice string, berth_choice string, opted_berth int, "
                 "opted_ss_concession int, bedroll_choice int")
USER_DDL = "id long, name string, dob string, gender string"


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, duck, request, which, job):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(profiles, job)(spark, data_dir), duck(data_dir), reference_sql(job))


def test_name_scores(spark):
    cases = [("Ravi Kumar", "RAVI KUMAR.", 100, 100), ("Ravi Kumar", "Kumar Ravi", 100, 100), ("Ravi Kumar", "ravikumar", 100, 100),
             ("Ravi Kumar", "kumarravi", 100, 100), ("Ravi Kumar", "Kumar", 90, 90), ("Ravi Kumar", "Ravi Kumer", 85, 95),
             ("Ravi Kumar", "qux jyxq", 0, 50), ("", "x", 0, 0), ("  ", "x", 0, 0), (None, "x", None, None)]
    rows = spark.createDataFrame(cases, "a string, b string, low int, high int")
    for row in rows.withColumn("score", name_score(F.col("a"), F.col("b"))).collect():
        assert row["score"] is None if row["low"] is None else row["low"] <= row["score"] <= row["high"], row


def _dedup_rows(spark, rows):
    return spark.createDataFrame(rows, PASSENGER_DDL)


def test_age_and_gender_tests(spark):
    # Made-up account born 1989-06-01; saves in late 2019, true age about 30.5.
    users = spark.createDataFrame([(1, "Asha Rao", "1989-06-01", None)], USER_DDL)
    upd = dt.datetime(2019, 12, 1)
    rows = [(1, upd, upd, "a", age, "F", None, None, 0, 0, None) for age in (5, 33, 34, None)]
    cand = prof.candidate_passengers(_dedup_rows(spark, rows), users).collect()
    names_ages = sorted(r["age"] for r in cand)
    assert len(cand) == 3 and names_ages == [30, 30, 30]
    assert all(r["candidates"] == 3 for r in cand)
    users_g = spark.createDataFrame([(2, "B", None, "M")], USER_DDL)
    rows_g = [(2, upd, upd, "b", 40, g, None, None, 0, 0, None) for g in ("M", "F", None)]
    cand_g = prof.candidate_passengers(_dedup_rows(spark, rows_g), users_g).collect()
    assert [r["gender"] for r in cand_g] == ["M"] and cand_g[0]["age"] == 40


def test_name_matching_rules(spark):
    users = spark.createDataFrame([(1, "Ravi Kumar", None, None), (2, "Ravi Kumar", None, None)],
                                  USER_DDL)
    t = dt.datetime(2019, 1, 1)
    rows = [(1, t, t, "zzq xwv", 30, "M", None, None, 0, 0, None),
            (2, t, t, "zzq xwv", 30, "M", None, None, 0, 0, None),
            (2, t, dt.datetime(2019, 2, 1), "qqp yyt", 31, "M", None, None, 0, 0, None)]
    cand = prof.candidate_passengers(_dedup_rows(spark, rows), users)
    holders = {r["user_id"]: r for r in prof.resolve_account_holder(cand).collect()}
    assert 1 in holders and 2 not in holders


def test_tie_gives_one_repeatable_row(spark):
    users = spark.createDataFrame([(3, None, None, None)], USER_DDL)
    t = dt.datetime(2019, 3, 1)
    rows = [(3, t, t, "x", 20, "M", None, None, 0, 0, None),
            (3, t, t, "y", 21, "M", None, None, 0, 0, None),
            (3, t, None, "w", 22, "M", None, None, 0, 0, None)]
    outs = set()
    for parts in (1, 3):
        cand = prof.candidate_passengers(_dedup_rows(spark, rows).repartition(parts), users)
        got = prof.resolve_account_holder(cand).collect()
        assert len(got) == 1
        outs.add(got[0]["name"])
    assert outs == {"y"}


def test_equal_names_score_full_in_every_script(spark):
    names = ["राम कुमार", "王小明", "Иван Петров", "محمد علي", "Γιώργος", "Zoë Müller", "김 민준", "அருண் குமார்", "O'Brien 3"]
    rows = spark.createDataFrame([(n, m) for n in names for m in names], "a string, b string")
    for row in rows.withColumn("score", name_score(F.col("a"), F.col("b"))).collect():
        assert row["score"] == 100 if row["a"] == row["b"] else row["score"] < 60, row
    folded = spark.createDataFrame([("Zoe\u0308 MULLER", "Zoë Müller"), ("Straße Øre", "strasse ore"), ("Пётр", "ПЕТР"),
                                    ("कि", "की")], "a string, b string")
    assert [r[0] for r in folded.select(name_score(F.col("a"), F.col("b"))).collect()] == [100, 100, 100, 50]


def test_account_with_a_name_in_another_script_keeps_its_holder(spark):
    users = spark.createDataFrame([(5, "राम कुमार", None, None)], USER_DDL)
    t = dt.datetime(2019, 1, 1)
    rows = [(5, t, t, "राम कुमार", 30, "M", None, None, 0, 0, None), (5, t, dt.datetime(2019, 2, 1), "सीता देवी", 28, "F", None, None, 0, 0, None),
            (5, t, t, "王小明", 31, "M", None, None, 0, 0, None)]
    got = prof.resolve_account_holder(prof.candidate_passengers(_dedup_rows(spark, rows), users)).collect()
    assert [r["name"] for r in got] == ["राम कुमार"]


def test_home_city_cases(spark):
    stations = spark.createDataFrame([("A1", 1), ("A2", 1), ("B1", 2), ("C1", None)],
                                     "code string, city_id int")
    cities = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "id int, name string")
    rows = [
        (1, 1, "A1", "A2"),             # {Alpha} & {Alpha} -> Alpha
        (2, 2, "A1", "B1"), (3, 2, "B1", "A1"),   # {Alpha, Beta} both sides -> null
        (4, 3, "A1", "A1"), (5, 3, "ZZ", "ZZ"),   # {Alpha, unknown} -> null
        (6, 4, "A1", "B1"),             # {} -> null
    ]
    b = spark.createDataFrame(rows, "id long, user_id long, origin string, dest string") \
        .withColumn("pnr_number", F.lit("P"))
    got = {r["user_id"]: r["city"] for r in prof.home_city(b, stations, cities).collect()}
    assert got == {1: "Alpha", 2: None, 3: None, 4: None}


def test_mode_ties_and_nulls(spark):
    b = spark.createDataFrame([(1, 1, "SL", None), (2, 1, "3A", None), (3, 2, None, None)],
                              "id long, user_id long, travel_class string, quota string") \
        .withColumn("pnr_number", F.lit("P"))
    got = {r["user_id"]: (r["travel_class"], r["quota"]) for r in prof.preferred_class_quota(b).collect()}
    assert got == {1: ("3A", None), 2: (None, None)}


def test_profile_is_one_row_per_user(spark, sf01):
    prof_df = profiles.build_user_profile(spark, sf01)
    assert prof_df.columns == ["user_id", "age", "gender", "city", "travel_class", "quota",
                               "food_choice", "berth_choice", "opted_berth", "opted_ss_concession",
                               "bedroll_choice"]
    assert prof_df.count() == prof_df.select("user_id").distinct().count()
    matches = profiles.best_name_matches(spark, sf01).toPandas()
    assert (matches.name_score >= 60).all() and matches.groupby("user_id").size().max() <= 10
