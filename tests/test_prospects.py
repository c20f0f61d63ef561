"""Ratings, win chances, early factors and forecasts against dense solvers and their laws, on made-up games."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders as b
from matchframe import METRICS
from matchframe.operators import documents as docs
from matchframe.operators import prospects as pro
from matchframe.operators import series as ser
from matchframe.operators.logistic import fit_logistic
from matchframe.operators.ratings import RATING_PER_STRENGTH, decided_games, player_ratings
from matchframe.plans.storage import StepTables


@pytest.fixture()
def steps(spark, scratch):
    return StepTables(spark, str(scratch / "steps"))


def game(match_id, blue, red, blue_won, mode="CLASSIC"):
    players = [b.participant(p, 10, 0) | {"teamId": 100 if p in blue else 200, "win": (p in blue) == blue_won if blue_won is not None else None} for p in blue + red]
    return b.match_row(f"data/x/match_{match_id}.json", match_id, blue + red, players, 1800, mode=mode)


def decided(spark, rows):
    fields = {"roster": F.col("metadata.participants"), "game_mode": F.col("info.gameMode"), "participants": docs.participant_parts("teamId", "win")}
    return decided_games(docs.kept_matches(b.match_docs(spark, rows), fields))


def best_strengths(inputs, won):
    """The same optimum by Newton steps on the whole matrix."""
    s = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ s))
        s += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + np.eye(len(s)), inputs.T @ (won - p) - s)
    return s


def test_ratings_equal_a_dense_solution(spark, steps):
    rng = np.random.default_rng(3)
    names = [f"p{i}" for i in range(30)]
    strong = rng.standard_normal(30)
    rows, inputs, won = [], [], []
    for i in range(120):
        chosen = rng.choice(30, 6, replace=False)
        chosen[0] = 0 if 0 not in chosen else chosen[0]  # one player is in every game
        side = np.zeros(30)
        side[chosen[:3]], side[chosen[3:]] = 1, -1
        inputs.append(side)
        won.append(rng.random() < 1 / (1 + np.exp(-side @ strong)))
        rows.append(game(f"G{i}", [names[c] for c in chosen[:3]], [names[c] for c in chosen[3:]], bool(won[-1])))
    rows += [game("U", names[:3], names[3:6], True, mode="URF"), game("N", names[:3], names[3:6], None), game("E", names[:3], [], True)]
    found = player_ratings(decided(spark, rows), steps).toPandas().set_index("puuid")
    inputs, won = np.array(inputs), np.array(won, dtype=float)
    expected = 1500 + RATING_PER_STRENGTH * best_strengths(inputs, won)
    assert np.allclose(found.loc[names, "rating"], expected, rtol=2e-4)
    assert found["rating"].mean() == pytest.approx(1500, abs=0.1)
    assert (found.loc[names, "n_games"] == np.abs(inputs).sum(axis=0)).all()
    assert (found.loc[names, "n_wins"] == (inputs == np.where(won, 1, -1)[:, None]).sum(axis=0)).all()


def test_ratings_without_decided_games(spark, steps):
    assert player_ratings(decided(spark, [game("N", ["a"], ["b"], None)]), steps).count() == 0


def test_rating_steps_move_no_names(spark, steps):
    written = {}

    def persist(df, label):
        written.setdefault(label, []).append({kind for _, kind in df.select("*").dtypes})
        return steps(df, label)

    player_ratings(decided(spark, [game("G1", ["a", "b"], ["c", "d"], True), game("G2", ["a", "c"], ["b", "d"], False)]), persist)
    assert len(written["games"]) > 1 and len(written["players"]) > 1
    assert not any("string" in kind for label in ("games", "players") for kinds in written[label] for kind in kinds)


def test_logistic_regressions_of_groups_equal_dense_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(x), float(y), bool(rng.random() < 1 / (1 + np.exp(-(x * k - y))))) for k, g in enumerate(["a", None, "b"]) for x, y in rng.standard_normal((80, 2))]
    rows += [("all true", 1.0, 2.0, True)] * 5
    found = fit_logistic(spark.createDataFrame(rows, "g string, x double, y double, label boolean"), "g", [F.lit(1), F.col("x"), F.col("y")], F.col("label"))
    assert set(found) == {"a", "b", None, "all true"}
    for group, weights in found.items():
        part = np.array([[1, x, y, label] for g, x, y, label in rows if g == group], dtype=float)
        assert np.allclose(weights, best_strengths(part[:, :3], part[:, 3]), atol=1e-7)


LEADS = "match_id string, frame_idx int, won boolean, gold_lead bigint, kill_lead bigint, gold_total bigint, trend bigint"


def leads(spark, games, flip=None):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(games):
        won = bool(rng.random() < 0.5)
        for frame in range(20):
            lead = int(rng.normal((1 if won else -1) * 100 * frame, 500))
            rows.append((f"G{g}", frame, won != (f"G{g}" == flip), lead, lead // 300, 5000 * (frame + 1), lead // 4))
    return spark.createDataFrame(rows, LEADS)


def test_no_game_trains_the_model_that_scores_it(spark):
    """Turning a game's result around changes chances of other games only."""
    before = pro.win_chances(leads(spark, 40)).toPandas().set_index(["match_id", "frame_idx"])["p_win"]
    after = pro.win_chances(leads(spark, 40, flip="G7")).toPandas().set_index(["match_id", "frame_idx"])["p_win"]
    changed = (before - after).abs().groupby("match_id").max()
    assert changed["G7"] < 1e-12 and (changed > 1e-9).sum() >= 10
    won = leads(spark, 40).toPandas().set_index(["match_id", "frame_idx"])["won"]
    assert ((before - won) ** 2).mean() < 0.2


@pytest.mark.parametrize("games", [1, 2, 3])
def test_every_game_is_scored_if_there_is_another(spark, games):
    assert pro.win_chances(leads(spark, games)).toPandas()["p_win"].isna().all() == (games == 1)
    assert pro.win_chances(leads(spark, games)).where("p_win IS NULL").count() == (20 if games == 1 else 0)


SERIES = "match_id string, participant_id int, frame_idx int, " + ", ".join(f"{m} bigint" for m in METRICS)


def test_gaps_are_filled_with_the_last_known_value(spark):
    rows = [("G", 1, 1, 5, None, 0, 0, 0, 0, 0), ("G", 1, 2, None, 700, 1, 0, 0, 0, 0), ("G", 1, 5, 9, 800, 1, 2, 0, 0, 0), ("G", 2, 6, 1, 1, 1, 1, 1, 1, 1)]
    counts = spark.createDataFrame([("G", 7)], "match_id string, n_frames int")
    found = ser.gap_filled_series(spark.createDataFrame(rows, SERIES), counts).orderBy("participant_id", "frame_idx").collect()
    assert [(r.participant_id, r.frame_idx, r.filled, r.cs, r.gold, r.assists) for r in found] == [
        (1, 1, False, 5, None, 0), (1, 2, False, 5, 700, 0), (1, 3, True, 5, 700, 0), (1, 4, True, 5, 700, 0),
        (1, 5, False, 9, 800, 2), (1, 6, True, 9, 800, 2), (2, 6, False, 1, 1, 1),
    ]


def test_early_factors_weigh_metrics_of_a_position_together(spark, steps):
    rng = np.random.default_rng(9)
    rows = [(position, bool(rng.random() < 0.5 + 0.4 * np.tanh(gold)), 3, int(1000 * gold), *(int(x) for x in rng.integers(0, 9, 5))) for position in ("TOP", None) for gold in rng.standard_normal(200)]
    found = pro.early_win_factors(spark.createDataFrame([*rows, ("TOP", None, *[1] * 7)], "position string, win boolean, " + ", ".join(f"{m} bigint" for m in METRICS)), steps).toPandas()
    assert len(found) == 14 and (found["n_rows"] == 200).all() and (found.loc[found["metric"] == "cs", "odds_ratio"] == 1).all()
    for position, part in found.groupby("position", dropna=False):
        table = np.array([r[1:] for r in rows if r[0] == (None if position != "TOP" else "TOP")], dtype=float)
        x = table[:, 1:]
        sd = x.std(axis=0)
        inputs = np.c_[np.ones(len(x)), np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0)]
        expected = np.exp(best_strengths(inputs, table[:, 0])[1:])
        assert np.allclose(part.set_index("metric").loc[list(METRICS), "odds_ratio"], expected, rtol=1e-5)


def test_later_games_are_the_last_fifth_by_start_and_id(spark, steps):
    starts = [3, 1, 1, 2, 2, 2, 0]
    games = spark.createDataFrame([(f"G{i}", start) for i, start in enumerate(starts)], "match_id string, game_start int")
    found = {r.match_id for r in pro.later_games(games, steps, 0.4).where("is_test").collect()}
    assert found == {"G0", "G5", "G4"}


def test_later_frames_change_no_feature_of_earlier_minutes(spark):
    rng = np.random.default_rng(11)
    steps_up = rng.integers(0, 12, (15, len(METRICS))).cumsum(axis=0)
    changed = steps_up.copy()
    changed[9:] += 50
    found = []
    for values in (steps_up, changed):
        series = spark.createDataFrame([("G", 1, i, *map(int, row)) for i, row in enumerate(values)], SERIES)
        rows, features = pro.minute_outlook(ser.minute_intervals(series))
        found.append(rows.select("minute", *features).orderBy("minute").toPandas())
    assert found[0][:9].equals(found[1][:9]) and not found[0][:10].equals(found[1][:10])


@pytest.mark.parametrize("labels", ["mixed", "all weak", "none weak"])
def test_forecast_chance_equals_the_models_and_needs_no_model_in_tasks(spark, labels):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    weak = {"mixed": lambda i: float(i * 7 % 10 < 4 + i % 3), "all weak": lambda i: 1.0, "none weak": lambda i: 0.0}[labels]
    rows = spark.createDataFrame([(float(i % 3), float(i % 5), weak(i)) for i in range(60)], "a double, b double, weak double")
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="weak", regParam=1e-4).fit(vectors)
    chance = pro.regression_chance(model, ["a", "b"])
    assert "UDF" not in rows.select(chance)._jdf.queryExecution().toString()
    of_model = vector_to_array("probability")
    for row in model.transform(vectors).select(chance.alias("p"), of_model.alias("of_model")).collect():
        expected = row.of_model[1] if len(row.of_model) > 1 else 0.0
        assert row.p == pytest.approx(expected, abs=1e-12)
