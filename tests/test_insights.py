"""Effects of themes on ratings, and models judged by stars, on small rows that the tests make up."""

import random

import numpy as np

from revlens.operators.scoring import evaluate_models
from revlens.operators.themes import rating_drivers


def test_theme_effects_equal_a_direct_fit(spark):
    rng = random.Random(2)
    words = ["slow", "login", "fee", "nice"]
    rows = [("A" if i % 3 else "B", " ".join(w.upper() for w in words if rng.random() < 0.4), rng.randint(1, 5)) for i in range(200)]
    rows += [("C", None, 3), ("C", "", 5), (None, "slow", 1), ("A", "slow", None)]
    themes = spark.createDataFrame([(1, "Speed", ["slow", "lag"]), (2, "Access", ["login"]), (3, "Cost", ["fee"]), (12, "Speed", ["never"])],
                                   "theme_rank int, theme string, keywords array<string>")
    got = {(r.bank, r.theme_rank): (r.theme, r.mentions, r.effect)
           for r in rating_drivers(spark.createDataFrame(rows, "bank string, review string, rating int").repartition(3), themes).collect()}
    assert len(got) == 12
    for bank in "ABC":
        mine = [(r, s) for b, r, s in rows if b == bank and s is not None]
        x = np.array([[1.0] + [float(w in (r or "").lower()) for w in ("slow", "login", "fee", "never")] for r, _ in mine])
        # The penalty as further rows: each effect should be 0.
        fit = np.linalg.lstsq(np.vstack([x, np.eye(5)[1:]]), np.array([s for _, s in mine] + [0] * 4, float), rcond=None)[0]
        for column, (rank, theme) in enumerate(((1, "Speed"), (2, "Access"), (3, "Cost"), (12, "Speed")), 1):
            name, mentions, effect = got[bank, rank]
            assert (name, mentions) == (theme, x[:, column].sum()) and abs(effect - fit[column]) < 2e-6


def test_models_are_judged_by_latest_finite_outputs(spark):
    scores = [(1, "a", "m", [0.0, 2.0], 1), (2, "a", "m", [2.0, 0.0], 2), (3, "b", "m", [3.0, 0.0], 1), (4, "c", "m", [2.0, 0.0], 1),
              (5, "d", "m", [0.0, float("nan")], 1), (6, "e", "m", [0.0], 1), (7, "f", "m", None, 1), (8, "a", "only good", [1.0, 1.1], 1), (9, "x", "unmatched", [0.0, 1.0], 1)]
    rated = [("a", 5), ("b", 1), ("c", 2), ("d", 5), ("e", 5), ("f", 1), (None, 5), ("g", 3)]
    got = evaluate_models(spark.createDataFrame(scores, "score_id long, review_id string, model string, logits array<double>, scored_at int"),
                          spark.createDataFrame(rated, "review_id string, rating int")).collect()
    # Of model m, review a ties with c and beats b.
    assert sorted(map(tuple, got)) == [("m", 1, 2, 0, 2, 0.75), ("only good", 1, 0, 1, 0, None)]
