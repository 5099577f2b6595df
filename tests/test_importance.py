import datetime as dt
import random

import pytest

from crease.plans import models


@pytest.mark.parametrize("name", ["logistic_regression", "gbt"])
def test_a_deciding_feature_ranks_first_and_an_unused_one_has_none(spark, name):
    """Made-up rows: one feature decides the label, one never varies, the others are noise."""
    rng = random.Random(6)
    rows = []
    for i in range(240):
        won = rng.randrange(2)
        noise = [rng.random() for _ in models.FEATURES[2:]]
        rows.append((f"m{i:03}", dt.date(2020, 1, 1) + dt.timedelta(days=i), won, 1.0, won * 2 + rng.random(), *noise))
    columns = ["match_id", "match_date", models.LABEL, *models.FEATURES]
    data = models.with_folds(spark.createDataFrame(rows, columns))
    found = {r.feature: r for r in models.importance_by_scrambling(data, name, repeats=2).collect()}
    again = {r.feature: r for r in models.importance_by_scrambling(data, name, repeats=2).collect()}
    decides, constant = models.FEATURES[1], models.FEATURES[0]
    assert found[decides].rank == 1 and found[decides].importance > 0.2
    assert found[constant].importance == 0 and found[constant].importance_std == 0
    assert all(abs(found[f].importance) < 0.1 for f in models.FEATURES[2:])
    assert {f: r.importance for f, r in found.items()} == pytest.approx({f: r.importance for f, r in again.items()})
