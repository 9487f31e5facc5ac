"""What the role rules know of each answer: read once, and right for codes, missing and repeated answers."""

import numpy as np
import pytest

from tabml.plans.preparation import role_profile

NAN = float("nan")


@pytest.fixture(scope="module")
def interviews(spark):
    days = [0.0, 5.0, 30.0, 88.0, 88.0, 77.0, None, NAN, 12.0, 12.0]  # 88 means none
    codes = [1.0, 60.0, 9.0, 88.0, 55.0, 70.0, None]  # 88 means missing
    rows = [(i // 2, days[i % 10], codes[i % 7], None, 150.25 + i) for i in range(100)]
    return spark.createDataFrame(rows, "respondent_id long, days double, codes double, empty double, weight double").repartition(3)


def test_profile_agrees_with_numpy(interviews):
    got = {r["feature"]: r for r in role_profile(interviews, ["days", "codes", "empty", "weight"]).collect()}
    assert [got[c]["position"] for c in ("days", "codes", "empty", "weight")] == [1, 2, 3, 4]
    assert got["empty"]["n"] == got["empty"]["levels"] == 0 and got["empty"]["median"] is None and got["empty"]["std"] is None
    table = interviews.toPandas()
    for c in ("days", "codes", "weight"):
        x = table[c].to_numpy(float)
        x = x[~np.isnan(x) & ~np.isin(x, [7, 9, 77, 99])]
        x = np.where(x == 88, 0, x) if c == "days" else x[x != 88]
        r = got[c]
        assert (r["n"], r["levels"]) == (len(x), len(set(x)))
        assert (r["yes_no_levels"], r["four_levels"]) == tuple(len(set(x) & known) for known in ({1, 2, 7, 9}, {1, 2, 3, 4, 7, 9}))
        assert (r["median"], r["std"]) == pytest.approx((np.median(x), x.std()))
        assert (r["age_share"], r["weight_share"]) == (((x >= 18) & (x <= 99)).mean(), ((x >= 50) & (x <= 999)).mean())


def test_interviews_are_read_once(spark, interviews):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    role_profile(interviews.mapInArrow(counted, interviews.schema), ["days", "codes", "weight"]).collect()
    assert read.value == interviews.count()
