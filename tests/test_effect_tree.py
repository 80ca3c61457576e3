"""Groups by effect agree with a plain search over all units."""

from __future__ import annotations

import math

import numpy as np

from fieldwork.plans.effect_tree import honest_effect_tree


def _effect(rows):
    treated, control = ([r["converted"] for r in rows if r["treat"] == arm] for arm in (1, 0))
    return np.mean(treated) - np.mean(control) if treated and control else None


def _enough(rows):
    return all(sum(r["treat"] == arm for r in rows) >= 20 for arm in (1, 0))


def _plain_search(units, splits=3):
    tests = [(f"{t} = {v}", lambda r, t=t, v=v: r[t] == v) for t in ("platform", "signup_cohort") for v in sorted({r[t] for r in units})]
    tests += [(f"block <= {k}", lambda r, k=k: r["block"] <= k) for k in sorted({r["block"] for r in units})]
    groups = {(): units}
    for _ in range(splits):
        split = {}
        for conditions, rows in groups.items():
            best = None
            for label, test in tests:
                parts = [[r for r in rows if bool(test(r)) == side] for side in (True, False)]
                choosing = [[r for r in part if r["user_id"] % 2 == 0] for part in parts]
                if all(map(_enough, choosing)):
                    gain = len(choosing[0]) * len(choosing[1]) * (_effect(choosing[0]) - _effect(choosing[1])) ** 2
                    if best is None or gain > best[0]:
                        best = gain, label, parts
            if best:
                split[(*conditions, best[1])], split[(*conditions, f"not {best[1]}")] = best[2]
            else:
                split[conditions] = rows
        groups = split
    return groups


def test_groups_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    units = []
    for i in range(1500):
        platform, cohort = str(rng.choice(["android", "ios", "web"])), str(rng.choice(["cohort_A", "cohort_B"]))
        block, treat = int(rng.integers(1, 6)), int(rng.integers(0, 2))
        chance = 0.2 + treat * (0.5 if platform == "ios" else 0.05 * block)
        units.append(dict(user_id=i, treat=treat, block=block, platform=platform, signup_cohort=cohort, converted=int(rng.random() < chance)))
    found = {tuple(r.conditions): r for r in honest_effect_tree(spark.createDataFrame(units)).collect()}
    wanted = _plain_search(units)
    assert found.keys() == wanted.keys() and len(wanted) > 4
    assert any(c[0] == "platform = ios" for c in wanted)
    for conditions, rows in wanted.items():
        measuring = [r for r in rows if r["user_id"] % 2]
        arms = [[r["converted"] for r in measuring if r["treat"] == arm] for arm in (1, 0)]
        error = math.sqrt(sum(np.var(y, ddof=1) / len(y) for y in arms))
        got = found[conditions]
        assert got.n_units == len(measuring)
        assert np.allclose([got.effect, got.std_error, got.chosen_effect], [_effect(measuring), error, _effect([r for r in rows if not r["user_id"] % 2])])


def test_few_or_no_users_stay_one_group(spark):
    schema = "user_id long, treat int, block int, platform string, signup_cohort string, converted int"
    few = spark.createDataFrame([(1, 1, 1, None, None, 1), (2, 0, 1, "web", None, 0)], schema)
    (row,) = honest_effect_tree(few).collect()
    assert (row.conditions, row.n_units, row.effect, row.std_error, row.chosen_effect) == ([], 1, None, None, None)
    assert not honest_effect_tree(few.limit(0)).collect()
