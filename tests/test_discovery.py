"""Subgroup and proxy searches against pandas, and saved audits judged again."""

from __future__ import annotations

import math
from itertools import combinations

import pandas as pd
import pytest

from equiscope.plans import audits, discovery


def test_subgroups_of_all_choices(spark):
    rows = [("f", "a", 1, 1), ("f", "b", 0, 1), ("m", "a", 1, 0), ("m", None, 0, 0), ("m", "a", 1, 1), (None, "b", 0, 0)]
    found = {
        r["subgroup"]: r
        for r in discovery.subgroup_rates(
            spark.createDataFrame(rows, "sex string, area string, label int, decision int"), ["sex", "area"]
        ).collect()
    }
    frame = pd.DataFrame(rows, columns=["sex", "area", "label", "decision"]).fillna("Unknown")
    expected = {}
    for size in (1, 2):
        for names in combinations(["sex", "area"], size):
            for values, own in frame.groupby(list(names)):
                expected[" | ".join(f"{n}={v}" for n, v in zip(names, values))] = own
    assert found.keys() == expected.keys()
    for name, own in expected.items():
        assert (found[name]["group_size"], found[name]["ppr"]) == (len(own), own["decision"].mean())
        assert found[name]["ppr_ratio"] == pytest.approx(own["decision"].mean() / frame["decision"].mean())
    assert found["sex=Unknown"]["tpr"] is None and found["sex=Unknown"]["tpr_ratio"] is None
    assert found["sex=f"]["tpr_ratio"] == pytest.approx(1 / (2 / 3))


def test_proxy_strength(spark):
    rows = [("f", 1.0, "x", 5.0), ("f", 2.0, "x", 5.0), ("m", 4.0, "y", 5.0), ("m", float("nan"), "x", 5.0),
            ("m", 6.0, None, 5.0), (None, 9.0, "y", 5.0)]
    frame = spark.createDataFrame(rows, "sex string, pay double, job string, same double")
    found = {r["feature"]: (r["rows"], r["strength"])
             for r in discovery.proxy_strength(frame, ["sex"], ["pay", "same"], ["job"]).collect()}
    # pay: mean 3.25, groups at 1.5 and 5. job: the table (2, 0), (1, 1) has a chi-square of 4/3.
    assert found["pay"] == (4, pytest.approx(math.sqrt(12.25 / 14.75)))
    assert found["job"] == (4, pytest.approx(math.sqrt(1 / 3)))
    assert found["same"] == (5, None)
    empty = discovery.proxy_strength(frame.limit(0), ["sex"], ["pay"], ["job"]).collect()
    assert [(r["rows"], r["strength"]) for r in empty] == [(0, None)] * 2
