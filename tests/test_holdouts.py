"""Cross-validated and out-of-time audits against models fitted with pandas and NumPy."""

from __future__ import annotations

import pandas as pd
import pytest

from equiscope.operators import mitigate
from equiscope.plans import holdouts
from tests.plain_model import PlainModel, accuracy_and_gaps, current_rows


def test_folds_are_even_and_stable(spark):
    rows = spark.range(1003).selectExpr("id", "int(id % 7 = 0) AS label")
    dealt = mitigate.deal_folds(rows, "id").toPandas()
    sizes = dealt.groupby(["label", "fold"]).size().unstack()
    assert len(dealt) == 1003 and list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    again = mitigate.deal_folds(rows.orderBy("label").repartition(3), "id").toPandas()
    assert dealt.set_index("id")["fold"].sort_index().equals(again.set_index("id")["fold"].sort_index())


def test_cross_validated_audit(spark, small_dir):
    found = holdouts.cross_validated_audit(spark, small_dir).toPandas().set_index("method")
    rows = current_rows(small_dir)
    keyed = spark.createDataFrame(rows.reset_index()[["application_id", "label"]])
    folds = mitigate.deal_folds(keyed, "application_id").toPandas().set_index("application_id")["fold"]
    for name, weigh in (("baseline", False), ("reweighting", True)):
        parts = []
        for fold in range(5):
            held_out = rows[folds.reindex(rows.index) == fold]
            model = PlainModel(rows.drop(held_out.index), weigh=weigh)
            parts.append(held_out.assign(decision=(model.probability(held_out) >= 0.5).astype(int)))
        accuracy, gaps = accuracy_and_gaps(pd.concat(parts))
        single = [max(g or 0 for g in accuracy_and_gaps(p)[1]) for p in parts]
        expected = [len(rows), accuracy, *gaps, max(gaps), min(single), max(single)]
        assert found.loc[name].tolist() == pytest.approx(expected, abs=1e-9)
    assert found.loc["resampling", "rows"] == len(rows)


def test_out_of_time_audit(spark, small_dir):
    rows = current_rows(small_dir)
    moments = pd.to_datetime(rows["submitted_at"], utc=True)
    late = moments >= pd.Timestamp("2025-01-01", tz="UTC")
    months = moments[late].dt.strftime("%Y-%m-01")
    found = {(r["model"], str(r["month"])): r for r in holdouts.out_of_time_audit(spark, small_dir).collect()}
    assert len(found) == 2 * months.nunique()
    for name, weigh in (("baseline", False), ("reweighting", True)):
        model = PlainModel(rows[~late], weigh=weigh)
        judged = rows[late].assign(decision=(model.probability(rows[late]) >= 0.5).astype(int))
        for month, own in judged.groupby(months):
            accuracy, gaps = accuracy_and_gaps(own)
            assert list(found[name, month][2:]) == pytest.approx([len(own), accuracy, *gaps])
    with pytest.raises(ValueError, match="from 2031"):
        holdouts.out_of_time_audit(spark, small_dir, "2031-01-01")
