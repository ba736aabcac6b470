"""Feature preparation, logistic regression and group metrics with pandas, NumPy and Newton's method."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests import newton

NUMERIC = ["age", "income", "credit_score", "employment_years", "loan_amount", "term_months"]
CATEGORICAL = ["education_level", "purpose", "channel", "product"]


class PlainModel:
    """Fitted on a frame with ``grp``, ``label`` and features; ``weigh`` gives cells equal weight."""

    def __init__(self, train: pd.DataFrame, numeric=NUMERIC, categorical=CATEGORICAL, weigh: bool = False) -> None:
        self.numeric, self.categorical = list(numeric), list(categorical)
        self.medians = train[self.numeric].astype(float).median()
        filled = train[self.numeric].astype(float).fillna(self.medians)
        self.means, self.scales = filled.mean(), filled.std(ddof=0).replace(0, 1)
        texts = {c: train[c].dropna().astype(str) for c in self.categorical}
        self.values = {c: sorted(set(t)) for c, t in texts.items()}
        self.modes = {c: min(t.value_counts().items(), key=lambda p: (-p[1], p[0]))[0] for c, t in texts.items()}
        weights = None
        if weigh:
            sizes = train.groupby(["grp", "label"])["label"].transform("size")
            weights = (1 / sizes / (1 / train.groupby(["grp", "label"]).size()).sum() * len(train)).to_numpy()
        self.weights, self.intercept = newton.fit(self.matrix(train), train["label"].to_numpy(float), weights)

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[self.numeric].astype(float).fillna(self.medians) - self.means) / self.scales
        blocks = [scaled.to_numpy(float)]
        for c in self.categorical:
            own = rows[c].map(lambda v: None if v is None or v != v else str(v)).fillna(self.modes[c])
            blocks.append(np.stack([(own == v).to_numpy(float) for v in self.values[c]], axis=1))
        return np.hstack(blocks)

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.matrix(rows) @ self.weights + self.intercept)))


def accuracy_and_gaps(rows: pd.DataFrame) -> tuple[float, list[float | None]]:
    """Accuracy, and the spread of ppr, tpr and fpr over groups, of (grp, label, decision)."""
    parts = [rows, rows[rows["label"] == 1], rows[rows["label"] == 0]]
    rates = [p.groupby("grp")["decision"].mean() for p in parts]
    return (rows["label"] == rows["decision"]).mean(), [r.max() - r.min() if len(r) else None for r in rates]


def current_rows(folder: str) -> pd.DataFrame:
    """Current applications with an outcome and a gender, as ``grp`` and ``label``."""
    rows = pd.read_parquet(f"{folder}/loan_applications.parquet")
    rows = rows.sort_values("revision").drop_duplicates("application_id", keep="last")
    rows = rows[rows["loan_approved"].notna() & rows["gender"].notna()]
    return rows.assign(grp=rows["gender"], label=rows["loan_approved"].astype(int)).set_index("application_id")
