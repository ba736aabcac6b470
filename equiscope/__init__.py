"""equiscope: fairness audits of binary decisions, written as Spark jobs.

Given a decision table, an outcome column and protected attributes, the
library profiles the data, measures selection and error rates for single and
intersectional groups, rebalances training rows by reweighting or resampling,
trains baseline and mitigated logistic regressions, sweeps decision
thresholds, scores the remaining bias risk, writes reports and saves model
bundles for batch and streaming scoring.

Every operator is a function from DataFrames to DataFrames; the heavy lifting
is left to Catalyst, the shuffle and MLlib.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
