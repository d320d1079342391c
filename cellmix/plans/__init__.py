"""Ready-made jobs over a study store; each takes ``(spark, store)`` and returns a DataFrame.

- ``composition``: per-sample totals and percentages.
- ``comparison``: the comparison cohort and responder versus non-responder statistics.
- ``baseline``: the baseline cohort, its counts, the male-responder summaries, cohort flags, dashboard numbers.
- ``loading``: typed landed rows, quarantine, first rows, dense keys, validated full loads.
- ``quality``: null counts, repeated keys, orphans, repeated samples, scorecards, the donor control chart.
- ``summaries``: per-subject and per-cohort summaries, correlations, sketches, sampling.
- ``statistics``: Welch tests, approximate quartiles, robust scores, bootstrap intervals.
- ``exports``: the study's result files.
- ``history``: versioned subject attributes and late files.
- ``incremental``: merging new landed files and refreshing written reports.
- ``models``: clusters, principal axes, response model, anomaly scores, nearest neighbours.
"""
