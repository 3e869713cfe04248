"""Learning-retention analytics on Spark.

DataFrame-in, DataFrame-out operators over spaced-repetition practice logs:
curation of the raw log, item difficulty, learner engagement, learning and
forgetting curves, correctness classifiers, learner segments and survival
models (Kaplan-Meier and Cox proportional hazards).

Layout:

- ``sources``: declared schemas and readers/writers for the input tables.
- ``functions``: column expressions shared by the operators.
- ``operators``: the analyses, each a function of DataFrames.
- ``plans``: end-to-end jobs over a folder of input tables.
- ``streaming``: Structured Streaming versions of ingest and the live tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
