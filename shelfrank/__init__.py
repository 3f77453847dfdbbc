"""shelfrank: a two-stage product recommender built on Spark DataFrames.

The library turns raw review and catalogue deliveries into labelled, time-split
interaction tables, user and item features, vector search results, a boosted-tree
re-ranker and ranked recommendations, for a whole table or a stream of requests.

Layout:

- ``sources``   readers for the delivered tables and the raw JSON-lines feed.
- ``functions`` column expressions (price and category parsing, vector maths).
- ``operators`` reusable distributed building blocks (global order, quantiles,
  vector top-k, sampling, metrics, feature-store replay).
- ``plans``     the jobs: data preparation, features, retrieval, ranking, serving.
- ``streaming`` Structured Streaming versions of the ingest, store and serving jobs.
"""

__version__ = "0.1.0"
