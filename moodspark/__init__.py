"""Weakly supervised post-sentiment classification on Spark.

The package turns a crawl of short public posts into labelled, featurized
train and test sets, trains sparse logistic regression on them, and scores
and evaluates the models.  Every stage is a DataFrame-in, DataFrame-out job:

* ``moodspark.sources``   -- readers and writers of the line formats the
  stages exchange (crawl JSON lines, labelled posts, instances, models,
  predictions).
* ``moodspark.functions`` -- column expressions: text cleaning, character
  n-grams, feature hashing, batch keys, seeded uniforms.
* ``moodspark.operators`` -- relational jobs: labelling, dataset building,
  tokenizing, training, scoring and metrics.
* ``moodspark.plans``     -- composed jobs over a folder of input tables.
* ``moodspark.streaming`` -- the same jobs as restartable streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
