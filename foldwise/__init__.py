"""foldwise: evaluate and compare supervised models over Spark tables.

The package prepares features and labels, assigns reproducible splits and
folds by key hash, trains naive Bayes (as exact Spark aggregations), random
forests and multilayer perceptrons (Spark MLlib), scores them under holdout
and cross-validation protocols, and returns every result as a DataFrame.

Layout:

* ``functions``  column expressions shared by all jobs (key hash, cleaning).
* ``sources``    reading raw tables and CSV, the append-only run log.
* ``operators``  preparation, validation, splits, models, metrics, tuning,
                 evaluation protocols and run-log reports.
* ``plans``      the named jobs over the four labelled data sets and the run log.
* ``streaming``  incremental versions of the statistics, scoring and
                 leaderboard jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
