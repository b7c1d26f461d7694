"""brewlens: review analytics on Spark.

Loads, audits and analyses large tables of product ratings (items, their
producers and their reviewers) as composable Spark DataFrame jobs:

* ``sources``    read the review tables, raw export archives and their CSV members
* ``functions``  column expressions with the null rules of the analysis
* ``operators``  reusable DataFrame operators (rollups, ranking, quantiles,
                 regression, histograms, ellipses, data-quality checks)
* ``plans``      the analyses themselves, one function per result table
* ``streaming``  the same results maintained from the review feed as a stream
"""

__version__ = "0.1.0"
