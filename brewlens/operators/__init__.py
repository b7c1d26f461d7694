"""Reusable DataFrame operators.

* ``rollup``        per-group aggregates with the analysis's null rules
* ``ordering``      positions over a total order and exact quantiles,
                    both computed by a distributed sort
* ``quality``       profiling and data-quality checks
* ``regression``    least squares from one pass of moments
* ``distributions`` histograms, 2-D grids, data ellipses and box statistics
* ``feed``          deduplication and latest-version merges
"""
