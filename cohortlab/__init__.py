"""cohortlab: census-style data integration, cohort-aware imputation and
regression modelling on Spark.

The package joins a person table with its satellite and lookup tables into one
wide row per person, fills gaps with rules, statistics or learned models that
depend on the person's cohort, encodes features, trains tree ensembles with
Spark MLlib and reports profiles, importances and residual diagnostics as
DataFrames.

Layout:

* ``sources``    - explicit schemas, table readers, snapshots and sinks
* ``functions``  - column expressions (codes, hashing, conditional fills)
* ``operators``  - joins, integration, data contracts, sampling, imputers,
                   feature encoders, profiling and diagnostics
* ``plans``      - recipes, training, tuning, explanation and the named jobs
* ``streaming``  - Structured Streaming versions of the scoring and rule jobs
"""

__version__ = "0.1.0"
