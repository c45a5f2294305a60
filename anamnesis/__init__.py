"""anamnesis: questionnaire-style clinical data on Apache Spark.

The library turns raw patient case files and two JSON catalogues (pathologies
and evidences) into relational tables, pivots answers into per-patient feature
tables, samples, encodes and rebalances them, produces exploratory statistics,
and trains and evaluates classifiers. Every step is a DataFrame job planned by
Catalyst; only catalogue-sized lookups, small summaries and model parameters
ever reach the Spark driver.

Layout:

* ``functions``  - Column expressions (slugs, list parsing, bands, hashing).
* ``sources``    - readers and writers (Parquet tables, CSV, keyed JSON, JDBC).
* ``operators``  - schema-generic DataFrame -> DataFrame operators.
* ``plans``      - the clinical and commute-study jobs composed from operators.
* ``streaming``  - Structured Streaming versions of the intake and answer load.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
