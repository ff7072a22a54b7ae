"""tierwise: campaign targeting analytics as composable Spark DataFrame jobs.

The library scores customers with a logistic propensity model, cuts the scores
into exact value-based deciles and sub-deciles, explains each score by feature
group, measures lift against observed outcomes, trains the class-balanced
model, and builds do-not-contact lists and reactivation audiences from the
customer master and order history.

Layout:

- ``functions``: column expressions (rounding, NaN handling, seeded hashes,
  tier and lift-band rules).
- ``sources``: table readers with declared schemas, CSV files, versioned
  tables, and the model table.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: end-to-end jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
