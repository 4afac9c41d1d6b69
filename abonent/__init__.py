"""Subscriber billing and service-operations analytics on Spark.

The package turns the periodic jobs of an internet provider's billing
database into DataFrame and Structured Streaming jobs: who owes how much,
reminder and campaign audiences, order and receipt reconciliation, ticket
state changes with an audit trail, login notices and outage detection.

Layout:

* ``functions``  column expressions shared by the jobs (time bands, text rules)
* ``sources``    declared table schemas and conforming readers
* ``operators``  ``DataFrame -> DataFrame`` building blocks, grouped by domain
* ``plans``      whole jobs: read tables, run operators, write their outputs
* ``streaming``  continuous forms of the polled notice and settlement jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
