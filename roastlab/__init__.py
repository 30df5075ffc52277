"""roastlab: Spark jobs that turn an online coffee shop's raw exports into
typed staging models, order facts, subject marts, dashboard reports and
data-quality checks.

Every model is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans the whole chain and the same code
runs on a laptop or a cluster. Entry points:

- ``roastlab.jobs``: one function per query, ``(spark, source_dir) -> DataFrame``;
- ``roastlab.plans.models.ShopModels``: every model over one set of raw tables;
- ``roastlab.plans.refresh``: the nightly refresh and build-and-test runs;
- ``roastlab.streaming``: the Structured Streaming jobs;
- ``python -m roastlab``: the command line.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schemas", "session", "sources", "streaming"]
