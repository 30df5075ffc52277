"""Whole-warehouse plans: the model graph, the nightly refresh, the
build-and-test run, incremental KPI updates and mart exports."""
