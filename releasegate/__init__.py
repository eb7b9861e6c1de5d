"""Release QA for versioned claims deliveries, built on Spark DataFrames.

A registry lists the datasets to check; each database logs its delivery runs.
For every dataset whose newest delivery awaits QA, the package picks the
release under review and a baseline release, measures freshness, repeated
keys and row / distinct-patient drift over the snapshot tables, and turns the
measures into alerts, detail reports, a run summary and new registry statuses.

Subpackages:

* ``functions`` - column expressions (text stripping, percentages, manifests).
* ``sources``   - registry, run history and snapshot readers; report writers.
* ``operators`` - release selection, checks and alert operators.
* ``plans``     - table profiles, the per-profile suites and the end-to-end run.
* ``streaming`` - Structured Streaming versions of the gate and the measures.
"""

__version__ = "0.1.0"
