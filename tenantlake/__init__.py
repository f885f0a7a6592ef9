"""Tenant platform analytics on Spark DataFrames.

The package turns the raw operational tables of a multi-tenant streaming
platform (container logs, account change logs, secret-store logs, health
probes, network flows, proxy logs, broker messages and stack settings) into
governed tables and reports.

Layout:

* ``sources``   -- readers and writers for the raw tables and the stores.
* ``functions`` -- Column expressions (JSON, IPv4, patterns, validation).
* ``operators`` -- DataFrame-to-DataFrame operators, one module per area.
* ``plans``     -- the named jobs: read tables, run operators, write sinks.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
