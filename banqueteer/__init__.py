"""Demand-calendar, banquet-menu and booking-quote jobs on Spark DataFrames.

The package turns raw demand-event imports into a canonical events table and a
per-hotel daily pricing calendar, audits events, calendars and menus, and
quotes whole tables of booking requests. Every job is a plain DataFrame plan.

Layout:

- ``functions``: column expressions shared by the jobs (parsing, slugs, tiers).
- ``sources``: table readers, CSV loaders and safe writers.
- ``operators``: DataFrame-to-DataFrame steps, one module per subject.
- ``plans``: ready jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the import and quoting jobs.
"""

__all__ = ["config"]
