"""Spark jobs for an online shop's view and review events.

The package turns the shop's raw event tables into the results its data team
needs: abusive IPs and an expiring blocklist, filtered and archived event
streams, a bag-of-words spam classifier for reviews, per-minute rankings of
items and categories with popularity alerts, device and rating reports, and
the keyed and relational tables those results are published to.

Layout:

* ``functions`` - column expressions shared by batch and streaming code.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources`` / ``sinks`` - readers and writers at the edges.
* ``plans`` - batch jobs over a folder of tables, one function per report.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
