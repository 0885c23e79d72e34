"""resinflow: Spark jobs for polyolefin (PE/PP) market data.

Crawled market reports, saved price workbooks, operating-rate API responses and
market data feeds become clean daily tables, plant-line status, maintenance
losses, supply-chain margins and futures spreads, loaded through keyed upserts.

Sub-packages:

* ``sources``   - scans of the raw tables and typed landing of reports.
* ``functions`` - column expressions: numbers, dates, grades, labels, hashkeys.
* ``operators`` - reusable DataFrame operators: newest-version selection,
  forward fill, calendar expansion, pivots, upserts.
* ``plans``     - the end-to-end jobs built from the operators.
* ``streaming`` - incremental loads with Structured Streaming.
"""

__version__ = "0.1.0"
