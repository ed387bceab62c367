"""giftledger: retail invoice analytics on Spark.

Raw invoice lines flow through three layers (bronze raw lines, silver cleaned lines,
gold star schema) and feed sales KPIs, RFM segmentation, cohort retention, product
rankings, data-quality reports, approximate summaries, basket mining, learned models
and streaming jobs over a landed delivery feed.  Every job is a DataFrame function;
I/O stays at the edges in :mod:`giftledger.sources` and :mod:`giftledger.plans`.
"""

__version__ = "0.1.0"
