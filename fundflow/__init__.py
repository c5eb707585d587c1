"""fundflow: fund-ledger and stock-news analytics on Apache Spark.

The library is a set of lazy DataFrame functions (``fundflow.plans``) built from
built-in Spark expressions, plus job functions (``fundflow.jobs``) that read the
project tables from a folder, run one analysis, write its report in the agreed
text layout and hand back the typed result.  Streaming variants of the running
totals live in ``fundflow.streaming``.
"""

__version__ = "0.1.0"
