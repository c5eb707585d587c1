"""Corrected ledger entries: which rows a later version replaces, and totals without them.

Many rows of one account on one day are usual, so a later load alone does not
mark a correction.  The versions table says which rows are versions of one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.plans.ledger import daily_totals

#: The columns by which a version points to its ledger rows.
VERSION_KEY = ["user_id", "report_date", "loaded_at"]


def outdated_rows(present: DataFrame) -> DataFrame:
    """The keys of ledger rows that a later version of the same entry replaces.

    ``present`` holds ``entry_id`` and the version key of every listed version that
    has a ledger row; versions without one replace nothing.
    """
    latest = F.max("loaded_at").over(Window.partitionBy("entry_id"))
    return present.withColumn("latest", latest).where("loaded_at < latest").select(*VERSION_KEY).distinct()


def daily_flow_latest_versions(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """report_date, total_purchase, total_redeem over the rows that no later version replaces.

    Listed versions are a small part of the ledger, and so are the outdated rows:
    adaptive execution can send both to the ledger, which then is not shuffled.
    """
    listed = versions.select("entry_id", *VERSION_KEY).distinct()
    present = ledger.select(*VERSION_KEY).join(listed, VERSION_KEY).distinct()
    current = ledger.join(outdated_rows(present), VERSION_KEY, "left_anti")
    return daily_totals(current).orderBy("report_date")


# Reference SQL (DuckDB) over views named like the tables.

DAILY_FLOW_LATEST_VERSIONS_SQL = """
SELECT report_date,
       CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
       CAST(SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_redeem
FROM fund_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM ledger_versions mine
  JOIN ledger_versions newer ON newer.entry_id = mine.entry_id AND newer.loaded_at > mine.loaded_at
  JOIN fund_ledger n ON n.user_id = newer.user_id AND n.report_date = newer.report_date AND n.loaded_at = newer.loaded_at
  WHERE mine.user_id = l.user_id AND mine.report_date = l.report_date AND mine.loaded_at = l.loaded_at)
GROUP BY report_date ORDER BY report_date
"""
