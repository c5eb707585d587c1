"""Report sinks: keyed text, formatted lines and CSV.

No sink sets a save mode, so writing onto an existing path fails instead of
silently replacing a report.  ``single_file`` delivers a small report as one
file in the order of ``order_by``, which it needs: Spark promises no order of rows
otherwise.  It funnels the data through one task and is meant only for results
bounded by the calendar or by a top-k, never for per-user tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _ordered(df: DataFrame, order_by: list | None, single_file: bool) -> DataFrame:
    if single_file and not order_by:
        raise ValueError("a report in a single file needs order_by")
    if single_file:
        # A single-file report is small by contract: one exchange into one
        # partition and a local sort, with no sampling job for range bounds.
        # The exchange keeps the work before it parallel, unlike coalesce(1).
        return df.repartition(1).sortWithinPartitions(*order_by)
    return df.orderBy(*order_by) if order_by else df


def write_lines(
    df: DataFrame, path: str, line: Column, order_by: list | None = None, single_file: bool = False
) -> None:
    """Write one formatted text line per row."""
    _ordered(df, order_by, single_file).select(line.alias("value")).write.text(path)


def write_keyed_text(
    df: DataFrame,
    path: str,
    key: Column | str,
    values: list,
    order_by: list | None = None,
    single_file: bool = False,
) -> None:
    """Write ``key<TAB>v1[,v2...]`` lines."""
    line = F.concat(_as_text(key), F.lit("\t"), F.concat_ws(",", *[_as_text(v) for v in values]))
    write_lines(df, path, line, order_by=order_by, single_file=single_file)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    order_by: list | None = None,
    single_file: bool = False,
) -> None:
    """Write CSV with or without a header line."""
    staged = _ordered(df, order_by, single_file)
    writer = staged.write.option("header", header).option("escape", '"')
    # Keep values exactly as they are; the CSV writer trims by default.
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(path)
