"""Joins with an explicit size check before anything is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: Largest number of rows a side table may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows.  Past the limit the join is
    planned by Spark (shuffle or adaptive broadcast after measuring).
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def profile_cities(profiles: DataFrame) -> DataFrame:
    """(user_id, city_id, copies): profile rows per user and city.

    A user with k profile rows for a city is counted k times by every city
    report; a null city_id stays a group of its own.
    """
    return profiles.groupBy("user_id", "city_id").agg(F.count(F.lit(1)).alias("copies"))


def join_cities(per_user: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join per-user rows to their profile cities, keeping the copy count.

    Callers pre-aggregate the ledger to a few rows per user before calling, so
    the omnibus account does not make one join task carry a tenth of the
    ledger; Spark picks the join strategy (broadcast only after measuring the
    profile side at run time).
    """
    return per_user.join(profile_cities(profiles), "user_id", "inner")


def hot_key_counts(df: DataFrame, key: str, fraction: float = 0.01) -> dict:
    """Values of ``key`` carried by more than ``fraction`` of the rows, with their row counts.

    There can be fewer than ``1 / fraction`` of them, so the returned dict is
    bounded by construction; the counts combine map-side.  All rows are counted
    while the counts by key are made, so ``df`` is read once.
    """
    seen = Observation()
    counts = df.observe(seen, F.count(F.lit(1)).alias("total")).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    largest = counts.orderBy(F.desc("_n")).limit(int(1 / fraction) + 1).collect()
    return {r[key]: r["_n"] for r in largest if r["_n"] > fraction * seen.get["total"]}


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01) -> list:
    """The keys of ``hot_key_counts``."""
    return list(hot_key_counts(df, key, fraction))


def salts_for(counts: dict, rows_per_task: int = 1_000_000, min_salts: int = 32, max_salts: int = 4096) -> dict:
    """Salts per hot key, so that each salted join task gets about ``rows_per_task`` rows.

    The count grows with the key's measured rows, so a key holding a third
    of a very large input is spread over as many tasks as it needs (up to
    ``max_salts``), while a small input keeps ``min_salts``.
    """
    return {k: max(min_salts, min(max_salts, -(-n // rows_per_task))) for k, n in counts.items()}


def salted_join(
    big: DataFrame, small: DataFrame, key: str, hot: list | dict, salts: int = 32, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key of ``big`` over several tasks.

    ``hot`` is a list of hot keys, each spread over ``salts`` tasks, or a dict
    from hot key to its own salt count (see ``salts_for``).  Rows of ``big``
    with a hot key get a salt from their place in the input, so equal rows are
    spread too; the matching rows of ``small`` are copied once per salt.
    Rows with other keys keep salt 0 and are not copied, so the small side
    grows only by the hot keys' rows.  Only inner and left joins are possible:
    any other would return the copies of ``small``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join cannot do a {how} join")
    per_key = dict(hot) if isinstance(hot, dict) else {k: salts for k in hot}
    if not per_key:
        return big.join(small, key, how)
    key_type = big.schema[key].dataType
    is_hot = F.col(key).isin(list(per_key))
    # At most 1 / fraction hot keys, so this lookup table is small.
    lookup = F.create_map(*[x for k, n in per_key.items() for x in (F.lit(k).cast(key_type), F.lit(int(n)))])
    n_salts = F.try_element_at(lookup, F.col(key))
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.monotonically_increasing_id(), n_salts)).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), n_salts - 1)).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(copies.cast("array<bigint>")))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
