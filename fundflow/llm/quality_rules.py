"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document; the ledger keeps the measurements
and one failure bit per rule.  A policy is a named set of rules, so changing a
policy, comparing versions or asking what a rule costs never reads text again:
it only combines the stored bits.

All measurements are built-in Spark expressions over the document's own row,
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.words import SPACE, word_array

#: Rules in bit order: name, and the condition on the measurements that fails a document.
#: Append new rules at the end, so that stored bits keep their meaning.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("shouting", "2 * n_shouted_lines > n_lines"),
    ("repeated_lines", "2 * n_dup_lines > n_lines AND n_dup_lines > 3"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Policy versions: the rules that each of them enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "shouting"),
    "v2": ("few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "word_length"),
}


def _repeated_window_words(words: str, width: int = 3) -> list[tuple[str, Column]]:
    """Steps that count the words lying in windows of ``width`` words found twice or more in the text.

    Each window becomes one long: the upper bits of its hash above the bits of
    its position.  Sorting these longs brings equal windows together, so the
    cost is n log n however repetitive the text is.  Windows are compared by at
    least 44 hash bits in texts below a million words.
    """
    high = F.expr(f"shiftleft(-1L, length(bin(size({words}))))")
    starts = F.expr(f"slice({words}, 1, greatest(0, size({words}) - {width - 1}))")

    def packed(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, *[F.get(F.col(words), i + k) for k in range(1, width)])
        return window.bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long"))

    def same(i: Column) -> Column:
        one, other = F.get(F.col("_sorted"), i), F.get(F.col("_sorted"), i - 1)
        return one.bitwiseXOR(other).bitwiseAND(F.col("_high")) == 0

    def covered(i: Column) -> Column:
        at = [F.get(F.col("_sorted"), x).bitwiseAND(F.bitwise_not(F.col("_high"))) for x in (i - 1, i)]
        return F.array(*[start + k for start in at for k in range(width)])

    places = F.expr("if(size(_sorted) > 1, sequence(1, size(_sorted) - 1), cast(array() as array<int>))")
    return [
        ("_high", high),
        ("_sorted", F.sort_array(F.transform(starts, packed))),
        ("_again", F.filter(places, same)),
        ("n_repeat_words", F.size(F.array_distinct(F.flatten(F.transform("_again", covered)))).cast("long")),
    ]


def _characters(text: str, characters: str) -> Column:
    """How many characters of the column are among the given ones."""
    rest = F.col(text)
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def _all_capitals(line: Column) -> Column:
    """Whether a line has letters and all of them are capitals."""
    return (line == F.upper(line)) & (line != F.lower(line))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failure_bits`` (bit i set: it fails rule i of ``RULES``).

    A null text counts as empty and has no words.  Repeated rows each get their
    own, equal ledger row; other columns of ``docs`` are not read.
    """
    ledger = (
        docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .withColumn("_words", word_array(F.col("_text")))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^" + SPACE[1:])))
    )
    for name, step in _repeated_window_words("_words"):
        ledger = ledger.withColumn(name, step)
    ledger = ledger.select(
        "_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _characters("_text", "#*$%&|<>").alias("n_symbols"),
        F.size(F.filter("_lines", _all_capitals)).cast("long").alias("n_shouted_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    bits = F.lit(0).cast("long")
    for position, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << position).cast("long")).otherwise(F.lit(0).cast("long")))
    return ledger.withColumn("failure_bits", bits).withColumnRenamed("_id", id_col)


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version enforces."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, bits: str = "failure_bits") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: rule, n_failed, n_only.

    ``n_failed`` documents fail the rule, ``n_only`` of them fail no other rule
    of the policy and would be kept without it.  Documents are first counted per
    bit pattern, so at most 2^rules rows are shuffled from each task.
    """
    names = [name for name, _ in RULES]
    held = F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    patterns = ledger.groupBy(held.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]
    )
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
