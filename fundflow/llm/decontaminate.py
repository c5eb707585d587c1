"""Benchmark decontamination by winnowing.

Texts are compared as sequences of words: runs of letters, digits and non-ASCII
characters, with A-Z lower-cased.  Of every ``WINDOW - GRAM + 1``
consecutive word grams the one with the smallest hash is kept as a fingerprint.
The choice depends on the window alone, so a document and a benchmark item that
share ``WINDOW`` words in a row also share a fingerprint inside them.  Matching
fingerprints give the alignments at which both word sequences are compared
outwards; every shared run of ``WINDOW`` words or more is found, and only those.

The benchmark is small next to the corpus: it is sent to the tasks in blocks of
at most ``block_words`` words, and each document is looked up where it is read,
without a shuffle.  A larger benchmark means more blocks, not a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.words import ALPHANUMERIC, HashedWords, in_chunks, run_hashes

#: Words in a row that a document must share with an item; a shorter item must occur whole.
WINDOW = 10
#: Words per fingerprinted gram.
GRAM = 5
#: Benchmark words per block that is sent to the tasks.
BLOCK_WORDS = 2_000_000
#: Matching grams that are looked at together; a text of one repeated word matches everywhere.
MATCHES = 2_000_000


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Positions of the grams that are smallest in some window of ``WINDOW`` words."""
    span = WINDOW - GRAM + 1
    n = len(hashes) - span + 1
    if n < 1:
        return np.empty(0, np.int64)
    least = hashes[:n].copy()
    for k in range(1, span):
        np.minimum(least, hashes[k : k + n], out=least)
    kept = np.zeros(len(hashes), bool)
    for k in range(span):
        kept[k : k + n] |= hashes[k : k + n] == least
    return np.flatnonzero(kept)


class _Table:
    """Positions in benchmark items by gram hash."""

    def __init__(self, hashes: list[np.ndarray], items: list[np.ndarray], places: list[np.ndarray]):
        joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.items = np.concatenate([*items, np.empty(0, np.int64)])[order]
        self.places = np.concatenate([*places, np.empty(0, np.int64)])[order]

    def alignments(self, hashes: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and where in the corpus words each would begin, for all grams that match; every pair once."""
        low = np.searchsorted(self.hashes, hashes, "left")
        n = np.searchsorted(self.hashes, hashes, "right") - low
        hit = np.flatnonzero(n)
        shift = int(self.places.max(initial=0))
        span = int(positions.max(initial=0)) + shift + 1
        found, waiting = np.empty(0, np.int64), []
        # Repetitive texts match an item at many places with few different alignments.
        for part in np.split(hit, np.flatnonzero(np.diff(np.cumsum(n[hit]) // MATCHES)) + 1):
            count = n[part]
            entries = np.repeat(low[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            starts = np.repeat(positions[part], count) - self.places[entries] + shift
            waiting.append(np.unique(self.items[entries] * span + starts))
            if sum(map(len, waiting)) > 2 * MATCHES:
                found, waiting = np.unique(np.concatenate([found, *waiting])), []
        found = np.unique(np.concatenate([found, *waiting]))
        return found // span, found % span - shift


class BenchmarkBlock:
    """The word sequences and fingerprints of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]]):
        self.names = [name for name, _ in items]
        self.items = [words for _, words in items]
        by_width: dict[int, tuple[list, list, list]] = {}
        for number, words in enumerate(self.items):
            short = len(words) < WINDOW
            hashes = run_hashes(words, len(words) if short else GRAM)
            places = np.zeros(1, np.int64) if short else _fingerprints(hashes)
            table = by_width.setdefault(len(words) if short else 0, ([], [], []))
            table[0].append(hashes[places])
            table[1].append(np.full(len(places), number, np.int64))
            table[2].append(places)
        self.tables = {width: _Table(*parts) for width, parts in by_width.items()}

    def find(self, texts: HashedWords) -> list[tuple[int, list[dict[str, int]], list[str]]]:
        """For each text its number of words, the hit runs of words in it, and the items found."""
        lengths = np.diff(texts.first)
        begins = texts.first[:-1] + np.arange(len(lengths))
        words = np.insert(texts.hashes(), texts.first[1:], 0)  # a 0 after each text: no run spans two
        hit = np.zeros(len(words) + 1, np.int8)
        found: dict[int, set[int]] = {}
        for width, table in self.tables.items():
            hashes = run_hashes(words, width or GRAM)
            positions = np.arange(len(hashes)) if width else _fingerprints(hashes)
            item_numbers, starts = table.alignments(hashes[positions], positions)
            for number, start in zip(item_numbers.tolist(), starts.tolist(), strict=True):
                item = self.items[number]
                low, high = max(0, start), min(len(words), start + len(item))
                equal = np.concatenate([[False], words[low:high] == item[low - start : high - start], [False]])
                edges = np.flatnonzero(equal[1:] != equal[:-1])
                for a, b in zip(edges[::2], edges[1::2], strict=True):
                    if b - a >= min(WINDOW, len(item)):
                        hit[low + a : low + b] = 1
                        found.setdefault(int(np.searchsorted(begins, low + a, "right")) - 1, set()).add(number)
        out: list[tuple[int, list[dict[str, int]], list[str]]] = [(n, [], []) for n in lengths.tolist()]
        for text, numbers in found.items():
            own = np.concatenate([[0], hit[begins[text] : begins[text] + lengths[text]], [0]])
            edges = np.flatnonzero(np.diff(own)).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            out[text] = (out[text][0], spans, sorted({self.names[n] for n in numbers} - {None}))
        return out


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of at most ``block_words`` words, or of one longer item; always one at least."""
    block: list[tuple[str | None, np.ndarray]] = []
    size = made = 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = HashedWords([text], ALPHANUMERIC).hashes()
        if len(words) and block and size + len(words) > block_words:
            yield BenchmarkBlock(block)
            block, size, made = [], 0, made + 1
        if len(words):
            block.append((name, words))
            size += len(words)
    if block or not made:
        yield BenchmarkBlock(block)


def _matches(text: Column, block) -> Column:
    """Struct of n_words, the hit runs of words and the items found, for one block of the benchmark."""

    @F.pandas_udf("n_words long, spans array<struct<start: int, end: int>>, items array<string>")
    def look_up(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = block.value
        for batch in texts:
            rows = [row for chunk in in_chunks(batch) for row in index.find(HashedWords(chunk, ALPHANUMERIC))]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return look_up(text)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``row`` (the document's columns), n_words, n_hit, n_items, items for every document.

    ``n_hit`` words of the document lie in a run that it shares with an item of
    the benchmark; ``items`` names the items found, sorted.  Null and empty texts
    have no words and no hits, an empty benchmark hits nothing.  An item with a
    null id hits words but is not named; items that repeat an id count once.
    Repeated documents each get the same result.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, item_col, item_text_col, block_words)]
    matched = docs.select(
        F.struct("*").alias("row"), F.array(*[_matches(F.col(text_col), block) for block in blocks]).alias("found")
    )

    def merge(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["reach"]))
        return F.struct(
            F.greatest(state["reach"], span["end"]).alias("reach"), (state["words"] + new).alias("words")
        )

    spans = F.array_sort(F.flatten(F.col("found.spans")))
    nothing = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("words"))
    return matched.select(
        "row",
        F.get("found.n_words", F.lit(0)).alias("n_words"),
        F.aggregate(spans, nothing, merge, lambda state: state["words"]).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
    ).withColumn("n_items", F.size("items").cast("long"))
