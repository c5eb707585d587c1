"""Toxicity scores that see through obfuscated spelling.

Writers hide words from filters as ``1d10t``, ``st.up.id``, ``looooser`` or
``s c u m``.  Such a word is taken as the output of a noisy channel: every
character opens arcs of a lattice (itself, the letters it may stand for, or
nothing), and the Viterbi path under a character language model of the corpus
restores the word.  Where single characters stand apart, the lattice has word
breaks too, and its path runs over the words of the labelled documents.  The
restored text is then scored by a logistic model over words and word
beginnings, fitted on the same documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm.words import NOT_SPACE, HashedWords, in_chunks

#: Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y",
}
#: Characters that may be put between the letters of a word.
FILLERS = set(".-_*~^'`,:;/\\")
#: Log probability that the channel replaces, inserts or repeats a character.
REPLACED, INSERTED, REPEATED = -2.0, -1.0, -1.0
#: Characters written apart from which on they are read as words, and log probability of one outside any known word.
SPACED_LETTERS = 4
UNKNOWN = -8.0

#: Labelled documents that the logistic model is fitted on, at most.
MAX_LABELLED = 20_000
#: Size of the hashed feature space, and how often a feature must recur in a document for its further weights.
FEATURES = 1 << 18
RECURRENCE = (1, 2, 4)
#: Log-likelihood ratio from which on a feature counts as a sign of toxicity; chance reaches it about once in 10,000.
SIGNIFICANCE = 16.0

_CODES = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256))
#: Bytes of letters, non-ASCII ones included, and ASCII characters that may stand for letters at the ends of a word.
_LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_SUBSTITUTES = np.array([b < 128 and chr(b) in STANDS_FOR and chr(b) not in "!(" for b in range(256)])
#: ASCII punctuation that may stand around a single character, and bytes of a character by its first one.
_POINTS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)]) & ~_SUBSTITUTES
_WIDTHS = np.array([1 + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0) for b in range(256)])
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_ORNAMENT = re.compile(r"^(\W)\1\1+|(\W)\2\2+$")


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probabilities of a letter after two others, counted over all texts; 0 stands for any non-letter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(27**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_CODES), np.uint8)
                if len(codes) > 2:
                    codes = codes.astype(np.int32)
                    counts += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"letters": seen, "n": counts[seen]})

    totals = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "letters long, n long")
        .groupBy("letters")
        .agg(F.sum("n").alias("n"))
        .toArrow().to_pandas()
    )
    counts = np.full(27**3, 0.1)
    counts[totals["letters"]] += totals["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _arcs(word: str) -> list[list[tuple[str, float]]]:
    """The lattice of a word: for each run of equal characters what it may have been, with log probabilities."""
    lattice = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        letter, length = run[1], len(run[0])
        readings = [(letter, 0.0)] if letter.isalpha() else []
        readings += [(other, REPLACED) for other in STANDS_FOR.get(letter, "")]
        arcs = [(r * min(length, 2), p * min(length, 2)) for r, p in readings]
        if length > 1:
            arcs += [(r, p + REPEATED * min(length - 1, 2)) for r, p in readings]
        if letter in FILLERS or not readings:
            arcs.append(("", INSERTED))
        lattice.append(arcs)
    return lattice


def restore_word(word: str, model: np.ndarray) -> str:
    """The most probable spelling of a lower-case word under the channel and the letter model.

    Words of letters alone, without three alike in a row, are returned as they
    are, less the punctuation around them; so are words without a letter.
    """
    core = _ORNAMENT.sub("", word.strip(".,;:?!\"'()[]{}<>#%&*-_=/\\`~^")).strip(".,;:?!\"'")
    if (core.isalpha() and not _TRIPLE.search(core)) or not any(c.isalpha() for c in core):
        return core

    def code(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 0

    # A path ends in its last letters and the path before them.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for arcs in _arcs(core):
        new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for letters, cost in arcs:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = code(letter)
                    total += model[x, y, z]
                    x, y = y, z
                if (x, y) not in new or new[x, y][0] < total:
                    new[x, y] = (total, (path, letters))
        paths = new
    path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda end: end[0])[1]
    pieces = []
    while path:
        path, letters = path
        pieces.append(letters)
    return "".join(reversed(pieces)) or core


def known_words(labelled: DataFrame) -> tuple[list[str], list[float]]:
    """The lower-case words that two documents or more have, sorted, and their log probabilities."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counted = labelled.select(F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    found = counted.where("n > 1").toArrow().to_pydict()
    total = sum(found["n"])
    pairs = sorted(zip(found["word"], found["n"], strict=True))
    return [word for word, _ in pairs], [float(np.log(n / total)) for _, n in pairs]


def read_spaced(characters: str, known: tuple[list[str], list[float]]) -> str:
    """The most probable words behind lower-case characters that are written apart.

    Letters outside known words stay together.
    """
    words, logs = known
    run = re.sub(r"(.)\1\1+", r"\1\1", "".join(c for c in characters if c.isalpha() or c in STANDS_FOR))
    readings = [([(c, 0.0)] if c.isalpha() else []) + [(r, REPLACED) for r in STANDS_FOR.get(c, "")] for c in run]
    # The best way to reach each place: its score, where its last piece begins, and that piece.
    best = [(0.0, 0, "")] + [(-np.inf, 0, "")] * len(run)
    for start, character in enumerate(run):
        score = best[start][0]
        if score + UNKNOWN > best[start + 1][0]:
            best[start + 1] = (score + UNKNOWN, start, character if character.isalpha() else " ")
        paths = {"": score}
        for end in range(start, len(run)):
            longer: dict[str, float] = {}
            for text, total in paths.items():
                again = [("", REPEATED)] if text and run[end] == run[end - 1] else []
                for letter, cost in readings[end] + again:
                    if total + cost > longer.get(text + letter, -np.inf):
                        longer[text + letter] = total + cost
            paths = {}
            for text, total in longer.items():
                place = bisect_left(words, text)
                if place < len(words) and words[place].startswith(text):
                    paths[text] = total
                    if words[place] == text and total + logs[place] > best[end + 1][0]:
                        best[end + 1] = (total + logs[place], start, f" {text} ")
            if not paths:
                break
    pieces, place = [], len(run)
    while place:
        _, place, piece = best[place]
        pieces.append(piece)
    return " ".join("".join(reversed(pieces)).split())


class _Restored(dict):
    """Restored spellings of words, those of very long ones not remembered; starts afresh when it has grown large."""

    def __init__(self, model: np.ndarray, known: tuple[list[str], list[float]]):
        super().__init__()
        self.model, self.known = model, known

    def __missing__(self, word: bytes) -> str:
        if len(self) > 200_000:
            self.clear()
        value = restore_word(word.decode("utf-8", "surrogatepass").lower(), self.model)
        if len(word) <= 100:
            self[word] = value
        return value

    def spaced(self, characters: bytes) -> list[str]:
        """Readings of characters written apart: as known words, and as one word where that differs."""
        text = "".join(characters.decode("utf-8", "surrogatepass").lower().split())
        if not any(c.isalpha() for c in text) or sum(c.isalpha() or c in STANDS_FOR for c in text) < SPACED_LETTERS:
            return []
        return list({read_spaced(text, self.known): 0, self[text.encode("utf-8", "surrogatepass")]: 0})


def _parts(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Features of every word, the word itself and its first 4 and 6 bytes, with the number of the word."""
    numbers = np.arange(len(words))
    features, owners = [words.hashes()], [numbers]
    for length in (4, 6):
        long = numbers[words.ends - words.starts >= length]
        features.append(words.hashes(words.starts[long], words.starts[long] + length) * np.uint64(2 * length + 1))
        owners.append(long)
    return (np.concatenate(features) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64), np.concatenate(owners)


def _hidden_words(texts: HashedWords, restored: _Restored) -> tuple[list[str], list[int]]:
    """Restored spellings of the words that are not plainly written, and the text of each."""
    data = texts.data
    inside = np.concatenate([[False], NOT_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], []
    # Letters in several pieces, or with a character that may stand for one, or three alike in a row.
    pieces = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
    stand_ins = np.searchsorted(starts, np.flatnonzero(_SUBSTITUTES[data]), "right") - 1
    alike = np.flatnonzero((data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & _LETTERS[data[2:]])
    odd = pieces > 1
    odd[stand_ins[pieces[stand_ins] > 0]] = True
    odd[np.searchsorted(starts, alike, "right") - 1] = True
    breaks = np.append(0, np.flatnonzero(data == 10))
    found = [(restored[data[starts[i] : ends[i]].tobytes()], starts[i]) for i in np.flatnonzero(odd)]
    # Single characters in a row, on one line, with or without punctuation around them.
    solid = NOT_SPACE[data] & ~_POINTS[data]
    before = np.concatenate([[0], np.cumsum(solid)])
    held = before[ends] - before[starts]
    lead = np.append(data[solid], 0)[before[starts]]
    single = (ends - starts == 1) | (held > 0) & (held == _WIDTHS[lead])
    if single.any():
        line = np.searchsorted(breaks, starts, "right")
        runs = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(single, line, -1), [-1]])))
        for a, b in zip(runs[:-1], runs[1:], strict=True):
            if single[a] and b - a >= SPACED_LETTERS:
                found += [(reading, starts[a]) for reading in restored.spaced(data[starts[a] : ends[b - 1]].tobytes())]
    owners = np.searchsorted(texts.offsets, [start for _, start in found], "right") - 1
    return [word for word, _ in found], owners.tolist()


def _occurrences(texts: list[str | None], restored: _Restored) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words of the restored texts, and the number of the text for each."""
    words = HashedWords(texts, _LETTERS)
    features, numbers = _parts(words)
    owners = words.owners()[numbers]
    hidden, hidden_owners = _hidden_words(words, restored)
    if hidden:
        more = HashedWords(hidden, _LETTERS)
        more_features, numbers = _parts(more)
        features = np.concatenate([features, more_features])
        owners = np.concatenate([owners, np.asarray(hidden_owners)[more.owners()[numbers]]])
    return features, owners


def _levels(features: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one per level of recurrence that is reached, and the texts, in order."""
    pairs, counts = np.unique(owners * FEATURES + features, return_counts=True)
    reached = [pairs[counts >= n] for n in RECURRENCE]
    owners = np.concatenate([r // FEATURES for r in reached])
    features = np.concatenate([r % FEATURES + level * FEATURES for level, r in enumerate(reached)])
    order = np.argsort(owners, kind="stable")
    return features[order], owners[order]


def _telling(seen: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Which features occur in more toxic documents than chance explains, by the log-likelihood ratio test.

    Of ``seen`` documents with a feature ``toxic`` are toxic, and ``share`` of all documents.
    """
    clean = seen - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(toxic * np.log(toxic / (seen * share))) + np.nan_to_num(
            clean * np.log(clean / (seen * (1 - share)))
        )
    return (toxic > seen * share) & (2 * ratio >= SIGNIFICANCE)


def _document_features(texts: pd.Series, restored: _Restored, held: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each text's distinct features by level of recurrence, those of ``held`` only if given."""
    for chunk in in_chunks(texts):
        found, owners = _levels(*_occurrences(chunk, restored))
        if held is not None:
            found, owners = found[held[found]], owners[held[found]]
        yield from np.split(found, np.searchsorted(owners, np.arange(1, len(chunk))))


def _feature_counts(labelled: DataFrame, model) -> pd.DataFrame:
    """feature, seen, toxic: in how many labelled documents and toxic ones each feature occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restored = _Restored(*model.value)
        counts = np.zeros((2, FEATURES * len(RECURRENCE)), np.int64)
        for batch in batches:
            for label, features in zip(batch["label"], _document_features(batch["text"], restored), strict=True):
                counts[0, features] += 1
                counts[1, features] += int(label)
        seen = np.flatnonzero(counts[0])
        yield pd.DataFrame({"feature": seen, "seen": counts[0, seen], "toxic": counts[1, seen]})

    counted = labelled.mapInPandas(count, "feature int, seen long, toxic long")
    return counted.groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow().to_pandas()


def _fit(docs: list[np.ndarray], labels: np.ndarray, penalty: float = 3e-5, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model over the features of the documents."""
    ids = np.concatenate([*docs, np.empty(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    weights = np.zeros(FEATURES * len(RECURRENCE))
    share = (labels.sum() + 1) / (len(labels) + 2)
    offset = float(np.log(share / (1 - share)))
    if not len(ids):
        return weights, offset
    used, ids = np.unique(ids, return_inverse=True)
    w, moment, spread = np.append(np.zeros(len(used)), offset), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    held = np.append(np.full(len(used), penalty), 0.0)
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[ids], minlength=len(docs)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        gradient = np.append(np.bincount(ids, error[owner], minlength=len(used)), error.sum()) / len(docs) + held * w
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        w -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def toxicity_scorer(labelled: DataFrame, letters: np.ndarray):
    """A function from a text column to its score, fitted on ``labelled`` (columns text, label).

    The caller bounds the rows of ``labelled``.  Features are counted and chosen
    first; only the chosen ones of each document reach the driver.
    """
    context = labelled.sparkSession.sparkContext
    model = context.broadcast((letters, known_words(labelled)))
    counts = _feature_counts(labelled, model)
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    held = np.zeros(FEATURES * len(RECURRENCE), bool)
    chosen = _telling(counts["seen"].to_numpy(float), counts["toxic"].to_numpy(float), toxic / n if n else 0.0)
    held[counts["feature"][chosen]] = True

    @F.pandas_udf("array<int>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restored = _Restored(*model.value)
        for batch in texts:
            yield pd.Series(list(_document_features(batch, restored, held)))

    rows = labelled.select(features("text").alias("features"), "label").toArrow().to_pandas()
    fitted = _fit([np.asarray(f) for f in rows["features"]], rows["label"].to_numpy(float))
    weights = context.broadcast((fitted[0].astype(np.float32), fitted[1]))

    def scorer(text: Column) -> Column:
        @F.pandas_udf("double")
        def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own, offset = weights.value
            telling = own.reshape(len(RECURRENCE), FEATURES).any(axis=0)
            restored = _Restored(*model.value)
            for batch in texts:
                sums = [np.empty(0)]
                for chunk in in_chunks(batch):
                    found, owners = _occurrences(chunk, restored)
                    told = telling[found]
                    found, owners = _levels(found[told], owners[told])
                    sums.append(np.bincount(owners, own[found], minlength=len(chunk)))
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + offset, -30, 30))))

        return score(text)

    return scorer


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """``row`` (the document's columns) and its toxicity ``score`` between 0 and 1, for every document.

    ``train`` is a condition on ``id_col`` that says whose labels may be learnt from; of those the
    ``max_labelled`` with the smallest hashes are used.  Null labels are left
    out.  Only the text is scored: null and empty texts get the score of a text
    without known features, repeated rows get equal scores.  Without labels of
    both kinds every score is the share of toxic labels.
    """
    chosen = (
        labels.select(F.col(id_col), F.col(label_col).alias("label"))
        .where(train & F.col("label").isNotNull() & F.col(id_col).isNotNull())
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_labelled)
        .select(F.col(id_col).alias("labelled_id"), "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = fresh_dir(docs.sparkSession, "toxicity")
    joined = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
    joined.select("text", F.col("label").cast("int").alias("label")).write.parquet(f"{folder}/labelled")
    labelled = docs.sparkSession.read.parquet(f"{folder}/labelled")
    score = toxicity_scorer(labelled, letter_model(docs, text_col))
    return docs.select(F.struct("*").alias("row"), score(F.col(text_col)).alias("score"))
