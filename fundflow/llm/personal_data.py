"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks (octets, Luhn digits, digit counts) find what is certain.
A character-level LSTM with a CRF adds what is written differently, such as "jane
(at) example dot org" or a phone number without its plus sign.  It learns from what
the patterns have found, as it is and respelt in such ways.  It reads overlapping
windows; each character takes the tag of the window in which it lies most centrally,
so the result does not depend on where a window ends.  What it tags is checked, and
its ends are set, by looser patterns.

All four kinds contain a digit, an at sign or the words that stand for one.  The
network therefore reads the windows around those, and no others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")

#: Characters per window, and from one window to the next.
WINDOW, STRIDE = 64, 32
#: Characters around a digit or at sign that are read with it.
MARGIN = 16
#: Labelled documents and windows that the network is trained on, at most, and passes over them.
TRAINING_DOCS, TRAINING_WINDOWS, EPOCHS = 2000, 4000, 8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# Possessive runs that start where a run of digits starts: the same matches as the plain pattern, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: An at sign or a dot that is written out, in brackets or between spaces.
_AT = r"(?: ?[(\[{<] ?(?:at|@) ?[)\]}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?| dot | \. )"
#: What each kind may look like where it is not written as usual.
_LOOSE = (
    re.compile(rf"[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)+", re.IGNORECASE),
    re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE),
    re.compile(r"(?<![0-9])[0-9](?:[ ./_-]{0,3}[0-9]){13,18}(?![0-9])"),
    re.compile(r"(?<![0-9])(?:00[0-9]{1,3}[ ./-])?\(?[0-9]{3}\)?[ ./-]{1,2}[0-9]{3}[ ./-][0-9]{4}(?![0-9])"),
)
#: Words that stand for an at sign or a dot.
_SPELT = re.compile(r"[(\[{<] ?(?:at|dot) ?[)\]}>]| at (?=[^ ]+(?:\.[A-Za-z]| dot ))| dot ", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """start, end and kind (its place in ``KINDS``) of everything that matches a pattern and its check, in order."""
    spans = []
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            after = match.end()
            spans.append((start, after, 0))
        at = text.find("@", max(at + 1, after))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*match.span(), 2))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                spans.append((*match.span(), 3))
    return sorted(spans, key=lambda span: (span[0], span[2]))


def _codes(text: str) -> np.ndarray:
    """Numbers of the characters: ASCII ones their own, all others 1."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, 1).astype(np.uint8)


def _windows(codes: np.ndarray, text: str) -> np.ndarray:
    """Numbers of the windows (at multiples of ``STRIDE``, the first one stride early) around digits, at signs and words for them."""
    sites = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    spelt = [match.start() for match in _SPELT.finditer(text)]
    sites = np.concatenate([sites, np.array(spelt, np.int64)])
    if not len(sites):
        return sites
    low = np.maximum(0, sites - MARGIN) // STRIDE
    high = np.minimum(len(codes) - 1, sites + MARGIN) // STRIDE
    return np.unique(np.concatenate([low, low + 1, high, high + 1]))


def _cut(codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The windows of those numbers; 0 stands before and after the text."""
    padded = np.concatenate([np.zeros(STRIDE, np.uint8), codes, np.zeros(WINDOW + STRIDE, np.uint8)])
    return padded[numbers[:, None] * STRIDE + np.arange(WINDOW)]


def _span_tags(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """0 outside, then a first and a further tag for each kind; the first span wins where two overlap."""
    tags = np.zeros(length, np.int8)
    for start, end, kind in spans:
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * kind
            tags[start] = 1 + 2 * kind
    return tags


def _in_turns(places: np.ndarray, owners: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The places in random order, but one of every owner before the second of any."""
    places = random.permutation(places)
    places = places[np.argsort(owners[places], kind="stable")]
    turn = np.arange(len(places)) - np.searchsorted(owners[places], owners[places])
    return places[np.lexsort([random.random(len(places)), turn])]


def _drawn(owners: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """``TRAINING_WINDOWS`` windows at most, half of them with a span as far as there are enough of both kinds."""
    random = np.random.default_rng(1)
    spans, others = (_in_turns(np.flatnonzero(kind), owners, random) for kind in (marked, ~marked))
    spans = spans[: max(TRAINING_WINDOWS // 2, TRAINING_WINDOWS - len(others))]
    return random.permutation(np.concatenate([spans, others[: TRAINING_WINDOWS - len(spans)]]))


def _respelt(piece: str, kind: int, random: np.random.Generator) -> str:
    """The piece as it might be written to hide it, or by other habits."""

    def spelt(word: str) -> str:
        return str(random.choice(["({})", "[{}]", " {} ", " ({}) ", " [{}] "])).format(word)

    if kind == 0:
        local, domain = piece.split("@")
        return local + spelt("at") + domain.replace(".", spelt("dot") if random.random() < 0.7 else ".")
    if kind == 1:
        return piece.replace(".", str(random.choice([" . ", "[.]", "(.)", spelt("dot")])))
    digits = _digits(piece)
    if kind == 2:
        return str(random.choice([".", "/", "_", " - ", "  "])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, mark = digits[-10:-7], str(random.choice(["-", ".", " ", "/"]))
    country = f"00{digits[:-10]}{mark}" if len(digits) > 10 and random.random() < 0.4 else ""
    return country + (f"({area}) " if random.random() < 0.3 else area + mark) + digits[-7:-4] + mark + digits[-4:]


def respelt_text(text: str, spans: list[tuple[int, int, int]], random: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its spans respelt, and where they are now; of overlapping ones the first."""
    parts, moved, length, after = [], [], 0, 0
    for start, end, kind in spans:
        if start >= after:
            new = _respelt(text[start:end], kind, random)
            parts += [text[after:start], new]
            length += start - after
            moved.append((length, length + len(new), kind))
            length, after = length + len(new), end
    return "".join([*parts, text[after:]]), moved


def train_tagger(texts: list[str]) -> Tagger:
    """A tagger trained on windows of the texts, as the patterns label them and respelt; all texts have an equal part."""
    random = np.random.default_rng(3)
    codes, tags, owners = [], [], []
    for owner, text in enumerate(texts):
        spans = certain_spans(text)
        for version, labelled in [(text, spans), respelt_text(text, spans, random)] if spans else [(text, spans)]:
            own = _codes(version)
            numbers = _windows(own, version)
            codes.append(_cut(own, numbers))
            tags.append(_cut(_span_tags(len(own), labelled).astype(np.uint8), numbers))
            owners.append(np.full(len(numbers), owner))
    tagger = Tagger(128, 1 + 2 * len(KINDS))
    if sum(map(len, codes)):
        labels = np.concatenate(tags)
        order = _drawn(np.concatenate(owners), labels.any(axis=1))
        tagger.train(np.concatenate(codes)[order], labels[order], EPOCHS)
    return tagger


def _fits(piece: str, kind: int) -> bool:
    """Whether a piece that looks like its kind can be of it."""
    digits = _digits(piece)
    if kind == 1:
        return all(int(part) <= 255 for part in re.findall("[0-9]+", piece))
    return kind != 2 or _luhn(digits)


def _added(text: str, tags: np.ndarray, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What the network tags, apart from certain spans, where it looks like its kind; the look sets the ends."""
    kinds = (tags + 1) // 2
    edge = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1], [True]]))
    taken = np.zeros(len(tags) + 1, bool)
    for start, end, _ in certain:
        taken[start:end] = True
    spans = []
    for start, end in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        if not kinds[start] or taken[start:end].any():
            continue
        kind = int(kinds[start]) - 1
        for match in _LOOSE[kind].finditer(text, max(0, start - WINDOW), min(len(text), end + WINDOW)):
            a, b = match.span()
            if min(b, end) - max(a, start) > (b - a) / 2 and not taken[a:b].any() and _fits(match[0], kind):
                taken[a:b] = True
                spans.append((a, b, kind))
                break
    return spans


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text the certain spans and those that the tagger adds."""
    codes = [_codes(text) for text in texts]
    numbers = [_windows(own, text) for own, text in zip(codes, texts, strict=True)]
    cut = np.concatenate([*map(_cut, codes, numbers), np.empty((0, WINDOW), np.uint8)])
    decoded = np.concatenate([*(tagger.decode(cut[i : i + 2048]) for i in range(0, len(cut), 2048)), np.empty((0, WINDOW), np.int8)])
    found, first = [], 0
    quarter = (WINDOW - STRIDE) // 2
    for text, own, windows in zip(texts, codes, numbers, strict=True):
        certain = certain_spans(text) if len(windows) else []
        added = []
        if len(windows):
            # The middle of window n covers the characters from n * STRIDE - quarter on.
            tags = np.zeros(len(own) + 2 * WINDOW, np.int8)
            places = windows[:, None] * STRIDE + np.arange(STRIDE)
            tags[places] = decoded[first : first + len(windows), quarter : quarter + STRIDE]
            added = _added(text, tags[quarter : quarter + len(own)], certain)
            first += len(windows)
        found.append((certain, added))
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def training_texts(docs: DataFrame, text_col: str) -> list[str]:
    """``TRAINING_DOCS`` distinct texts at most with a digit or an at sign, those of the smallest hashes, in their order."""
    text = F.col(text_col)
    texts = docs.where(text.rlike("[0-9@]")).select(text.alias("text"), F.xxhash64(text).alias("hash"))
    chosen = texts.select("hash").distinct().orderBy("hash").limit(TRAINING_DOCS)
    sample = texts.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"])
    return [row["text"] for row in sorted(sample.toLocalIterator(), key=lambda row: row["hash"])]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the document's columns), the counts n_email, n_ip, n_card, n_phone, certain and spans, for every document.

    ``certain`` lists the matches of the patterns and ``spans`` also what the
    network adds, as ``kind:start:end`` in code points, end exclusive, by start
    and then by kind; the counts are those of the certain ones.  The network is
    trained on ``TRAINING_DOCS`` distinct texts at most, those with the smallest
    hashes among the ones with a digit or an at sign.  Null and empty texts
    have no spans; repeated rows get equal results.
    """
    text = F.col(text_col)
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(training_texts(docs, text_col)))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, certain string, spans string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for start in range(0, len(batch), 500):
                for certain, added in find_spans([t or "" for t in batch[start : start + 500]], tagger.value):
                    counts = [sum(kind == k for _, _, kind in certain) for k in range(len(KINDS))]
                    rows.append((*counts, _listed(certain), _listed(certain + added)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "certain", "spans"])

    return docs.select(F.struct("*").alias("row"), find(text).alias("found")).select("row", "found.*")
