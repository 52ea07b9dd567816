"""Find personal data: fixed patterns, and a skip-chain conditional random field for the rest.

The patterns are exact. The field looks at the words that hold a digit or an at-sign. Each gets a
label, outside or one of the patterns' kinds, from its shape and the words around it. Neighbours
share a potential, and so do words that repeat or resemble each other anywhere in the document: a
number that is plainly a phone number in one place is then one everywhere. The graph has loops, so
labels come from loopy message passing, in training too.

It learns from what the patterns match, also rewritten into forms that they don't match: with
other separators, without a plus sign or without the rest of an address. What isn't personal it
learns from all other words with digits, and from dates, times and amounts put in for plain words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, prepare_workers, read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What a text that any pattern can match contains; chooses training documents.
TRIGGER = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|([0-9][ -]?){12}"
#: Training documents with and without a trigger, and words taken from them, at most.
TRAINING_DOCUMENTS = 500
TRAINING_WORDS = 30_000
#: Everyday figures put in for words of a training document, at most.
FIGURES = 8
#: Steps of message passing. Messages are averaged with those before, so loops settle.
ROUNDS = 12
CONTEXT = 40
CHAIN, SKIP = range(2)
SITE = re.compile(r"[0-9@]\S*")
QUOTES = "\"'`.,;:[]{}<>!?*&%$#"


def passes_luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int, bool]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free, True
        at = text.find("@", max(at + 1, free))


def matches(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """(start, kind, end, valid) of every match, of those too that fail the check of their kind."""
    for start, end, valid in emails(text):
        yield start, 0, end, valid
    for m in ADDRESS.finditer(text):
        yield m.start(), 1, m.end(), all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))
    for m in DIGITS.finditer(text):
        digits = only_digits(m[0])
        yield m.start(), 2, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits)
    for m in DIALLED.finditer(text):
        yield m.start(), 3, m.end(), 9 <= len(only_digits(m[0])) <= 15


@lru_cache(50_000)
def word_features(word: str) -> tuple[str, ...]:
    core = word.strip(QUOTES)
    shape = re.sub("[0-9]+", lambda m: f"{len(m[0])}", re.sub(r"[^\W\d_]+", "a", core))
    digits = only_digits(core)
    kinds = re.sub("[0-9]+", "9", shape)
    return (
        f"shape {shape if len(shape) < 16 else '-'}",
        f"signs {kinds if len(kinds) < 12 else '-'}",
        f"digits {min(len(digits), 20)}",
        f"luhn {11 < len(digits) < 20 and passes_luhn(digits)}",
        f"at {core.find('@') > 0} {core.endswith('@')} {'.' in core[core.find('@') :]}",
    )


@lru_cache(50_000)
def neighbour_feature(word: str) -> str:
    core = word.strip(QUOTES)
    return word_features(word)[1] if re.search("[0-9@]", core) else core.lower() if core.isalpha() and len(core) < 12 else "-"


def likeness(word: str) -> str:
    """Equal for words that may name the same thing: the last digits, or the name before an at-sign."""
    digits = only_digits(word)
    if "@" in word:
        return word.strip(QUOTES).split("@")[0].lower() or word
    return digits[-7:] if len(digits) > 3 else word.strip(QUOTES).lower()


@dataclass
class Sites:
    """The words of a text that may be personal data: places, features and links between them."""

    places: list[tuple[int, int]]
    features: list[list[str]]
    links: list[tuple[int, int, int]]

    @classmethod
    def of(cls, text: str) -> Sites:
        sites, last, free = cls([], [], []), {}, 0
        for m in SITE.finditer(text):
            start, end = m.span()
            while start > free and not text[start - 1].isspace():
                start -= 1
            at, word = len(sites.places), text[start:end]
            before, after = text[max(0, start - CONTEXT) : start].split()[-1:], text[end : end + CONTEXT].split()[:1]
            near = [f"before {neighbour_feature(w)}" for w in before] + [f"after {neighbour_feature(w)}" for w in after]
            if at and text[free:start].isspace():
                sites.links.append((at - 1, at, CHAIN))
            if (key := likeness(word)) in last:
                sites.links.append((last[key], at, SKIP))
            last[key], free = at, end
            sites.places.append((start, end))
            sites.features.append([*word_features(word), *near])
        return sites


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis))


def pass_messages(scores: np.ndarray, links: np.ndarray, shared: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Log beliefs, up to a constant, of every word's label and of every link's pair of labels."""
    left, right, kind = links.reshape(-1, 3).T
    source, target = np.append(left, right), np.append(right, left)
    tables = np.concatenate([shared[kind], shared[kind].transpose(0, 2, 1)])
    messages, half = np.zeros((len(source), scores.shape[1])), len(left)
    for step in range(rounds + 1):
        heard = np.stack([np.bincount(target, m, len(scores)) for m in messages.T], 1) if half else 0
        beliefs = scores + heard
        ahead = beliefs[source] - np.roll(messages, half, axis=0)
        if step < rounds and half:
            new = log_sum(ahead[:, :, None] + tables, 1)
            messages = (messages + new - new.max(1, keepdims=True)) / 2
    return beliefs, ahead[:half, :, None] + tables[:half] + ahead[half:, None, :]


def shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities of the last axes of each entry."""
    flat = logs.reshape(len(logs), np.prod(logs.shape[1:], dtype=int))
    flat = np.exp(flat - flat.max(1, keepdims=True))
    return (flat / flat.sum(1, keepdims=True)).reshape(logs.shape)


@dataclass
class Field:
    """A score of each label for every feature, and of each pair of labels for both kinds of link."""

    weights: dict[str, np.ndarray]
    shared: np.ndarray

    def labels(self, texts: list[Sites]) -> Iterator[np.ndarray]:
        """The most probable label of each site, text by text."""
        sizes = np.array([len(t.places) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        none = np.zeros(len(KINDS) + 1)
        scores = np.array([sum((self.weights.get(f, none) for f in row), none) for t in texts for row in t.features]).reshape(-1, len(none))
        links = np.array([(a + e - n, b + e - n, kind) for t, e, n in zip(texts, ends, sizes, strict=True) for a, b, kind in t.links], np.int64)
        best = pass_messages(scores, links, self.shared)[0].argmax(1) if len(scores) else np.empty(0, int)
        return iter(np.split(best, ends[:-1]))


def rewritten(kind: int, span: str) -> str:
    """A pattern's match in a form that the patterns don't match, the same for the same match."""
    digits, choice = only_digits(span), zlib.crc32(span.encode())
    if kind == 0:
        name, host = span.split("@")
        return [f"{name}@{host.split('.')[0]}", f"{name} @{host}", f"{name}@ {host}"][choice % 3]
    if kind == 1:
        return span.replace(".", "-_:"[choice % 3])
    if kind == 2:
        return "._/"[choice % 3].join(re.findall("..?.?.?", digits))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    forms = [f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits}", f"{area}/{first}{last}", span[1:]]
    return forms[choice % len(forms)]


def ordinary(word: str) -> str:
    """A date, time, amount or other everyday figure, the same for the same word."""
    n = zlib.crc32(word.encode())
    year, month, day = 1950 + n % 90, 1 + n // 90 % 12, 1 + n // 1080 % 28
    hour, minute, amount = n % 24, n // 24 % 60, n // 7 % 10**(1 + n % 7)
    figures = [
        f"{year}", f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year}", f"{year}-{year + 1}",
        f"{hour:02}:{minute:02}", f"{hour}:{minute:02}:{day:02}", f"{amount}", f"{amount:,}", f"${amount:,}.{minute:02}", f"{hour}.{minute}",
        f"({minute}%)", f"{month}.{day}.{hour}", f"{day}-{day + month}", f"{amount}km", f"No. {amount}", f"{hour} {minute} {day}",
    ]
    return figures[n // 11 % len(figures)]


def lessons(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Texts to learn from, each with (start, end, label) of what is known; the label -1 means doubtful.

    First some words of the text with everyday figures among them, then the text itself, then a
    copy with rewritten matches, alone and behind the original, so that words which resemble each
    other stand in one text.
    """
    plain = re.findall(r"\b[^\W\d_]+", text[: 100 * FIGURES])[: 5 * FIGURES]
    yield " ".join(w if i % 5 else ordinary(w) for i, w in enumerate(plain)), []
    known = [(start, end, kind + 1 if valid else -1) for start, kind, end, valid in sorted(matches(text)) if valid or " " in text[start:end]]
    yield text, known
    parts, spans, done, length = [], [], 0, 0
    for start, end, label in known:
        if label > 0 and start >= done:
            new = rewritten(label - 1, text[start:end])
            parts += [text[done:start], new]
            length += start - done + len(new)
            spans.append((length - len(new), length, label))
            done = end
    if spans:
        copy = "".join(parts) + text[done:]
        yield copy, spans
        yield f"{text}\n{copy}", known + [(s + len(text) + 1, e + len(text) + 1, label) for s, e, label in spans]


LESSON = "doc_id string, lesson int, at int, features array<string>, label int, links array<struct<back: int, kind: int>>"


def training_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            rows = []
            for lesson, (part, known) in enumerate(lessons(text or "")):
                sites = Sites.of(part)
                links = defaultdict(list)
                for a, b, kind in sites.links:
                    links[b].append({"back": b - a, "kind": kind})
                for at, ((start, end), features) in enumerate(zip(sites.places, sites.features, strict=True)):
                    label = max((label for s, e, label in known if s < end and start < e), default=0)
                    rows.append((str(doc_id), lesson, at, features, label, links[at]))
            yield pd.DataFrame(rows, columns=["doc_id", "lesson", "at", "features", "label", "links"])


def fit(rows: list[dict], steps: int = 120, rate: float = 0.2, decay: float = 2e-4) -> Field:
    """Gradient descent (Adam) on the likelihood of the labels, with beliefs in place of exact shares."""
    count = len(KINDS) + 1
    if not any(r["label"] > 0 for r in rows):
        return Field({}, np.zeros((2, count, count)))
    seen = Counter(f for r in rows for f in r["features"])
    names = {f: n for n, f in enumerate(f for f, times in seen.items() if times > 3)}
    word, feature = np.array([(n, names[f]) for n, r in enumerate(rows) for f in r["features"] if f in names]).T
    links = np.array([(n - x["back"], n, x["kind"]) for n, r in enumerate(rows) for x in r["links"]], np.int64).reshape(-1, 3)
    labels = np.array([r["label"] for r in rows])
    sure = labels >= 0
    gold = np.eye(count)[np.maximum(labels, 0)]
    both = sure[links[:, 0]] & sure[links[:, 1]]
    pairs = gold[links[:, 0]][:, :, None] * gold[links[:, 1]][:, None, :]
    values, shared = np.zeros((len(names), count)), np.zeros((2, count, count))
    mean, square = np.zeros(values.size + shared.size), np.zeros(values.size + shared.size)
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(word, v, len(rows)) for v in values[feature].T], 1)
        single, double = pass_messages(scores, links, shared, rounds=5)
        wrong = (shares(single) - gold) * sure[:, None]
        slope = np.stack([np.bincount(feature, w, len(names)) for w in wrong[word].T], 1) / len(rows) + decay * values
        apart = (shares(double) - pairs) * both[:, None, None]
        turn = np.stack([apart[links[:, 2] == kind].sum(0) for kind in (CHAIN, SKIP)]) / len(rows) + decay * shared
        gradient = np.append(slope, turn)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values, shared = values - move[: values.size].reshape(values.shape), shared - move[values.size :].reshape(shared.shape)
    return Field({f: values[n] for f, n in names.items()}, shared)


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> Field:
    """A field from at most ``most`` documents with a trigger and ``most`` of all.

    Their words are read in tasks; the driver gets at most ``words`` of them with their features.
    """
    order = any_order("doc_id")
    triggered = docs.filter(F.col("text").rlike(TRIGGER)).select("doc_id").distinct().orderBy(order, "doc_id").limit(most)
    others = docs.select("doc_id").distinct().orderBy(order, "doc_id").limit(most)
    # A bounded list of ids: small enough for every executor, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(triggered.union(others).distinct()), "doc_id").dropDuplicates(["doc_id"])
    found = sample.mapInPandas(training_words, LESSON).orderBy(any_order("doc_id"), "doc_id", "lesson", "at").limit(words)
    return fit(found.toArrow().to_pylist())


def find_spans(texts: list[str], field: Field) -> Iterator[list[tuple[int, int, str]]]:
    """(start, end, kind) of all personal data in each text, by start and then kind.

    What only the field finds has the kind ``likely_`` and the pattern's; it never overlaps a match.
    """
    sites = [Sites.of(text) for text in texts]
    for text, at, labels in zip(texts, sites, field.labels(sites), strict=True):
        fixed = sorted((start, kind, end) for start, kind, end, valid in matches(text) if valid)
        added: list[list[int]] = []
        taken = iter([*fixed, (len(text) + 1, 0, len(text) + 1)])
        cover = next(taken)
        for i in np.flatnonzero(labels):
            start, end = at.places[i]
            while cover[2] <= start:
                cover = next(taken)
            if cover[0] < end:
                continue
            core = text[start:end]
            start, end = start + len(core) - len(core.lstrip(QUOTES)), end - len(core) + len(core.rstrip(QUOTES))
            if added and added[-1][1] == labels[i] and text[added[-1][2] : start].isspace():
                added[-1][2] = end
            elif start < end:
                added.append([start, labels[i], end])
        spans = [(start, kind, end) for start, kind, end in fixed] + [(start, len(KINDS) + label - 1, end) for start, label, end in added]
        names = KINDS + [f"likely_{kind}" for kind in KINDS]
        yield [(int(start), int(end), names[kind]) for start, kind, end in sorted(spans)]


def personal_data(text: Column, field: Field) -> Column:
    """Personal data of a text as an array of (kind, start, end) in code points.

    Empty for NULL and empty texts; very long texts are read whole.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = find_spans([t or "" for t in texts], field)
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in row] for row in spans], dtype=object)

    return found(text)


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of personal data by pattern, and all spans, for every document."""
    prepare_workers(spark)
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("spans"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    return found.select("doc_id", *map(number, KINDS), F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
