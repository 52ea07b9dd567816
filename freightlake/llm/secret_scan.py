"""Find secrets in texts: fixed patterns, and a conditional random field for what they miss.

The patterns are exact. The tagger is a linear-chain CRF over words with the tags outside,
begin and inside. It sees a word's shape, the words beside it and how much the document looks
like a configuration file, and is decoded by Viterbi. It learns from what the patterns match, and
from copies in which other names, separators and spellings stand in for these matches, so that it
finds secrets the patterns have no form for. Names, versions, dates and paths put in for plain
words teach it what isn't secret.

Most words are certain to be outside: their score leads by more than any transition could make
up for. Viterbi runs on the stretches between them, which gives the same path as running over
the whole text.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, prepare_workers, read_table

#: The kinds of fixed patterns, in report order, with the group and length that a match needs.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: What a text that any pattern can match contains; chooses training documents.
TRIGGER = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|(?-i)AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
#: Training documents with and without a trigger, at most, of either kind, and windows taken from them.
TRAINING_DOCUMENTS = 500
TRAINING_WINDOWS = 6000
#: Everyday identifiers put in for words of a training document, at most.
IDENTIFIERS = 8
WINDOW = 15
KNOWN_WORDS = 100_000
OUTSIDE, BEGIN, INSIDE = range(3)
QUOTES = "\"'`.,;:()[]{}<>!?"


def secret_values(text: str) -> list[tuple[int, int, int]]:
    """(start of the match, start of the secret, end) of all matches: an assigned secret follows its name."""
    found = [(m, group, least) for pattern, group, least in PATTERNS.values() for m in pattern.finditer(text)]
    return sorted((m.start(), m.start(group), m.end()) for m, group, least in found if m.end(group) - m.start(group) >= least)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the pattern matches, by start and then kind."""
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def shape_of(core: str) -> str:
    """Letters as a or A, digits as 9, repeats once: ``Abc-123`` is ``Aa-9``."""
    if core.isalpha():
        return "a" if core.islower() else "A" if core.isupper() else "Aa" if core.istitle() else "aA"
    kinds = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", core))
    return re.sub(r"(.)\1+", r"\1", kinds)


def word_features(word: str) -> list[str]:
    core = word.strip(QUOTES)
    shape, plain = shape_of(core), core.isalpha()
    return [
        f"shape {shape[:6]}",
        f"length {min(len(core), 48) // 6}",
        f"turns {min(len(shape), 16) // 4}",
        f"quoted {word[:1] in QUOTES}",
        f"hex {not plain and len(core) > 11 and not core.strip('0123456789abcdef')}",
        f"word {core.lower() if plain and len(core) < 12 else ''}",
    ]


def neighbour_features(word: str, side: str) -> list[str]:
    core = word.strip(QUOTES).lower()
    return [f"{side} {core if len(core) < 12 and core.isalpha() else '-'}", f"{side} sign {word if word in ('=', ':') else word[-1:] in ('=', ':')}"]


def file_features(text: str) -> list[str]:
    return [f"assignments {min(text.count('=') + text.count(': '), 3)}", f"braces {'{' in text}"]


def all_features(words: list[str], text: str) -> list[list[str]]:
    around = ["", *words, ""]
    shared = file_features(text)
    return [
        word_features(w) + neighbour_features(around[i], "after") + neighbour_features(around[i + 2], "before") + shared
        for i, w in enumerate(words)
    ]


@dataclass
class Tagger:
    """A score of each tag for every feature, and for each step from tag to tag."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def __post_init__(self):
        # Turning one word to "outside" changes at most two steps.
        self.lead = 2 * (self.steps.max() - self.steps.min())
        self.vocabulary = {f.split(" ", 1)[1] for f in self.weights if f.startswith(("word ", "after ", "before "))}
        self.forget()

    def forget(self):
        self.places: dict[str, int] = {}
        self.alike: dict[tuple, int] = {}
        self.rows = 0
        self.totals: dict[tuple[str, ...], np.ndarray] = {}
        self.table = np.zeros((1024, 9))

    def total(self, features: list[str]) -> np.ndarray:
        known = tuple([f for f in features if f in self.weights])
        if known not in self.totals:
            self.totals[known] = sum((self.weights[f] for f in known), np.zeros(3))
        return self.totals[known]

    def place(self, word: str) -> int:
        """Row of the table with the word's scores for itself, the next and the previous word."""
        at = self.places.get(word)
        if at is None:
            core = word.strip(QUOTES)
            if core.isalpha() and core.lower() not in self.vocabulary:
                # Unknown plain words that no feature tells apart share a row.
                kind = core.islower(), core.isupper(), core.istitle(), min(len(core), 48) // 6, word[:1] in QUOTES, word[-1:] in "=:"
                at = self.alike.get(kind)
                if at is None:
                    at = self.alike[kind] = self.new_row(word)
            else:
                at = self.new_row(word)
            self.places[word] = at
        return at

    def new_row(self, word: str) -> int:
        at, self.rows = self.rows, self.rows + 1
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        parts = word_features(word), neighbour_features(word, "after"), neighbour_features(word, "before")
        self.table[at, :3], self.table[at, 3:6], self.table[at, 6:] = map(self.total, parts)
        return at

    def tags(self, words: list[str], text: str) -> dict[int, int]:
        """The best path's tags, without the words outside."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        rows = np.fromiter(map(self.place, words), np.int64, len(words))
        table = self.table[rows]
        edge = neighbour_features("", "after"), neighbour_features("", "before")
        scores = table[:, :3] + self.total(file_features(text))
        scores += np.vstack([self.total(edge[0]), table[:-1, 3:6]]) + np.vstack([table[1:, 6:9], self.total(edge[1])])
        open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, BEGIN:].max(1) <= self.lead)
        found: dict[int, int] = {}
        for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1) if len(open_words) else []:
            path = self.best_path(scores[run], run[0] > 0, run[-1] + 1 < len(words))
            found.update((int(i), tag) for i, tag in zip(run, path, strict=True) if tag != OUTSIDE)
        return found

    def best_path(self, scores: np.ndarray, after: bool, before: bool) -> list[int]:
        """Viterbi over a stretch, with words outside ``after`` and ``before`` which it stands."""
        best = scores[0] + (self.steps[OUTSIDE] if after else 0)
        back = []
        for row in scores[1:]:
            options = best[:, None] + self.steps
            back.append(options.argmax(0))
            best = options.max(0) + row
        path = [int((best + (self.steps[:, OUTSIDE] if before else 0)).argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]


LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [LETTERS + LETTERS.upper() + "0123456789", LETTERS + "0123456789", LETTERS + LETTERS.upper() + "0123456789-_", "0123456789abcdef"]


def disguised(value: str, name: str) -> tuple[str, str]:
    """What stands before a secret and the secret, in a form that the patterns don't match; the same
    for the same value. Its characters come from a digest of the value."""
    digest = hashlib.sha512(value.encode()).digest()
    alphabet = ALPHABETS[digest[0] % len(ALPHABETS)]
    length = 14 + digest[1] % (9 if alphabet is ALPHABETS[-1] else 28)
    secret = "".join(alphabet[n % len(alphabet)] for n in digest[8 : 8 + length])
    sign = [" = ", "=", ": ", " : ", " => ", " := ", " ", " is "][digest[2] % 8]
    quote = ["", "", '"', "'"][digest[3] % 4]
    return f"{name}{sign}{quote}", secret + quote


def ordinary(word: str, other: str) -> str:
    """An everyday identifier made of two words, the same for the same words."""
    n = zlib.crc32(f"{word} {other}".encode())
    number, both = n // 32 % 10_000, word.capitalize() + other.capitalize()
    forms = [
        f"{word}{number % 100}", f"{word}_{other}", f"{word}_{other} = {number}", both, f"{word}{both}", f"{word}: {other}", f"v{n % 9}.{n % 7}.{n % 5}",
        f"https://{word}.example/{other}/{number}", f"#{n % 2**24:06x}", f"20{n % 30:02}-{1 + n % 12:02}-{1 + n % 28:02}", f"{word.upper()}-{number}",
        f"{other}@{word}.example", f"/{word}/{other}/{word}.txt", f"{word}({other})", f"{word}={other}", f"{n % 24:02}:{n % 60:02}:{n % 59:02}",
    ]
    return forms[n % len(forms)]


def lessons(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Texts to learn from, each with the (start, end) of its secrets."""
    plain = re.findall(r"\b[^\W\d_]{2,}", text[: 100 * IDENTIFIERS])[: 5 * IDENTIFIERS + 1]
    yield " ".join(w if i % 5 else ordinary(w, o) for i, (w, o) in enumerate(itertools.pairwise(plain))), []
    known = secret_values(text)
    yield text, [(start, end) for _, start, end in known]
    parts, spans, done, length = [], [], 0, 0
    for start, value, end in known:
        if start >= done and plain:
            choice = zlib.crc32(text[start:end].encode())
            before, secret = disguised(text[value:end], plain[choice % len(plain)] + ["", "_" + plain[0], "Key"][choice % 3])
            parts += [text[done:start], before, secret]
            length += start - done + len(before)
            spans.append((length, length + len(secret)))
            length, done = length + len(secret), end
    if spans:
        yield "".join(parts) + text[done:], spans


def training_windows(text: str, secrets: list[tuple[int, int]]) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Windows of features and tags around secrets, around other unusual words, and elsewhere."""
    places = [m.span() for m in re.finditer(r"\S+", text)]
    words = [text[s:e] for s, e in places]
    tags, starts = [OUTSIDE] * len(words), np.array([s for s, _ in places])
    for start, end in secrets:
        first, last = np.searchsorted(starts, start, "right") - 1, np.searchsorted(starts, end) - 1
        if tags[first] == OUTSIDE:
            tags[first : last + 1] = [BEGIN] + [INSIDE] * int(last - first)
    centres = [i for i, tag in enumerate(tags) if tag == BEGIN]
    unusual = [i for i, w in enumerate(words) if tags[i] == OUTSIDE and not w.strip(QUOTES).isalpha()]
    centres += unusual[:: max(1, len(unusual) // 4)]
    centres += range(WINDOW, len(words), max(WINDOW, len(words) // 2))
    for first in sorted({max(0, min(c - WINDOW // 2, len(words) - WINDOW)) for c in centres}):
        part = slice(max(0, first - 1), first + WINDOW + 1)
        features = all_features(words[part], text)[first - part.start :][:WINDOW]
        if len(features) == WINDOW:
            yield features, tags[first : first + WINDOW]


def document_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            rows = [window for part, secrets in lessons(text or "") for window in training_windows(part, secrets)]
            yield pd.DataFrame([(str(doc_id), at, *window) for at, window in enumerate(rows)], columns=["doc_id", "at", "features", "tags"])


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis))


def fit(windows: list[tuple[list[list[str]], list[int]]], rounds: int = 80, rate: float = 0.2, decay: float = 1e-4) -> Tagger:
    """Gradient descent (Adam) on the likelihood of the windows' tags."""
    if not any(BEGIN in tags for _, tags in windows):
        return Tagger({}, np.array([[0.0, -60, -60]] * 3))
    seen = Counter(f for rows, _ in windows for row in rows for f in row)
    names = {f: n for n, f in enumerate(f for f, times in seen.items() if times > 4)}
    entries = [(n * WINDOW + t, names[f]) for n, (rows, _) in enumerate(windows) for t, row in enumerate(rows) for f in row if f in names]
    word, feature = np.array(entries).T
    gold = np.eye(3)[np.array([tags for _, tags in windows])]
    size, count = len(windows), len(names)
    values = np.zeros((count + 3, 3))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        steps = values[count:]
        scores = np.stack([np.bincount(word, values[feature, tag], size * WINDOW) for tag in range(3)], 1).reshape(size, WINDOW, 3)
        ahead, behind = [scores[:, 0]], [np.zeros((size, 3))]
        for t in range(1, WINDOW):
            ahead.append(log_sum(ahead[-1][:, :, None] + steps, 1) + scores[:, t])
            behind.append(log_sum(steps + (scores[:, -t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = log_sum(ahead[-1], 1)[:, None]
        single = np.stack([np.exp(a + b - total) for a, b in zip(ahead, behind, strict=True)], 1) - gold
        pairs = sum(
            np.exp(ahead[t][:, :, None] + steps + (scores[:, t + 1] + behind[t + 1])[:, None, :] - total[:, :, None]).sum(0) for t in range(WINDOW - 1)
        ) - np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        flat = single.reshape(-1, 3)
        gradient = np.vstack([np.stack([np.bincount(feature, flat[word, tag], count) for tag in range(3)], 1), pairs]) / size
        gradient[:count] += decay * values[:count]
        gradient[count:] += 100 * decay * values[count:]  # short steps leave few words open
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger({f: values[n] for f, n in names.items()}, values[count:])


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS, windows: int = TRAINING_WINDOWS) -> Tagger:
    """A tagger from at most ``most`` documents with a trigger and ``most`` of all, of any length.

    They are read in tasks; the driver gets at most ``windows`` windows of features.
    """
    order = any_order("doc_id")
    triggered = docs.filter(F.col("text").rlike(TRIGGER)).select("doc_id").distinct().orderBy(order, "doc_id").limit(most)
    others = docs.select("doc_id").distinct().orderBy(order, "doc_id").limit(most)
    # A bounded list of ids: small enough for every executor, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(triggered.union(others).distinct()), "doc_id").dropDuplicates(["doc_id"])
    found = sample.mapInPandas(document_windows, "doc_id string, at int, features array<array<string>>, tags array<int>")
    rows = found.orderBy(any_order("doc_id", "at"), "doc_id", "at").limit(windows).toArrow().to_pylist()
    return fit([(r["features"], r["tags"]) for r in rows])


def find_spans(text: str | None, tagger: Tagger) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets; kind ``tagged`` for those that no pattern has."""
    text = text or ""
    spans = fixed_spans(text)
    words = text.split()
    tags = tagger.tags(words, text) if words else {}
    if not tags:
        return spans
    places = [m.span() for m in re.finditer(r"\S+", text)]
    added: list[list[int]] = []
    for i in sorted(tags):
        start, end = places[i]
        if tags[i] == INSIDE and i - 1 in tags:
            added[-1][1] = end
        else:
            added.append([start, end])
    for start, end in added:
        core = text[start:end]
        start, end = start + len(core) - len(core.lstrip(QUOTES)), end - len(core) + len(core.rstrip(QUOTES))
        if start < end and not any(s < end and start < e for s, e, _ in spans):
            spans.append((start, end, "tagged"))
    kinds = [*PATTERNS, "tagged"]
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))


def secrets(text: Column, tagger: Tagger) -> Column:
    """The secrets of a text as an array of (kind, start, end) in code points; empty for NULL."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(t, tagger)] for t in texts], dtype=object)

    return found(text)


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of secrets by pattern, and all spans, for every document."""
    prepare_workers(spark)
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", secrets(F.col("text"), train(docs)).alias("spans"))
    fixed = F.filter("spans", lambda s: s["kind"] != "tagged")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, PATTERNS), F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
