"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

The patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Other runs of token characters are candidates if they
are long, mix upper and lower case, or follow a colon or an equals sign.  A
network over the candidate's characters and those before it, trained on
findings of the patterns against other candidates of the same documents,
tells which ones look like secrets.  As the patterns know few kinds of
secrets, made-up passwords and keys are shown too, in place of findings and
of other candidates.  Keywords are hidden from half of the examples, so that the network
also knows secrets that nothing announces.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.llm.rows import per_batch, sampled

#: Kinds of findings in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex", "model")

_PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_CANDIDATE = re.compile(r"""(?<![A-Za-z0-9+/_=.-])(?:[A-Za-z0-9+/_=.-]{12,}|[A-Za-z0-9+/_=.-]*[a-z0-9][A-Z][A-Za-z0-9+/_=.-]*)
    |(?<=[:=])\x20*["']?[A-Za-z0-9+/_.-][A-Za-z0-9+/_=.-]{5,}""", re.ASCII | re.VERBOSE)
_DIGIT = re.compile("[0-9]")
_NAME = re.compile(r"""\x20*["']?(?:[A-Za-z_.-]+=(?=[A-Za-z0-9+/_.-]{6}))?""", re.ASCII)

#: Shortest candidate, and characters that the network sees before its start and from there on.
SHORTEST, BEFORE, AFTER = 6, 24, 40

#: Documents and candidates from which the network learns, at most.
LEARN_DOCUMENTS, LEARN_CANDIDATES = 20_000, 4_000

#: Share of known secrets that the threshold must keep.
RECALL = 0.98

Span = tuple[str, int, int]

_SYMBOLS = np.full(256, 1, dtype=np.int64)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789+/_.=-:@\"' "):
    _SYMBOLS[ord(_c)] = _i + 2
# Upper-case letters have one symbol, as their mix with others tells more than which they are.
_SYMBOLS[ord("A"):ord("Z") + 1] = _SYMBOLS.max() + 1
SYMBOLS = int(_SYMBOLS.max()) + 1


def patterns(text: str) -> list[Span]:
    """Findings of the fixed patterns by start; ends are exclusive."""
    out, low = [], text.lower()
    if any(k in low for k in _KEYWORDS):
        out += [("assign", *m.span()) for m in _PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in _PATTERNS["access"].finditer(text)]
    out += [("hex", *m.span()) for m in _PATTERNS["hex"].finditer(text)]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Other runs of token characters that may be secrets, without a name and equals sign before them."""
    runs = [(_NAME.match(text, m.start()).end(), m.end()) for m in _CANDIDATE.finditer(text)]
    runs = [(a, b) for a, b in runs if b - a >= SHORTEST and text[a:b].strip("+/_=.-")]
    return [(a, b) for a, b in runs if all(b <= s or a >= e for _, s, e in found)]


def window(text: str, start: int, end: int | None = None) -> str:
    """What the network sees of a run: characters before it, and its own up to ``end``."""
    stop = start + AFTER if end is None else min(end, start + AFTER)
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:stop].ljust(AFTER)


def redrawn(windows: list[str], words: list[str], rng: np.random.Generator) -> list[str]:
    """The windows with made-up secrets in place of what they show.

    By turns these are keys of mixed-case letters, such keys with digits, and
    passwords made of a word with a capital and digits for some letters.
    """
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + 3 * "0123456789"))
    out = []
    for i, w in enumerate(windows):
        if i % 3 < 2 or not words:
            made = rng.choice(letters[:52] if i % 3 == 0 else letters, rng.integers(8, AFTER))
        else:
            made = np.array(list(words[rng.integers(len(words))].lower()[:rng.integers(SHORTEST, 15)].capitalize()))
            places = rng.choice(np.arange(1, len(made)), min(len(made) - 1, int(rng.integers(2, 4))), replace=False)
            made[places] = rng.choice(letters[52:], len(places))
        out.append(w[:BEFORE] + "".join(made).ljust(AFTER))
    return out


def symbols(windows: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(windows).encode("latin-1", "replace"), dtype=np.uint8)
    return _SYMBOLS[data].reshape(len(windows), BEFORE + AFTER)


@dataclass
class Network:
    """Embedding by filter weights, the strongest answer of each filter before and after the start, and one output."""

    filters: np.ndarray  # (width, symbols, filters)
    bias: np.ndarray
    output: np.ndarray
    shift: float
    scale: float = 1.0
    threshold: float = 0.5

    @classmethod
    def new(cls, width: int = 5, filters: int = 24, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (width, SYMBOLS, filters)), np.zeros(filters), rng.normal(0, 0.2, 2 * filters), 0.0)

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        width = len(self.filters)
        places = x.shape[1] - width + 1
        answers = sum(self.filters[k][x[:, k:k + places]] for k in range(width)) + self.bias
        halves = (answers[:, :BEFORE - width + 1], answers[:, BEFORE - width + 1:])
        tops = [h.argmax(1) for h in halves]
        best = np.concatenate([np.take_along_axis(h, t[:, None], 1)[:, 0] for h, t in zip(halves, tops, strict=True)], axis=1)
        return np.maximum(best, 0), [tops[0], tops[1] + BEFORE - width + 1]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._pooled(x[i:i + 2000])[0] @ self.output + self.shift for i in range(0, len(x), 2000)]) if len(x) else np.zeros(0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x), -30, 30)))

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 3000, rate: float = 0.2, seed: int = 5) -> None:
        """Gradient descent on the logistic loss, in small batches."""
        rng, n = np.random.default_rng(seed), self.filters.shape[2]
        for _ in range(-(-steps * 64 // len(x))):
            order = rng.permutation(len(x))
            for at in (order[i:i + 64] for i in range(0, len(x), 64)):
                pooled, tops = self._pooled(x[at])
                wrong = (1 / (1 + np.exp(-np.clip(pooled @ self.output + self.shift, -30, 30))) - y[at]) / len(at)
                back = wrong[:, None] * self.output * (pooled > 0)
                self.output -= rate * (pooled.T @ wrong + 1e-4 * self.output)
                self.shift -= rate * wrong.sum()
                for half, top in enumerate(tops):
                    part = back[:, half * n:(half + 1) * n]
                    self.bias -= rate * part.sum(0)
                    for k in range(len(self.filters)):
                        np.subtract.at(self.filters[k], (np.take_along_axis(x[at], top + k, 1), np.arange(n)), rate * part)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Scale answers to probabilities, and set the highest threshold that keeps the wanted share of secrets."""
        raw = self.logits(x)
        losses = {s: np.logaddexp(0, -s * raw * (2 * y - 1)).mean() for s in np.geomspace(0.1, 10, 41)}
        self.scale = float(min(losses, key=losses.get))
        known = self.probabilities(x[y == 1])
        self.threshold = float(np.quantile(known, 1 - RECALL, method="lower")) if len(known) else 0.5


def examples(column: pa.Array) -> list[tuple]:
    """Labelled windows of each text: findings of the patterns (1), other candidates with a digit (0) and without (-1)."""
    out = []
    for text in column.to_pylist():
        text = text or ""
        found = patterns(text)
        values = {(_value_start(text, s), s[2]) for s in found}
        others = [(window(text, a, b), 0 if _DIGIT.search(text, a, b) else -1) for a, b in candidates(text, found)]
        out.append(([(window(text, a, b), 1) for a, b in sorted(values)] + others,))
    return out


def _value_start(text: str, span: Span) -> int:
    if span[0] != "assign":
        return span[1]
    return _PATTERNS["assign"].match(text, span[1]).start(2)


def learn(docs: DataFrame, documents: int = LEARN_DOCUMENTS, most: int = LEARN_CANDIDATES) -> Network | None:
    """A network trained on candidates of at most ``documents`` documents; None if they hold no secret or nothing else."""
    chosen = sampled(docs.select("doc_id").distinct(), documents)
    rows = per_batch(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "found array<struct<text: string, secret: int>>", examples)
    rows = rows.select(F.inline("found")).distinct()
    order = F.xxhash64("text")
    known, digits, letters = ([r["text"] for r in rows.filter(F.col("secret") == s).orderBy(order, "text").limit(most // 2).collect()] for s in (1, 0, -1))
    if not known or not digits + letters:
        return None
    rng = np.random.default_rng(3)
    known += redrawn(known + letters + digits, [w[BEFORE:].strip() for w in letters], rng)  # secrets stand in any text
    letters += [w[:BEFORE] + (w[BEFORE:].upper() if i % 2 else w[BEFORE:].capitalize()) for i, w in enumerate(letters)]  # capitals alone make no key
    texts, y = known + digits + letters, np.repeat([1.0, 0.0], [len(known), len(digits) + len(letters)])
    x = symbols(texts)
    x[rng.random(len(x)) < 0.5, :BEFORE] = _SYMBOLS[ord(" ")]
    order = rng.permutation(len(x))
    kept, held = order[len(x) // 4:], order[:len(x) // 4]
    network = Network.new()
    network.train(x[kept], y[kept])
    network.calibrate(x[held], y[held])
    return network


def spans_of(texts: list[str], network: Network | None) -> list[list[Span]]:
    """All spans of each text, by start."""
    found = [patterns(t) for t in texts]
    if network is not None:
        others = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t, found[i])]
        if others:
            likely = network.probabilities(symbols([window(texts[i], a, b) for i, a, b in others])) >= network.threshold
            for (i, a, b), yes in zip(others, likely, strict=True):
                if yes:
                    found[i].append(("model", a, b))
    return [sorted(f, key=lambda s: (s[1], KINDS.index(s[0]))) for f in found]


def find(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document; null counts as empty.

    Spans of the patterns are all there; those of the network, of kind
    ``model``, never overlap them.
    """
    return per_batch(docs, "spans array<struct<kind: string, start: int, end: int>>",
                     lambda column: [(spans,) for spans in spans_of([t or "" for t in column.to_pylist()], network)])


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with ``mark`` for each stretch that spans cover."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redactor(network: Network | None) -> Callable[[F.Column], F.Column]:
    """A column function that redacts secrets; null stays null."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        plain = [t or "" for t in texts]
        return pd.Series([None if old is None else redact(t, s) for old, t, s in zip(texts, plain, spans_of(plain, network), strict=True)], dtype=object)

    return run
