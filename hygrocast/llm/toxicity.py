"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words fall into classes: insults, threats, targets (``you``), negations and
verbs of reported speech.  One small transducer for each of target,
negation and report follows a clause word by word; composed, they say how
every insult or threat is meant: aimed at someone or not, denied or not,
quoted or not.  Another one follows vows: a speaker, an intention, and then
a harm (``I will strangle you``) or what someone is made to bear (``I will
make you suffer``).  Such words are threats only there.  What each such reading weighs is learned from labelled
documents, and so are further insults, as words or beginnings of words:
the same stem with many endings counts as one.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.llm.rows import per_batch, sampled

# Word lists to begin with, in English, German, French and Spanish.
INSULTS = """idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb imbecile
    dumm dummkopf trottel versager abschaum wertlos crétin imbécile débile ordure minable
    estúpido imbécil basura inútil asqueroso""".split()
THREATS = """kill hurt destroy murder stab umbringen töten verletzen tuer frapper détruire matar golpear""".split()
HARMS = "choke drown slaughter strangle torture erschießen erwürgen verprügeln abstechen étrangler égorger estrangular degollar".split()
BURDENS = "suffer bleed regret pay beg cry scream disappear sorry".split()
SPEAKERS = "i we i'm we're ich wir je nous yo".split()
INTENTS = "will shall going gonna werde werden vais allons".split()
VOWS = "i'll we'll voy vamos".split()
TARGETS = "you your you're ur u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tu usted vosotros".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb dit disait appelé écrit dijo llamó escribió".split()

#: Labelled documents from which insults and weights are learned, at most.
LEARN_DOCUMENTS = 6000

#: Letters of the word beginnings that may become insults.
STEMS = range(4, 9)

#: Words over which a negation reaches.
REACH = 3

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n|]")


@dataclass(frozen=True)
class Transducer:
    """Moves between states on word classes; ``final`` states mark what follows."""

    moves: dict[tuple[int, str], int]
    otherwise: dict[int, int]
    final: frozenset[int]

    def step(self, state: int, kind: str) -> int:
        return self.moves.get((state, kind), self.otherwise.get(state, state))


AIMED = Transducer({(0, "target"): 1}, {}, frozenset({1}))
DENIED = Transducer({(s, "negation"): REACH for s in range(REACH + 1)},
                    {s: max(0, s - 1) for s in range(REACH + 1)}, frozenset(range(1, REACH + 1)))
QUOTED = Transducer({(0, "report"): 1}, {}, frozenset({1}))
GRAMMAR = (AIMED, DENIED, QUOTED)

# After an intention (2) harms are vowed; after "make you" (4), burdens.  A new subject begins anew,
# and one word may stand before the intention: "I am going to".
VOWED = Transducer({**{(s, "speaker"): 1 for s in range(6)}, **{(s, "vow"): 2 for s in range(6)},
                    (1, "intent"): 2, (5, "intent"): 2, (2, "make"): 3, (3, "target"): 4}, {1: 5, 5: 0}, frozenset({2, 4}))
VOWABLE = {2: ("harm", "threat"), 4: ("burden",)}

#: A reading: the class of the word, and whether it is aimed, denied and quoted.
Reading = tuple[str, bool, bool, bool]


def readings(kinds: list[str]) -> list[Reading]:
    """How each insult and threat of a clause, given as word classes, is meant; threats that someone vows are menaces."""
    states, vow, out = [0] * len(GRAMMAR), 0, []
    for kind in kinds:
        if kind in VOWABLE.get(vow, ()):
            kind = "menace"
        vow = VOWED.step(vow, kind)
        if kind in ("insult", "threat", "menace"):
            out.append((kind, *(s in t.final for s, t in zip(states, GRAMMAR, strict=True))))
        states = [t.step(s, kind) for s, t in zip(states, GRAMMAR, strict=True)]
    # A target that follows counts as well: "idiot, you".
    aimed, reported = states[0] in AIMED.final, states[2] in QUOTED.final
    # So does a report that follows a vow; a vow that is aimed at nobody is no threat.
    return [(kind, aimed, denied, quoted or kind == "menace" and reported) for kind, _, denied, quoted in out if aimed or kind != "menace"]


@dataclass
class Model:
    """Word lists, weights of readings, and the line that turns evidence into a score."""

    stems: dict[str, str] = field(default_factory=dict)
    innocent: set[str] = field(default_factory=set)
    weights: dict[Reading, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -2.0

    def __post_init__(self) -> None:
        self.words = {w: kind for kind, listed in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                                   ("threat", THREATS), ("insult", INSULTS), ("harm", HARMS), ("burden", BURDENS), ("make", ["make"]),
                                                   ("speaker", SPEAKERS), ("intent", INTENTS), ("vow", VOWS)) for w in listed}
        self.finder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None}

    def kind(self, word: str) -> str:
        found = self.words.get(word)
        if found or word in self.innocent:
            return found or "other"
        return next((self.stems[word[:k]] for k in STEMS if word[:k] in self.stems), "other")

    def found(self, text: str) -> Counter:
        """Readings of all insults and threats of a text."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for word in {*INSULTS, *THREATS, *HARMS, *BURDENS, *self.stems}:
                self.finder.add_word(word, len(word))
            self.finder.make_automaton()
        low, out, done = text.lower(), Counter(), 0
        for end, size in self.finder.iter(low):
            begin = end - size + 1
            if begin < done or begin and low[begin - 1].isalpha():
                continue
            first = done
            for mark in _CLAUSE_END.finditer(low, done, begin):
                first = mark.end()
            last = _CLAUSE_END.search(low, end)
            done = last.end() if last else len(low)
            out.update(readings([self.kind(w) for w in _WORD.findall(low, first, done)]))
        return out

    def prior(self, reading: Reading) -> float:
        """Weight of a reading before any example.

        Denied and quoted words weigh little.  A menace weighs as much as the
        insults of the corpus, and nothing if it is denied or quoted.
        """
        kind, aimed, denied, quoted = reading
        if kind == "menace":
            insults = [("insult", a, False, False) for a in (True, False)]
            return 0.0 if denied or quoted else max(self.weights.get(r, self.prior(r)) for r in insults)
        return (3.0 if kind == "insult" else 1.0) + aimed - 2.0 * denied - 1.5 * quoted

    def evidence(self, found: Counter | dict) -> float:
        """The heaviest reading, and a little more for each doubling of their number."""
        heavy = [(self.weights[r] if r in self.weights else self.prior(r), n) for r, n in found.items()]
        return max((w for w, _ in heavy), default=0.0) + 0.2 * math.log2(1 + sum(n for w, n in heavy if w > 0))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.slope * self.evidence(self.found(text or "")) + self.offset)))


def _words_of(text: str) -> tuple[list[str], int]:
    """Distinct words that a stem may begin, and a number that near copies mostly share."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= STEMS[0]}
    # Three words picked by their hashes: copies mostly have them in common, other texts hardly ever.
    few = sorted(words, key=lambda w: zlib.crc32(w.encode()))[:3]
    return list(words), zlib.crc32(" ".join(few or [text]).encode())


def learn(docs: DataFrame, labels: DataFrame, most: int = LEARN_DOCUMENTS) -> Model:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1), of which at most ``most`` are used."""
    known = sampled(labels.filter("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"]), most)
    learned = docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi").filter("text is not null")
    listed = per_batch(learned, "words array<string>, twin bigint", lambda column: [_words_of(t) for t in column.to_pylist()])
    listed = listed.join(F.broadcast(known), "doc_id").dropDuplicates(["twin"]).persist()
    bad, total = listed.agg(F.sum("toxic"), F.count("*")).first()
    if not bad or bad == total:
        return Model()
    words = listed.select("twin", "toxic", F.explode("words").alias("word"))
    # Words that clean documents use too are no insults, even where their beginning is one.
    plain = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).filter("n - bad >= 3 and bad <= 0.5 * n")
    stems = (words.join(plain, "word", "left_anti")
             .select("twin", "toxic", F.explode(F.array(*[F.when(F.length("word") >= k, F.substring("word", 1, k)) for k in STEMS])).alias("stem"))
             .filter("stem is not null").distinct())
    counted = stems.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    # How unlikely it is that so many of a stem's documents are toxic by accident, with room for all the stems looked at.
    surprise = F.col("bad") * F.log(F.col("bad") / F.col("n") / (bad / total))
    strong = counted.filter((F.col("bad") >= 0.9 * F.col("n")) & (surprise > math.log(1e6))).orderBy(
        surprise.desc(), F.length("stem").desc(), "stem").limit(2000).collect()
    chosen: dict[str, str] = {}
    for row in strong:
        if not any(row["stem"].startswith(s) or s.startswith(row["stem"]) for s in chosen):
            chosen[row["stem"]] = "insult"
    begins = F.lit(False)
    for size in STEMS:
        if own := [s for s in chosen if len(s) == size]:
            begins |= F.substring("word", 1, size).isin(own)
    innocent = {r["word"] for r in plain.filter(begins).select("word").collect()}
    listed.unpersist()
    return fit(Model(chosen, innocent), learned, known)


def fit(model: Model, docs: DataFrame, known: DataFrame) -> Model:
    """Weigh readings by how much more often toxic documents have them, and fit the score's line."""
    fields = "readings array<struct<kind: string, aimed: boolean, denied: boolean, quoted: boolean, n: int>>"
    found = per_batch(docs, fields, lambda column: [([(*r, n) for r, n in model.found(t).items()],) for t in column.to_pylist()])
    rows = [({tuple(r)[:4]: r["n"] for r in x["readings"]}, x["toxic"]) for x in found.join(F.broadcast(known), "doc_id").collect()]
    totals = Counter(toxic for _, toxic in rows)
    seen = {toxic: Counter(r for readings_, t in rows if t == toxic for r in readings_) for toxic in (0, 1)}
    for r in sorted({*seen[0], *seen[1]}):  # insults first, as menaces are measured by them
        # The prior counts as much as a few documents.
        examples = seen[0][r] + seen[1][r]
        odds = math.log((seen[1][r] + 0.5) / (totals[1] + 1)) - math.log((seen[0][r] + 0.5) / (totals[0] + 1))
        model.weights[r] = (odds * examples + model.prior(r) * 5) / (examples + 5)
    x = np.array([model.evidence(r) for r, _ in rows])
    y = np.array([t for _, t in rows], dtype=float)
    line = np.array([1.0, -2.0])
    inputs = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):  # Newton's method with a slight pull to the starting line
        p = 1 / (1 + np.exp(-inputs @ line))
        slope = inputs.T @ (p - y) + 0.5 * (line - [1.0, -2.0])
        line = line - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.5 * np.eye(2), slope)
    model.slope, model.offset = max(float(line[0]), 0.1), float(line[1])
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null counts as empty and has the lowest score; rows that repeat are each reported."""
    return per_batch(docs, "score double", lambda column: [(model.score(t),) for t in column.to_pylist()])


def scorer(model: Model) -> Callable[[F.Column], F.Column]:
    """A column function from texts to scores."""
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return run
