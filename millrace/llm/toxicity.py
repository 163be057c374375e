"""Toxicity scores from a lexicon that also catches misspellings, weighed by context.

The lexicon is learned from labelled texts: words, and beginnings of words, that toxic
texts use and others do not. A Levenshtein automaton runs along the lexicon's trie, so a
word is compared with all terms at once, also where digits or signs stand for letters. Every hit is then judged by the words around
it: further hits and direct address speak for abuse, quotation marks and words of
reporting for a quotation. A logistic model turns these measures into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8192
"""Labelled texts from which lexicon and model are learned, drawn by a hash of the key."""
LEAST_EVIDENCE = 12.0
"""Surprise, in nats, from which a term counts as typical of toxic texts."""
FIRM_EVIDENCE = 50.0
"""Surprise from which misspellings of a learned term count too."""
STEMS = (4, 5, 6)
WINDOW = 6
MEMO_WORDS = 300_000

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting",
           "clown", "imbecile", "bastard", "dumbass", "retard")
"""Terms that hold before anything is learned."""
ADDRESS = frozenset("you your youre yourself du dich dir dein deine tu te toi ton vous votre tú eres usted ti".split())
REPORTING = frozenset("said says called calls wrote quote quoted word term insult insults sagte nannte "
                      "dit appelé dijo llamó palabra wort mot".split())
QUOTES = "\"“”„«»"

_WORD = re.compile(r"[^\W\d_]+")
_WORD_OR_QUOTE = re.compile(rf"[^\W\d_]+|[{QUOTES}]")
_WITH_SIGNS = re.compile(r"(?<![^\W_])[^\W\d_]*+[0-9@$!|][^\W_@$!|]*(?:[@$!|]+[^\W_@$!|]+)*")
_LOOK_ALIKES = str.maketrans("013457@$!|", "oieastasil")
_FEATURES = ("exact", "misspelt", "window", "quoted")
_PRIOR = np.array([-4.0, 4.0, 0.5, 1.0, -1.0])
"""Intercept and weights that the model starts from and is drawn to where labels are few."""


class TermAutomaton(dict):
    """Says of a word whether it is a term (2), a misspelt term (1) or neither (0).

    Misspelt means one letter changed, two neighbours swapped, or one letter after the first
    added or left out, for those `firm` terms that have five letters or more; in terms of four
    letters only swaps count. Words in `usual` are never misspelt terms. The automaton's states
    are sets of (trie node, errors left), or of a node and the letter that completes a swap;
    states and moves are made when a word first needs them, and answers are remembered.
    """

    def __init__(self, firm: Iterable[str], terms: Iterable[str] = (), stems: Iterable[str] = (),
                 usual: Iterable[str] = ()):
        super().__init__()
        firm = frozenset(firm)
        self.terms, self.stems, self.usual = firm.union(terms), frozenset(stems), frozenset(usual)
        self.swapped = {t[:i] + t[i + 1] + t[i] + t[i + 2:] for t in firm if len(t) == 4 for i in range(3)}
        self.children: list[dict[str, int]] = [{}]
        self.final = [False]
        for term in sorted(t for t in firm if len(t) >= 5):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.final.append(False)
                node = self.children[node][letter]
            self.final[node] = True
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[bool] = []
        self.start = self._state({(0, 1)})

    def _state(self, places: set[tuple[int, int | str]]) -> int:
        places |= {(child, 0) for node, left in list(places) if node and left == 1 for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.accepts.append(any(self.final[node] for node, left in key if left in (0, 1)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, left in self.sets[state]:
            if isinstance(left, str):
                if letter == left:
                    places.add((node, 0))
                continue
            if letter in self.children[node]:
                places.add((self.children[node][letter], left))
            if left:
                if node:
                    places.add((node, 0))
                for skipped, child in self.children[node].items():
                    places.add((child, 0))
                    if letter in self.children[child]:
                        places.add((self.children[child][letter], skipped))
        self.moves[state][letter] = found = self._state(places) if places else -1
        return found

    def __missing__(self, word: str) -> int:
        if word in self.terms or any(word[:n] in self.stems for n in STEMS):
            found = 2
        elif word in self.usual:
            found = 0
        elif word in self.swapped:
            found = 1
        else:
            state = self.start
            for letter in word:
                step = self.moves[state].get(letter)
                state = self._move(state, letter) if step is None else step
                if state < 0:
                    break
            found = int(state >= 0 and self.accepts[state])
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found
        return found


def _plain(text: str, automaton: TermAutomaton) -> str:
    """The text with terms in letters where digits or signs stood for some of them."""
    def letters(match: re.Match) -> str:
        parts = _WORD.findall(match[0])
        word = match[0].rstrip("!|").translate(_LOOK_ALIKES)
        return word if parts and automaton[word] and not any(map(automaton.__getitem__, parts)) else match[0]

    return _WITH_SIGNS.sub(letters, text)


def measures(text: str, automaton: TermAutomaton) -> tuple[float, float, float, float]:
    """Exact hits, misspelt hits, the worst window's abuse and the share of quoted hits."""
    text = _plain(text.lower(), automaton)
    kinds = Counter(map(automaton.__getitem__, _WORD.findall(text)))
    if not kinds[1] and not kinds[2]:
        return 0.0, 0.0, 0.0, 0.0
    words = _WORD_OR_QUOTE.findall(text)
    hits = [i for i, w in enumerate(words) if w not in QUOTES and automaton[w]]
    worst, quoted, first = 0.0, 0, 0
    for i in hits:
        while hits[first] < i - WINDOW:
            first += 1
        around = words[max(0, i - WINDOW):i + WINDOW + 1]
        before, after = words[max(0, i - 3):i], words[i + 1:i + 4]
        in_quotes = any(q in QUOTES for q in before) and any(q in QUOTES for q in after)
        reported = in_quotes or not REPORTING.isdisjoint(around)
        quoted += reported
        near = sum(1 for j in hits[first:first + 2 * WINDOW + 1] if 0 < abs(j - i) <= WINDOW)
        worst = max(worst, 1 + 0.5 * near + (not ADDRESS.isdisjoint(around)) - 1.5 * reported)
    return math.log1p(kinds[2]), math.log1p(kinds[1]), worst, quoted / len(hits)


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray = _PRIOR, pull: float = 1.0) -> np.ndarray:
    """Intercept and weights by Newton's method, drawn to `prior`."""
    x, w = np.column_stack([np.ones(len(x)), x]), prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _usage(sample: DataFrame) -> DataFrame:
    """How many toxic and other texts of the sample use each word and each beginning of a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                found[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
            terms = list(found[1])
            yield pa.record_batch([pa.array(terms, pa.string()), pa.array([found[1][t] for t in terms], pa.int64()),
                                   pa.array([0] * len(terms), pa.int64())], ["term", "toxic", "other"])
            terms = list(found[0])
            yield pa.record_batch([pa.array(terms, pa.string()), pa.array([0] * len(terms), pa.int64()),
                                   pa.array([found[0][t] for t in terms], pa.int64())], ["term", "toxic", "other"])

    return (sample.mapInArrow(count, "term string, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _usual_words(usage: DataFrame, sizes: dict[int, int], lexicon: tuple[list[str], list[str], list[str]]) -> list[str]:
    """Words that look like misspelt terms but are no rarer in other texts than in toxic ones."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(*lexicon)
        for batch in batches:
            yield batch.filter(pa.array([automaton[w] == 1 for w in batch.column(0).to_pylist()], pa.bool_()))

    common = F.col("other") * sizes[1] >= F.col("toxic") * sizes[0]
    found = usage.where(common & ~F.col("term").endswith("*")).select("term").mapInArrow(near, "term string")
    return sorted(r.term for r in found.collect())


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str], list[str], list[str]]:
    """What only toxic texts of the sample use, and often enough: firm words, other words, beginnings.

    Last come the usual words that must not be taken for misspelt terms.
    """
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return [*INSULTS], [], [], []
    surprise = F.col("toxic") * math.log((sizes[0] + sizes[1]) / sizes[1])
    usage = _usage(sample).checkpoint()
    # The sample's size bounds the terms.
    typical = usage.where((surprise >= LEAST_EVIDENCE) & (F.col("other") * 50 <= F.col("toxic")))
    found = {r[0]: r[1] for r in typical.select("term", surprise).collect()}
    stems = {t[:-1] for t in found if t.endswith("*")}
    stems = {s for s in stems if not any(s[:n] in stems for n in STEMS if n < len(s))}
    words = {t: v for t, v in found.items() if not t.endswith("*")}
    firm = {*INSULTS, *(t for t, v in words.items() if v >= FIRM_EVIDENCE)}
    lexicon = sorted(firm), sorted(t for t in words if t not in firm and not any(t[:n] in stems for n in STEMS)), sorted(stems)
    return *lexicon, _usual_words(usage, sizes, lexicon)


def _measured(texts: DataFrame, lexicon: tuple[list[str], ...]) -> DataFrame:
    """The measures of every text, beside its other columns (text second)."""
    names = [c for c in texts.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(*lexicon)
        for batch in batches:
            found = [measures(t or "", automaton) for t in batch.column("text").to_pylist()]
            columns = [batch.column(c) for c in names]
            columns += [pa.array([f[i] for f in found], pa.float64()) for i in range(len(_FEATURES))]
            yield pa.record_batch(columns, [*names, *_FEATURES])

    kinds = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in names]
    return texts.mapInArrow(measure, ", ".join([*kinds, *(f"{f} double" for f in _FEATURES)]))


def score_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", may_learn: Column | None = None, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: `key`, `score` (0 to 1) and `predicted` (1 from `threshold` on).

    At most SAMPLE_ROWS labelled texts are learned from, only rows of `labels` for which
    `may_learn` holds. Null and empty texts get the score of a text without hits. Without
    usable labels the built-in terms and weights decide. Repeated rows are scored alike, texts
    of any length whole; an empty table gives no rows. Other columns are ignored.
    """
    labels = labels.where((may_learn if may_learn is not None else F.lit(True))
                          & F.col(key).isNotNull() & F.col(label).isin(0, 1))
    picked = (labels.select(F.col(key), F.col(label).cast("int").alias("toxic")).dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS))
    texts = texts.select(F.col(key), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(picked), key).select(key, "text", "toxic").checkpoint()
    lexicon = learn_terms(sample)
    known = _measured(sample, lexicon).drop(key).toPandas()
    weights = fit_logistic(known[list(_FEATURES)].to_numpy(), known["toxic"].to_numpy()).tolist()
    total = F.lit(weights[0])
    for name, weight in zip(_FEATURES, weights[1:]):
        total = total + F.col(name) * weight
    score = 1 / (1 + F.exp(-total))
    return (_measured(texts, lexicon).select(key, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
