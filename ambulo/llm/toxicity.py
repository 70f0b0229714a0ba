"""Toxicity by a weighted grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech, other.
Small transducers read a clause's symbols: one remembers a recent negation, one
that speech is reported, one whether a person is addressed. Composed, they turn
each insult or threat into what it means there, and the clause meanings of a
text are weighed. Weights, and word stems that only insults have, are learned
from labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ambulo.llm.rows import map_texts

INSULTS = (
    "idiot idiots moron morons scum trash clown clowns loser losers stupid pathetic worthless disgusting imbecile "
    "imbeciles dumb dumbass asshole assholes bastard bastards bitch bitches jerk jerks filth vermin retard retarded "
    "freak freaks coward cowards"
).split()
THREATS = "kill murder hurt stab shoot strangle destroy beat burn hang".split()
TARGETS = "you your yours yourself u he she they him her them his their these those everyone".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't cannot nobody without".split()
REPORTS = "said says say called calls claimed claims wrote writes quoted quotes alleged reported".split()

#: What a text is weighed by: insults and threats, each plain, aimed at someone, or excused by negation or report.
MEANINGS = [f"{act}_{way}" for act in ("insult", "threat") for way in ("plain", "aimed", "excused")]
#: Weights before any label is seen: a constant, then one for the logarithm of each meaning's count.
PRIOR = np.array([-3.0, 4.0, 5.0, 0.5, 0.5, 4.0, 0.2])
#: Words after which a negation no longer counts.
NEGATION_REACH = 3

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")

#: A transducer: (state, symbol) to (next state, output symbol); what it lacks leaves both as they are.
Transducer = dict[tuple[int, str], tuple[int, str]]


def negation() -> Transducer:
    """Marks acts within a few words after a negation as excused."""
    rules: Transducer = {}
    for state in range(NEGATION_REACH + 1):
        for symbol in ("insult", "threat", "target", "report", "other"):
            rules[state, symbol] = (max(state - 1, 0), symbol)
        rules[state, "negation"] = (NEGATION_REACH, "other")
        if state:
            rules |= {(state, act): (state - 1, f"{act}_excused") for act in ("insult", "threat")}
    return rules


def reported() -> Transducer:
    """Marks acts after a word of reported speech as excused."""
    excused = {(1, act): (1, f"{act}_excused") for act in ("insult", "threat")}
    return {(0, "report"): (1, "other"), (1, "report"): (1, "other")} | excused


def aimed() -> Transducer:
    """Marks acts in a clause that names a target before them as aimed, others as plain."""
    acts = {(s, act): (s, f"{act}_{way}") for s, way in ((0, "plain"), (1, "aimed")) for act in ("insult", "threat")}
    return acts | {(0, "target"): (1, "other"), (1, "target"): (1, "other")}


def compose(*parts: Transducer) -> Callable[[Iterable[str]], list[str]]:
    """One machine that feeds each transducer's output to the next; gives the outputs of a clause."""
    symbols = {"insult", "threat", "target", "negation", "report", "other"}
    table: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}
    states = [sorted({s for s, _ in part} | {s for s, _ in part.values()}) for part in parts]
    for state, symbol in product(product(*states), symbols):
        following, out = [], symbol
        for own, part in zip(state, parts):
            new, out = part.get((own, out), (own, out))
            following.append(new)
        table[state, symbol] = (tuple(following), out)

    def read(clause: Iterable[str]) -> list[str]:
        state, outputs = (0,) * len(parts), []
        for symbol in clause:
            state, out = table[state, symbol]
            outputs.append(out)
        return outputs

    return read


READ = compose(negation(), reported(), aimed())
SYMBOLS = (
    dict.fromkeys(INSULTS, "insult")
    | dict.fromkeys(THREATS, "threat")
    | dict.fromkeys(TARGETS, "target")
    | dict.fromkeys(NEGATIONS, "negation")
    | dict.fromkeys(REPORTS, "report")
)


@dataclass
class ToxicityModel:
    """Learned word stems and weights."""

    stems: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self) -> None:
        acts = [re.escape(w) + r"\b" for w in INSULTS + THREATS] + [re.escape(stem) for stem in self.stems]
        self.acts = re.compile(rf"\b(?:{'|'.join(acts)})")

    def symbol(self, word: str) -> str:
        return SYMBOLS.get(word) or ("insult" if self.stems and word.startswith(tuple(self.stems)) else "other")

    def meanings(self, text: str) -> np.ndarray:
        """A constant and the logarithm of how often each meaning occurs in the text."""
        lowered, counts, done = text.lower(), Counter(), 0
        for act in self.acts.finditer(lowered):
            if act.start() < done:
                continue  # its clause is read already
            begin = max(lowered.rfind(mark, done, act.start()) for mark in ".!?;\n") + 1 or done
            end = CLAUSE_END.search(lowered, act.end())
            done = end.start() if end else len(lowered)
            counts.update(READ(map(self.symbol, WORDS.findall(lowered, begin, done))))
        return np.array([1.0, *(np.log1p(counts[meaning]) for meaning in MEANINGS)])

    def score(self, text: str) -> float:
        """From 0 to 1; higher for texts that are likelier to be toxic."""
        return float(1 / (1 + np.exp(-(self.meanings(text) @ self.weights))))


def learn_stems(texts: Sequence[str], toxic: Sequence[int]) -> list[str]:
    """Beginnings of words that occur in toxic texts so much more often than in others that chance is no reason.

    Near copies count once: of texts with one least word hash the first is taken.
    """
    frequency, totals, seen = [Counter(), Counter()], [0, 0], set()
    for text, label in zip(texts, toxic):
        words = set(WORDS.findall(text.lower()))
        family = min((zlib.crc32(w.encode()) for w in words if len(w) > 5), default=None)
        if family is None or (family, label) in seen:
            continue
        seen.add((family, label))
        totals[label] += 1
        frequency[label].update({w[:size] for w in words for size in range(4, 9) if len(w) >= size})
    if not all(totals):
        return []
    share, least = totals[1] / sum(totals), np.log(len(frequency[1]) + 1) + 2
    stems: set[str] = set()
    for stem, hits in sorted(frequency[1].items(), key=lambda item: (len(item[0]), item[0])):
        others = frequency[0][stem]
        if hits / totals[1] < 20 * others / totals[0] or any(stem[:size] in stems for size in range(4, len(stem))):
            continue
        rate = hits / (hits + others)
        gain = hits * np.log(rate / share) + (others * np.log((1 - rate) / (1 - share)) if others else 0)
        if gain > least:
            stems.add(stem)
    return sorted(stems)


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """A model from labelled texts; without texts, the one before any label. Null texts count as empty."""
    texts = [text or "" for text in texts]
    model = ToxicityModel(learn_stems(texts, toxic))
    if not texts:
        return model
    inputs, labels = np.array([model.meanings(text) for text in texts]), np.array(toxic, float)
    weights = PRIOR.copy()
    for _ in range(25):  # Newton steps towards the labels, held near the prior by a penalty
        odds = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (odds - labels) + (weights - PRIOR)
        bend = (inputs * (odds * (1 - odds))[:, None]).T @ inputs + np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return ToxicityModel(model.stems, weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_each: dict[int, int]) -> DataFrame:
    """``text`` and ``label`` of at most so many documents for each label, picked by a hash of their id."""
    one_each = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = None
    for value, most in most_each.items():
        some = one_each.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = some if picked is None else picked.union(some)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def train_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_clean: int = 9000) -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic``) and their texts in ``docs``.

    The driver fits it on a sample of at most ``most_toxic`` and ``most_clean`` texts.
    """
    sample = labelled_sample(docs, labels, "toxic", {1: most_toxic, 0: most_clean}).collect()
    return fit_toxicity([row["text"] for row in sample], [row["label"] for row in sample])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` of each whole text; null and empty texts get the score of a text without acts."""

    def make() -> Callable[[list[str]], tuple]:
        return lambda texts: ([model.score(text) for text in texts],)

    return map_texts(docs, make, [StructField("score", DoubleType())], id_column, text_column)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score as a column expression, for filters that keep all other columns."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(model.score).astype(float)

    return score(text)
