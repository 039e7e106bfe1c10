"""Toxicity of documents by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word: for whoever is addressed, negation, reported
speech, insults and threats. Composed, they form a single machine that says how each insult or
threat was meant: negated, quoted from others, or aimed at someone. Who is addressed may be named
before or after it, and so may whoever said it, so a match stays pending until the clause ends. A
colon after a reporting verb doesn't end the clause, nor does what ends a sentence within quotation
marks. Documents are scored on these matches, not on isolated words.

The insult lexicon and the weight of each kind of match are learned from labelled texts.
Threat verbs, pronouns, negations and reporting verbs are closed word classes and are listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tables import labelled_texts
from shelfwise.llm.words import words_in, words_of

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, MARK, PAUSE, END = range(9)

# Closed word classes in English, German, French and Spanish.
THREATS = """kill murder hurt beat burn shoot stab strangle punch smash crush attack destroy töten umbringen schlagen verprügeln
verbrennen erschießen zerstören tuer frapper brûler étrangler écraser détruire matar golpear quemar disparar estrangular destruir"""
TARGETS = "you your yourself they them he him she her du dich dein ihr euch tu toi vous ils tú usted ustedes ellos"
NEGATIONS = """not never no neither nor hardly nicht kein keine keinen keiner nie niemals kaum pas jamais aucun aucune guère nunca jamás
ningún ninguna tampoco apenas"""
REPORTS = """say says said tell tells told write writes wrote call calls called shout shouted yell yelled claim claims claimed quote quoted
reply replied ask asked sagt sagte sagten schreibt schrieb nennt nannte rief behauptete fragte antwortete dit disait écrit écrivait appelé
crié répondu demandé dice dijo dijeron escribe escribió llamó gritó respondió preguntó"""
PAUSES = ", but sondern aber mais sino pero"

# Contracted negations become words of their own; all quotation marks are alike.
SPELLINGS = {"n't": " not", "n’t": " not", "“": '"', "”": '"', "„": '"', "«": '"', "»": '"'}
WORD_OR_BREAK = re.compile(r"""[a-z0-9\x80-\U0010ffff]+|[.!?;:,"\n]""")
FEATURES = 5  # plain, aimed, negated and quoted insults, threats aimed at someone


class Transducer:
    """Finite-state machine: ``moves[state, symbol] = next state``, ``says[state]`` is what it tells of a match there.

    A missing move keeps the state.
    """

    def __init__(self, start, moves: dict, says: dict):
        self.start, self.moves, self.says = start, moves, says

    def step(self, state, symbol):
        return self.moves.get((state, symbol), state)


def addressing() -> Transducer:
    """Someone named in the clause stays addressed until it ends."""
    return Transducer("nobody", {("nobody", TARGET): "someone", ("someone", END): "nobody"}, {"someone": "aimed"})


def negation(reach: int = 6) -> Transducer:
    """A negation holds for the next ``reach`` words, up to a pause."""
    moves = {(left, NEGATION): reach for left in range(reach + 1)} | {(left, stop): 0 for left in range(reach + 1) for stop in (PAUSE, END)}
    moves |= {(left, symbol): left - 1 for left in range(1, reach + 1) for symbol in (OTHER, TARGET, REPORT)}
    return Transducer(0, moves, {left: "negated" for left in range(1, reach + 1)})


def reported_speech() -> Transducer:
    """What follows a reporting verb in its clause is someone else's speech; so is a quotation that such a verb follows."""
    moves = {("own", REPORT): "others", ("own", MARK): "open", ("open", MARK): "closed", ("closed", MARK): "open", ("closed", REPORT): "told"}
    return Transducer("own", moves | {(state, END): "own" for state in ("others", "open", "closed", "told")},
                      {"others": "quoted", "open": "open", "told": "told"})


def pending(match: int, name: str) -> Transducer:
    """A match waits for the end of its clause, when it is known whether anyone was addressed."""
    return Transducer("none", {("none", match): name, (name, END): "none"}, {name: name})


def compose(*machines: Transducer) -> tuple[np.ndarray, list[frozenset]]:
    """The machines run in step as one: a table of next states, and what each state tells of a match."""
    states = [tuple(m.start for m in machines)]
    table: list[list[int]] = []
    for state in states:
        row = []
        for symbol in range(END + 1):
            after = tuple(m.step(s, symbol) for m, s in zip(machines, state))
            if after not in states:
                states.append(after)
            row.append(states.index(after))
        table.append(row)
    tells = [frozenset(m.says[s] for m, s in zip(machines, state) if s in m.says) for state in states]
    return np.array(table), tells


def kind_at_once(told: frozenset) -> int | None:
    """Which feature a match counts for if that is known when it is read; None for one that stays pending."""
    return 3 if "quoted" in told or "told" in told else 2 if "negated" in told else None


def kinds_at_end(told: frozenset) -> list[tuple[int, int]]:
    """The symbols pending at the end of a clause, each with its feature; a threat at nobody counts for none."""
    if "told" in told:
        return [(symbol, 3) for symbol, name in ((INSULT, "insult"), (THREAT, "threat")) if name in told]
    aimed = "aimed" in told
    return ([(INSULT, 1 if aimed else 0)] if "insult" in told else []) + ([(THREAT, 4)] if "threat" in told and aimed else [])


class Grammar:
    """The composed machine with a weighted insult lexicon; turns a text into match features."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.symbols = {w: s for s, words in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS),
                                              (THREAT, THREATS), (PAUSE, PAUSES)) for w in words.split()}
        self.symbols |= dict.fromkeys(insults, INSULT) | dict.fromkeys(".!?;:\n", END) | {'"': MARK}
        self.hot = frozenset(w.encode() for w, s in self.symbols.items() if s in (INSULT, THREAT))
        table, tells = compose(addressing(), negation(), reported_speech(), pending(INSULT, "insult"), pending(THREAT, "threat"))
        self.table = table.tolist()
        self.at_once = [kind_at_once(told) for told in tells]
        self.at_end = [kinds_at_end(told) for told in tells]
        # Signs that usually end a clause, but not in these states.
        self.within = [":" if "quoted" in told else ".!?;:" if "open" in told else "" for told in tells]

    def features(self, text: str | None) -> np.ndarray:
        """Log-scaled weight of the matches of each kind in the whole text; zeros for a null or empty one."""
        found = np.zeros(FEATURES)
        if self.hot.isdisjoint(words_of(text)):
            return found
        state, held = 0, {INSULT: 0.0, THREAT: 0.0}
        text = text.lower()
        for spelling, plain in SPELLINGS.items():
            text = text.replace(spelling, plain)
        for word in [*WORD_OR_BREAK.findall(text), "\n"]:
            symbol = OTHER if word in self.within[state] else self.symbols.get(word, OTHER)
            if symbol in held:
                weight = self.insults.get(word, 1.0)
                if (kind := self.at_once[state]) is None:
                    held[symbol] += weight
                else:
                    found[kind] += weight
            elif symbol == END:
                for match, kind in self.at_end[state]:
                    found[kind] += held[match]
                held = dict.fromkeys(held, 0.0)
            state = self.table[state][symbol]
        return np.log1p(found)


@dataclass
class ToxicityModel:
    """A grammar and the logistic weights of its match features (the last is the intercept).

    ``learned`` is false if the labelled texts were not of both kinds, so that scores tell nothing.
    """

    grammar: Grammar
    weights: np.ndarray
    learned: bool

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null or empty text gets that of a text without matches."""
        grammar, weights = self.grammar, self.weights

        @F.pandas_udf(T.DoubleType())
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([float(1 / (1 + np.exp(-(grammar.features(t) @ weights[:-1] + weights[-1]))))
                                 for t in texts], dtype="float64")

        return probability(text)


def learn_insults(texts: DataFrame, least_evidence: float = 24.0, least_odds: float = 1.5) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds.

    ``texts`` has ``text`` and ``label``. A word is taken if toxic texts hold it more often by
    ``least_odds`` (log scale) and the likelihood-ratio statistic of its counts is at least
    ``least_evidence``, far beyond chance for the number of words tested. The result is
    bounded by the sample that the caller gives.
    """
    seen = (texts.select("label", F.explode(F.array_distinct(words_in(F.col("text")))).alias("word"))
            .where("word != ''").groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))
    size = texts.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = float(size["toxic"]), float(size["n"] - size["toxic"])
    if not toxic or not clean:
        return {}
    a, b = F.col("a"), F.col("b")
    share = F.lit(toxic / (toxic + clean))
    surprise = 2 * (a * F.log(a / ((a + b) * share))
                    + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0))
    odds = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    taken = seen.where(a > 0).where((surprise >= least_evidence) & (odds >= least_odds))
    return {r["word"]: float(r["odds"]) for r in taken.select("word", odds.alias("odds")).collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, in_training, most: int = 40_000) -> ToxicityModel:
    """Learn lexicon and match weights from about ``most`` labelled documents that ``in_training`` admits.

    Without any labelled text every document scores 0.5.
    """
    texts = labelled_texts(documents, labels, "toxic", in_training, most)
    grammar = Grammar(learn_insults(texts))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(batch: pd.Series) -> pd.Series:
        return pd.Series([grammar.features(t).tolist() for t in batch])

    rows = texts.select("label", features("text").alias("x")).toPandas()
    x = np.array(rows["x"].tolist(), dtype="float64").reshape(len(rows), FEATURES)
    return ToxicityModel(grammar, fit_logistic(x, rows["label"].to_numpy(dtype="float64")), rows["label"].nunique() == 2)
