"""Weighted finite-state transducers that score the clauses of a text for toxicity.

A clause is read as a string of symbols: insult, threat, person, negation, reported
speech, other.  Small transducers rewrite it in turn, each with a weight per step:

* target: an insult soon after a person is aimed at them, and so is a threat soon after
  a pronoun that stands as an object before its verb (``te voy a matar``),
* insult: a person named soon after an insult is its target as well,
* threat: a violent verb is a threat only with its object, a person, aimed at it before or
  named soon after: ``kill you``, not ``they burn wood`` or ``beat the eggs``,
* negation: what comes soon after a negation is weakened,
* reported speech: what follows a verb of saying counts less,
* scoring: every insult, aim and threat left carries its weight.

:func:`compose` joins them into one transducer, so a clause is scored in one walk.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Mapping

INSULT, THREAT, SUBJECT, OBJECT, EARLY_OBJECT, NEGATION, REPORT, OTHER = "itsoenr."
AIMED_INSULT, AIMED_THREAT, AIM = "ITA"
SYMBOLS = (INSULT, THREAT, SUBJECT, OBJECT, EARLY_OBJECT, NEGATION, REPORT, OTHER, AIMED_INSULT, AIMED_THREAT, AIM)
PERSONS = (SUBJECT, OBJECT, EARLY_OBJECT)

# Function words of the grammar, per symbol, in English, Spanish, French and German.
WORDS = {
    SUBJECT: "he she they tú tu él ella ellos il elle ils du sie er ihr".split(),
    OBJECT: "you your him his her them their usted tus toi votre eux".split(),
    EARLY_OBJECT: "te vous dich euch ihn".split(),
    NEGATION: ("not never no isn't aren't wasn't don't won't nunca jamás ne pas jamais nicht nie kein keine").split(),
    REPORT: ("said says saying claimed called wrote quoted dijo dice escribió dit disait écrit sagte sagt "
             "schrieb").split(),
    THREAT: ("kill hurt destroy beat burn stab strangle matar golpear tuer frapper détruire töten schlagen "
             "vernichten").split(),
}
SYMBOL = {w: s for s, words in WORDS.items() for w in words}

NEGATED, REPORTED, AIMED = 0.4, 0.5, 1.5
_SPAN = 3  # words over which a person, an insult or a threat reaches
_NEGATION_SPAN = 5  # it has to reach the object of a threat

Machine = dict[tuple[object, str], tuple[object, str, float]]


def machine(states: int, step: Callable[[int, str], tuple[int, str, float]]) -> Machine:
    """The transducer with ``step`` as its move from each of the states 0, 1, ... on each symbol."""
    return {(state, symbol): step(state, symbol) for state in range(states) for symbol in SYMBOLS}


def target() -> Machine:
    """The state counts the words that the last person still reaches, twice as high for an early object."""
    def step(state: int, symbol: str) -> tuple[int, str, float]:
        early = state > _SPAN
        after = 0 if state in (0, _SPAN + 1) else state - 1
        if symbol == EARLY_OBJECT:
            return 2 * _SPAN, symbol, 1.0
        if symbol in (SUBJECT, OBJECT):
            return (after if early and after else _SPAN), symbol, 1.0
        if symbol == INSULT and state:
            return after, AIMED_INSULT, AIMED
        if symbol == THREAT and early:
            return after, AIMED_THREAT, 1.0
        return after, symbol, 1.0
    return machine(2 * _SPAN + 1, step)


def insult() -> Machine:
    """The state counts the words over which an insult without a target waits for one."""
    def step(state: int, symbol: str) -> tuple[int, str, float]:
        if symbol == INSULT:
            return _SPAN, symbol, 1.0
        if symbol in (OBJECT, EARLY_OBJECT) and state:
            return 0, AIM, AIMED - 1
        return max(0, state - 1), symbol, 1.0
    return machine(_SPAN + 1, step)


def threat() -> Machine:
    """The state counts the words over which a violent verb waits for its object."""
    def step(state: int, symbol: str) -> tuple[int, str, float]:
        if symbol == THREAT:
            return _SPAN, OTHER, 1.0
        if symbol in (OBJECT, EARLY_OBJECT) and state:
            return 0, AIMED_THREAT, 1.0
        return max(0, state - 1), symbol, 1.0
    return machine(_SPAN + 1, step)


def negation() -> Machine:
    def step(state: int, symbol: str) -> tuple[int, str, float]:
        if symbol == NEGATION:
            return _NEGATION_SPAN, OTHER, 1.0
        return max(0, state - 1), symbol, NEGATED if state else 1.0
    return machine(_NEGATION_SPAN + 1, step)


def reported() -> Machine:
    def step(state: int, symbol: str) -> tuple[int, str, float]:
        return (1, OTHER, 1.0) if symbol == REPORT else (state, symbol, REPORTED if state else 1.0)
    return machine(2, step)


def scoring() -> Machine:
    scored = (INSULT, AIMED_INSULT, AIMED_THREAT, AIM)
    return machine(1, lambda state, symbol: (state, "", float(symbol in scored)))


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that feeds the output of ``first`` to ``second``; weights multiply."""
    readers: dict[str, list] = {}
    for (b, read), move in second.items():
        readers.setdefault(read, []).append((b, *move))
    return {((a, b), symbol): ((a2, b2), out, w * v)
            for (a, symbol), (a2, middle, w) in first.items()
            for b, b2, out, v in readers.get(middle, ())}


CASCADE = (target, insult, threat, negation, reported, scoring)


@functools.cache
def grammar() -> tuple[int, dict[tuple[int, str], tuple[int, float]]]:
    """Start state and moves of the whole cascade, with numbered states."""
    start, table = 0, CASCADE[0]()
    for build in CASCADE[1:]:
        start, table = (start, 0), compose(table, build())
    number = {state: k for k, state in enumerate(dict.fromkeys(state for state, _ in table))}
    return number[start], {(number[state], symbol): (number[after], weight)
                           for (state, symbol), (after, _, weight) in table.items()}


_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


class ClauseScorer:
    """Scores texts under the grammar with a lexicon of weighted insults.

    ``lexicon`` maps an insult to its weight; one that ends in ``*`` stands for all
    words that begin with it.
    """

    def __init__(self, lexicon: Mapping[str, float]):
        import ahocorasick
        self.start, self.table = grammar()
        self.whole = {w: v for w, v in lexicon.items() if not w.endswith("*")}
        self.stems = {w[:-1]: v for w, v in lexicon.items() if w.endswith("*")}
        self.lengths = sorted({len(s) for s in self.stems})
        self.finder = ahocorasick.Automaton()
        for w in {*self.whole, *self.stems, *WORDS[THREAT]}:
            self.finder.add_word(w, len(w))
        self.finder.make_automaton()

    def insult(self, word: str) -> float:
        weight = self.whole.get(word, 0.0)
        for n in self.lengths:
            if n <= len(word):
                weight = max(weight, self.stems.get(word[:n], 0.0))
        return weight

    def clause(self, text: str) -> float:
        """The summed weight of the clause's matches."""
        state, total = self.start, 0.0
        for word in _WORD.findall(text):
            weight = self.insult(word)
            symbol = INSULT if weight else SYMBOL.get(word, OTHER)
            state, factor = self.table[state, symbol]
            total += factor * (weight or 1.0)
        return total

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of every clause that scores above 0."""
        text = text.lower()
        found, end = [], 0
        if not len(self.finder):
            return found
        for last, length in self.finder.iter(text):
            begin = last - length + 1
            if begin < end or (begin and text[begin - 1].isalpha()):
                continue
            start = max((text.rfind(c, end, begin) for c in ".!?;:\n"), default=-1) + 1
            stop = _CLAUSE_END.search(text, last + 1)
            start, end = max(start, end), stop.end() if stop else len(text)
            score = self.clause(text[start:end])
            if score > 0:
                found.append((start, end, score))
        return found
