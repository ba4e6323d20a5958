"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

A lexicon maps each word to a role. The insult and threat transducers rewrite roles as matches; the
target, negation and reported-speech transducers weight each match by its preceding context. So "you
idiot" scores higher than "idiot", while "you are not an idiot" and "he called me an idiot" score low.

An insult gets full weight only in a clause about a person: "you are trash", but not "in the trash".
An epithet such as "idiot" already refers to a person, so it needs no target.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, reduce

import ahocorasick

from shelfcast.llm.transducers import Transducer

Role = IntEnum(
    "Role",
    "OTHER EPITHET INSULT AMBIGUOUS HARM FATE INTENT TARGET OWNER PERSON LINK SPEAKER NEGATION ONLY REPORT QUOTE "
    "PAUSE STOP MATCH",
    start=0,
)

# English words and punctuation with a fixed role. Insults are defined in the `Lexicon`.
ROLE_WORDS = {
    Role.HARM: "kill murder shoot stab strangle hurt beat punch slap burn drown torture destroy",
    Role.FATE: "die rot killed murdered shot stabbed strangled hanged beaten tortured",
    Role.INTENT: "will shall gonna going i'll we'll i'd should want wanna hope go deserve deserves",
    Role.TARGET: "you you're yourself yourselves u ur him them he's she's they're",
    Role.OWNER: "your yours her",
    Role.PERSON: "he she they people guy guys man men woman women",
    Role.LINK: "is are r was were be being a an such so very all really piece of total complete utter absolute "
    "real little",
    Role.SPEAKER: "i we",
    Role.NEGATION: "not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't "
    "wouldn't can't cannot shouldn't ain't",
    Role.ONLY: "only just merely",
    Role.REPORT: "said says wrote writes called calls claimed claims shouted yelled posted quoted "
    "reported alleged testified according",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", : but",
    Role.STOP: ". ! ? ;",
}
ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}

# English insults that always refer to a person, and those that also have a harmless meaning.
EPITHETS = "asshole bastard bitch coward cretin dumbass idiot idiots imbecile moron morons scumbag"
AMBIGUOUS_INSULTS = "clown creep fool jerk scum trash vermin"
INSULT_ROLES = dict.fromkeys(EPITHETS.split(), Role.EPITHET) | dict.fromkeys(
    AMBIGUOUS_INSULTS.split(), Role.AMBIGUOUS
)

CLAUSE_ENDS = (Role.PAUSE, Role.STOP)
VIOLENT_WORDS = (*ROLE_WORDS[Role.HARM].split(), *ROLE_WORDS[Role.FATE].split())

WORD = re.compile(r"\w+(?:'\w+)?")
TOKEN = re.compile(rf'{WORD.pattern}|["“”„«»,:.!?;]')
TARGET_WORDS = (*ROLE_WORDS[Role.TARGET].split(), *ROLE_WORDS[Role.OWNER].split())
ANY_TARGET = re.compile(rf"\b(?:{'|'.join(TARGET_WORDS)})\b")

# The soft hyphen and zero-width characters, which can split a word invisibly.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# The base score of a threat, and the context multipliers applied to match scores.
THREAT_WEIGHT = 9.0
UNINTENDED = 0.1
PILED_UP = 1.2
TARGETED = 1.6
NEGATED = 0.05
REPORTED = 0.15

# Score multipliers for an insult in a clause that is not about a person.
UNTARGETED_WEIGHTS = {Role.EPITHET: 1.0, Role.INSULT: 0.5, Role.AMBIGUOUS: 0.15}

# Fraction of a word's cumulative score in the text that is subtracted from its next match.
REPEAT_DISCOUNT = 0.5

# Number of subsequent tokens for which a target or negation remains in scope.
SCOPE_TOKENS = 4


def _insult_step(
    state: tuple[bool, bool], role: int
) -> tuple[tuple[bool, bool], int, float]:
    """Match insults. An insult targets a person if only linking words or other insults separate them."""
    is_targeted, after_insult = state
    if role in UNTARGETED_WEIGHTS:
        weight = (1.0 if is_targeted else UNTARGETED_WEIGHTS[role]) * (
            PILED_UP if after_insult else 1.0
        )
        return (is_targeted, True), Role.MATCH, weight
    is_targeted = role in (Role.TARGET, Role.PERSON) or (
        is_targeted and role in (Role.LINK, Role.NEGATION, Role.ONLY)
    )
    return (is_targeted, False), Role.TARGET if role == Role.OWNER else role, 1.0


def _threat_step(
    state: tuple[bool, int, int], role: int
) -> tuple[tuple[bool, int, int], int, float]:
    """Match threats such as "kill you" or "you die", at full weight only if the clause states intent."""
    has_intent, harm, target = state
    if (role == Role.TARGET and harm) or (role == Role.FATE and target):
        return (
            (has_intent, 0, 0),
            Role.MATCH,
            THREAT_WEIGHT * (1.0 if has_intent else UNINTENDED),
        )
    has_intent = role == Role.INTENT or (has_intent and role not in CLAUSE_ENDS)
    return (
        (
            has_intent,
            _update_scope(harm, role, Role.HARM, 2),
            _update_scope(target, role, Role.TARGET, 3),
        ),
        role,
        1.0,
    )


def _target_step(in_force: int, role: int) -> tuple[int, int, float]:
    weight = TARGETED if role == Role.MATCH and in_force else 1.0
    return _update_scope(in_force, role, Role.TARGET, SCOPE_TOKENS), role, weight


def _negation_step(in_force: int, role: int) -> tuple[int, int, float]:
    """Downweight matches in a negation's scope. "not only" and "no you" cancel the negation."""
    weight = NEGATED if role == Role.MATCH and in_force else 1.0
    cancels_negation = role in (Role.ONLY, Role.TARGET) and in_force == SCOPE_TOKENS
    return (
        (
            0
            if cancels_negation
            else _update_scope(in_force, role, Role.NEGATION, SCOPE_TOKENS)
        ),
        role,
        weight,
    )


def _reported_speech_step(
    state: tuple[bool, bool, bool], role: int
) -> tuple[tuple[bool, bool, bool], int, float]:
    """Downweight matches inside quotes, or after a non-first-person reporting verb in the same sentence."""
    is_reported, in_quotes, after_speaker = state
    weight = REPORTED if role == Role.MATCH and (is_reported or in_quotes) else 1.0
    is_reported = (role == Role.REPORT and not after_speaker) or (
        is_reported and role != Role.STOP
    )
    return (
        (is_reported, in_quotes != (role == Role.QUOTE), role == Role.SPEAKER),
        role,
        weight,
    )


def _update_scope(in_force: int, role: int, trigger: int, scope_length: int) -> int:
    if role == trigger:
        return scope_length
    return 0 if role in CLAUSE_ENDS else max(in_force - 1, 0)


# The transition function and initial state of each transducer, in the order they are applied.
GRAMMAR_PARTS = (
    (_insult_step, (False, False)),
    (_threat_step, (False, 0, 0)),
    (_target_step, 0),
    (_negation_step, 0),
    (_reported_speech_step, (False, False, False)),
)


def compose_grammar() -> Transducer:
    """Compose the five transducers into one that reads roles and emits weighted matches."""
    return reduce(
        Transducer.compose,
        (Transducer.tabulate(*part, len(Role)) for part in GRAMMAR_PARTS),
    )


def normalise(text: str) -> str:
    """Strip invisible characters, apply NFKC normalisation, lowercase and standardise apostrophes."""
    for character in INVISIBLE_CHARS:
        text = text.replace(character, "")
    return unicodedata.normalize("NFKC", text).lower().replace("’", "'")


@dataclass(frozen=True)
class Lexicon:
    """Insult terms and their weights. A term is a whole word, or a prefix followed by ``*``."""

    weights: Mapping[str, float]

    def terms_of(self, word: str) -> list[str]:
        """Return the terms that match a word, most specific first."""
        prefix_terms = (
            f"{word[:length]}*" for length in self._stem_lengths if length <= len(word)
        )
        return [term for term in (word, *prefix_terms) if term in self.weights]

    def suspect_words(self, text: str) -> set[str]:
        """Return the words in normalised text that start with an insult term or a violent word."""
        starts = (end + 1 - length for end, length in self._beginnings.iter(text))
        matches = (
            WORD.match(text, start)
            for start in starts
            if not text[start - 1 : start].isalnum()
        )
        return {match[0] for match in matches if match}

    @cached_property
    def _stem_lengths(self) -> list[int]:
        return sorted(
            {len(term) - 1 for term in self.weights if term.endswith("*")}, reverse=True
        )

    @cached_property
    def _beginnings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.weights, *VIOLENT_WORDS):
            automaton.add_word(term.rstrip("*"), len(term.rstrip("*")))
        automaton.make_automaton()
        return automaton


def matched_clauses(
    text: str, lexicon: Lexicon, grammar: Transducer
) -> Iterator[tuple[str, float]]:
    """Yield each normalised clause that matches the grammar, with its score.

    Transducer state resets on every line, and a match requires an insult, or a violent word and a
    target, so other lines can be skipped safely. A repeated word contributes at most twice its highest
    score, so an ambiguous word in a frequently repeated line does not add up to a false positive.
    """
    word_scores: defaultdict[str, float] = defaultdict(float)
    for line in normalise(text).splitlines():
        if candidates := lexicon.suspect_words(line):
            word_terms = (
                (word, lexicon.terms_of(word)) for word in candidates - ROLES.keys()
            )
            insults = {
                word: lexicon.weights[terms[0]] for word, terms in word_terms if terms
            }
            if insults or ANY_TARGET.search(line):
                yield from _match_line_clauses(
                    f"{line}.", insults, grammar, word_scores
                )


def _token_roles(line: str, insults: Mapping[str, float]) -> Iterator[int]:
    """Yield each token's role. An unpaired quote gets `Role.OTHER` so it cannot downweight matches."""
    n_paired = sum(map(line.count, ROLE_WORDS[Role.QUOTE].split())) // 2 * 2
    for token in TOKEN.finditer(line):
        role = (
            INSULT_ROLES.get(token[0], Role.INSULT)
            if token[0] in insults
            else ROLES.get(token[0], Role.OTHER)
        )
        if role == Role.QUOTE:
            role = role if n_paired else Role.OTHER
            n_paired = n_paired - 1
        yield role


def _match_line_clauses(
    line: str,
    insults: Mapping[str, float],
    grammar: Transducer,
    word_scores: defaultdict[str, float],
) -> Iterator[tuple[str, float]]:
    start, clause_score = 0, 0.0
    for token, (output, weight) in zip(
        TOKEN.finditer(line), grammar.run(_token_roles(line, insults)), strict=True
    ):
        if output == Role.MATCH:
            match_score = max(
                weight * insults.get(token[0], 1.0)
                - REPEAT_DISCOUNT * word_scores[token[0]],
                0.0,
            )
            word_scores[token[0]] += match_score
            clause_score += match_score
        elif output in CLAUSE_ENDS:
            if clause_score:
                yield line[start : token.start()].strip(), clause_score
            start, clause_score = token.end(), 0.0
