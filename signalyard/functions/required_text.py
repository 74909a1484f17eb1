"""Extract the literals that every match of a Java regex must contain, based on Cox (2012).

The result is only used as a search prefilter, so the analysis is conservative: unsupported syntax
produces no required literals.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from typing import NamedTuple

from pyspark import cloudpickle

# This module runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of literals to generate when expanding a pattern such as ``colou?r [12]``.
MAX_LITERALS = 16

_CONTROL_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f", "a": "\a", "e": "\x1b"}

# Nested character classes and the COMMENTS and UNICODE_CASE flags are deliberately unsupported,
# because they change how literals are interpreted.
_TOKEN = re.compile(
    r"""(?P<empty>[$^]|\\[BAzZG]|\\b(?!\{)|\(\?[idms-]*\))
      | (?P<lookaround>\(\?<?[=!])
      | (?P<group>\((?:\?(?:[idms-]*:|>|<\w+>)|(?!\?)))
      | (?P<end>[|)])
      | (?P<quantifier>(?P<times>[?*+]|\{[0-9]+(?:,[0-9]*)?\})[?+]?)
      | \[(?P<choice>[^]^[\\&-]{1,4})\]
      | (?P<unknown>\.|\[\^?+\]?+(?:[^][\\]|\\[^c])*+\]|\\(?:[dDsSwWhHvVRX]|[pP](?:\{[^}]*\}|\w)|[0-9]+|k<\w+>))
      | \\(?P<control>[tnrfae])
      | \\(?P<code>x[0-9A-Fa-f]{2}|u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})
      | (?P<plain>[^\\[(){|?*+.^$]{2,}(?![?*+{]))
      | (?P<character>\\[^0-9A-Za-z]|[^\\[({])
      | (?P<obscure>.)""",
    re.VERBOSE | re.DOTALL,
)


class _UnsupportedPatternError(Exception):
    pass


class _LiteralInfo(NamedTuple):
    """Literals extracted from a subpattern.

    ``spellings`` is the exact set of strings it can match, or None if there are too many to enumerate.
    In that case, ``requires`` holds sets of literals, and every match contains at least one from each set.
    """

    spellings: frozenset[str] | None = None
    requires: tuple[frozenset[str], ...] = ()

    @property
    def clauses(self) -> tuple[frozenset[str], ...]:
        if self.spellings is None:
            return self.requires
        return () if "" in self.spellings else (self.spellings,)


def _from_literals(*literals: str) -> _LiteralInfo:
    return _LiteralInfo(frozenset(literals))


def _parse_atom(tokens: deque[re.Match]) -> _LiteralInfo:
    token = tokens.popleft()
    token_type = token.lastgroup
    text = token[token.lastgroup]
    match token_type:
        case "group" | "lookaround":
            group_info = _parse_alternation(tokens)
            return group_info if token_type == "group" else _from_literals("")
        case "empty":
            return _from_literals("")
        case "choice":
            return _from_literals(*text)
        case "control":
            return _from_literals(_CONTROL_ESCAPES[text])
        case "code":
            return _from_literals(chr(int(text[1:], 16)))
        case "plain":
            return _from_literals(text)
        case "character":
            return _from_literals(text[-1])
        case "unknown":
            return _LiteralInfo()
    raise _UnsupportedPatternError


def _parse_repetition(tokens: deque[re.Match]) -> _LiteralInfo:
    atom = _parse_atom(tokens)
    if not tokens or tokens[0].lastgroup != "quantifier":
        return atom
    quantifier = tokens.popleft()["times"]
    if quantifier == "?" and atom.spellings:
        return _from_literals("", *atom.spellings)
    return _LiteralInfo(
        requires=atom.clauses if re.match(r"\+|\{0*[1-9]", quantifier) else ()
    )


def _parse_sequence(tokens: deque[re.Match]) -> _LiteralInfo:
    parts = [_from_literals("")]
    while tokens and tokens[0].lastgroup != "end":
        prefixes, next_part = parts[-1].spellings, _parse_repetition(tokens)
        if (
            prefixes
            and next_part.spellings
            and len(prefixes) * len(next_part.spellings) <= MAX_LITERALS
        ):
            parts[-1] = _from_literals(
                *(
                    prefix + suffix
                    for prefix in prefixes
                    for suffix in next_part.spellings
                )
            )
        else:
            parts.append(next_part)
    return (
        parts[0]
        if len(parts) == 1
        else _LiteralInfo(
            requires=tuple(clause for part in parts for clause in part.clauses)
        )
    )


def _parse_alternation(tokens: deque[re.Match]) -> _LiteralInfo:
    """Parse an alternation, consuming tokens up to and including the closing parenthesis."""
    branches = [_parse_sequence(tokens)]
    while tokens and tokens[0][0] == "|":
        tokens.popleft()
        branches.append(_parse_sequence(tokens))
    if not tokens:
        raise _UnsupportedPatternError
    tokens.popleft()
    if len(branches) == 1:
        return branches[0]
    if all(branch.spellings for branch in branches):
        return _from_literals(
            *(literal for branch in branches for literal in branch.spellings)
        )
    if not all(branch.clauses for branch in branches):
        return _LiteralInfo()
    best_clauses = (
        max(branch.clauses, key=lambda clause: min(map(len, clause)))
        for branch in branches
    )
    return _LiteralInfo(requires=(frozenset().union(*best_clauses),))


def required_texts(pattern: str) -> list[list[str]]:
    """Return lists of literals such that every match of ``pattern`` contains one from each list, ignoring case."""
    unquoted = re.sub(
        r"(?s)\\Q(.*?)(?:\\E|\Z)|(\\.)",
        lambda match: match[2] or re.escape(match[1]),
        pattern,
    )
    tokens = deque(_TOKEN.finditer(f"{unquoted})"))
    try:
        clauses = _parse_alternation(tokens).clauses
    except (_UnsupportedPatternError, RecursionError):
        return []
    return [] if tokens else [sorted(clause) for clause in dict.fromkeys(clauses)]
