"""Minimum-cost repair of a role sequence using generalised LR (GLR) parsing (Tomita, 1985) with weighted edits.

The parser explores all alternatives at once: every reduction in the LR(0) automaton, and every way to keep,
relabel, delete or insert a turn. Parse stacks are held in a graph-structured stack: common prefixes are shared,
equal top states merge into one vertex, and each edge to a predecessor keeps only the minimum ``(cost, audit)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
KEEP, REROLE, DELETE, INSERT = "KRDI"

# Sentinel stack index for both the start of a conversation and its accepting state.
EDGE = -1

# A chat is empty, or an optional system prompt followed by complete exchanges. Terminals are role initials.
CHAT_RULES = (
    ("chat", ""),
    ("chat", "exchanges"),
    ("exchanges", "opening u a"),
    ("exchanges", "exchanges u a"),
    ("opening", ""),
    ("opening", "s"),
)


@dataclass(frozen=True)
class RoleGrammar:
    """The grammar of valid conversations, the roles that edits may assign, and the cost of each edit.

    The first of the ``rules`` defines the start symbol. Repetition must be left-recursive, which bounds the number
    of stacks. ``truncated`` is the penalty for each truncated turn that is retained.
    """

    rules: tuple[tuple[str, str], ...] = CHAT_RULES
    assignable: tuple[str, ...] = ("user", "assistant")
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class Repair(NamedTuple):
    """A partial repair: its total ``cost``, its edit codes (``audit``) and the resulting role initials (``roles``)."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit: str, role: str = "") -> Repair:
        return Repair(self.cost + cost, self.audit + edit, self.roles + role)


class Stack(NamedTuple):
    state: int
    below: Stack | None


class BlockTransition(NamedTuple):
    """The minimum-cost transition between two stacks across a block. ``rank`` orders its audit within the block."""

    entry: int
    exit: int
    cost: int
    rank: int


class StackGraph:
    """A graph-structured stack holding all active parse stacks at one input position."""

    def __init__(self) -> None:
        self._tops: dict[int, dict[Stack | None, Repair]] = {}

    def __iter__(self) -> Iterator[tuple[Stack, Repair]]:
        return (
            (Stack(top, below), repair)
            for top, edges in self._tops.items()
            for below, repair in edges.items()
        )

    def merge(self, stack: Stack, repair: Repair) -> bool:
        """Upsert a stack unless it already has an equal or better repair. Return whether the graph changed."""
        edges = self._tops.setdefault(stack.state, {})
        is_better = stack.below not in edges or repair < edges[stack.below]
        if is_better:
            edges[stack.below] = repair
        return is_better


class _LR0Automaton:
    """The LR(0) automaton of a grammar. Each item is a ``(head, dot position, remaining symbols)`` tuple."""

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self._fresh = [(head, 0, tuple(body.split())) for head, body in rules]
        self.terminals = sorted(
            {symbol for *_, body in self._fresh for symbol in body}
            - {head for head, _ in rules}
        )
        self.moves: list[dict[str, int]] = []
        states = [self._closure([("", 0, (rules[0][0],))])]
        for items in states:
            self.moves.append({})
            for symbol in sorted({rest[0] for *_, rest in items if rest}):
                target = self._closure(
                    (head, dot + 1, rest[1:])
                    for head, dot, rest in items
                    if symbol in rest[:1]
                )
                if target not in states:
                    states.append(target)
                self.moves[-1][symbol] = states.index(target)
        self._complete = [
            [(head, dot) for head, dot, rest in items if head and not rest]
            for items in states
        ]
        self.accepted = Stack(self.moves[0][rules[0][0]], Stack(0, None))

    def _closure(self, kernel: Iterable[tuple]) -> list[tuple]:
        items = list(kernel)
        for *_, rest in items:
            items += [
                item
                for item in self._fresh
                if item[0] in rest[:1] and item not in items
            ]
        return sorted(items)

    def push(self, stack: Stack, symbol: str) -> Stack:
        state = self.moves[stack.state][symbol]
        frame = stack
        while frame:
            if frame.state == state:
                raise ValueError(
                    "the rules nest without bound; write repetition with left recursion"
                )
            frame = frame.below
        return Stack(state, stack)

    def expected(self, stack: Stack) -> list[str]:
        return [
            symbol for symbol in self.terminals if symbol in self.moves[stack.state]
        ]

    def forks(self, stack: Stack) -> list[Stack]:
        """Return the stacks reachable by zero or more reductions that can shift a terminal or are accepting."""
        reachable = [stack]
        for top in reachable:
            for head, length in self._complete[top.state]:
                base = top
                for _ in range(length):
                    base = base.below
                if (reduced := self.push(base, head)) not in reachable:
                    reachable.append(reduced)
        return [top for top in reachable if self.expected(top) or top == self.accepted]


class RepairParser:
    """An error-correcting parser for turns, each encoded as a role initial and a fault code."""

    def __init__(self, grammar: RoleGrammar = RoleGrammar()) -> None:
        automaton = _LR0Automaton(grammar.rules)
        self.grammar = grammar
        self.initials = automaton.terminals
        self.assignable = {role[0]: role for role in grammar.assignable}
        self._first = automaton.forks(Stack(0, None))
        self._accepted = automaton.accepted
        self._stacks, self._shifts = list(self._first), {}
        for stack in self._stacks:
            shifts = {
                symbol: automaton.forks(automaton.push(stack, symbol))
                for symbol in automaton.expected(stack)
            }
            self._shifts[stack] = shifts
            self._stacks += dict.fromkeys(
                top
                for tops in shifts.values()
                for top in tops
                if top not in self._stacks
            )
        if not self.parse("", "", EDGE, is_last=True):
            raise ValueError("the rules need a role that no edit may give")

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials that the grammar allows in consecutive turns."""
        shifted = [
            (symbol, top)
            for shifts in self._shifts.values()
            for symbol in shifts
            for top in shifts[symbol]
        ]
        return sorted(
            {
                symbol + next_symbol
                for symbol, top in shifted
                for next_symbol in self._shifts[top]
            }
        )

    def _shift(
        self, graph: StackGraph, stack: Stack, repair: Repair
    ) -> list[tuple[Stack, Repair]]:
        """Shift the last role of ``repair`` onto a stack and return the entries added or improved in ``graph``."""
        tops = self._shifts[stack].get(repair.roles[-1], ())
        return [(top, repair) for top in tops if graph.merge(top, repair)]

    def _with_insertions(self, graph: StackGraph) -> StackGraph:
        worklist = list(graph)
        for stack, repair in worklist:
            for role in self._shifts[stack].keys() & self.assignable:
                worklist += self._shift(
                    graph, stack, repair.then(self.grammar.insert, INSERT, role)
                )
        return graph

    def _read(self, graph: StackGraph, initial: str, fault: str) -> StackGraph:
        next_graph = StackGraph()
        penalty = self.grammar.truncated * (fault == TRUNCATED)
        for stack, repair in self._with_insertions(graph):
            next_graph.merge(stack, repair.then(self.grammar.delete, DELETE))
            for role in () if fault in (BLANK, DUPLICATE) else self._shifts[stack]:
                if role == initial:
                    self._shift(next_graph, stack, repair.then(penalty, KEEP, role))
                elif role in self.assignable:
                    self._shift(
                        next_graph,
                        stack,
                        repair.then(penalty + self.grammar.rerole, REROLE, role),
                    )
        return next_graph

    def parse(
        self, initials: str, faults: str, entry: int, is_last: bool
    ) -> dict[int, Repair]:
        """Return the best repair from stack ``entry`` to each stack, or only to the accepting one if ``is_last``.

        Non-final blocks never end with an insertion, so none of their audits is a prefix of another. This allows
        audits to be compared block by block.
        """
        graph = StackGraph()
        for stack in self._first if entry == EDGE else [self._stacks[entry]]:
            graph.merge(stack, Repair())
        for initial, fault in zip(initials, faults, strict=True):
            graph = self._read(graph, initial, fault)
        if is_last:
            return {
                EDGE: repair
                for stack, repair in self._with_insertions(graph)
                if stack == self._accepted
            }
        return {self._stacks.index(stack): repair for stack, repair in graph}

    def passages(
        self, initials: str, faults: str, is_last: bool
    ) -> list[BlockTransition]:
        """Return a block's transitions from every possible entry stack, for use when the actual one is unknown."""
        entries = range(EDGE, len(self._stacks))
        paths = [
            (entry, *item)
            for entry in entries
            for item in self.parse(initials, faults, entry, is_last).items()
        ]
        audits = sorted({repair.audit for *_, repair in paths})
        return [
            BlockTransition(entry, end, repair.cost, audits.index(repair.audit))
            for entry, end, repair in paths
        ]


def find_min_cost_path(
    blocks: Iterable[Iterable[BlockTransition]],
) -> list[BlockTransition]:
    """Select one transition per block of a conversation to minimise the total cost, breaking ties by audit."""
    frontier, backpointers = {EDGE: (0, 0)}, []
    for transitions in blocks:
        candidates = (
            (
                frontier[transition.entry][0] + transition.cost,
                (frontier[transition.entry][1], transition.rank),
                transition,
            )
            for transition in transitions
            if transition.entry in frontier
        )
        best = {
            candidate[-1].exit: candidate
            for candidate in sorted(candidates, reverse=True)
        }
        audits = sorted({audit for _, audit, _ in best.values()})
        frontier = {
            stack: (cost, audits.index(audit))
            for stack, (cost, audit, _) in best.items()
        }
        backpointers.append(
            {stack: transition for stack, (*_, transition) in best.items()}
        )
    path, stack = [], EDGE
    for best_by_exit in reversed(backpointers):
        path.append(best_by_exit[stack])
        stack = best_by_exit[stack].entry
    return path[::-1]
