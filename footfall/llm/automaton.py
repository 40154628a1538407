"""Compile multiple regular expressions into a single minimal DFA and run it over bytes with numpy.

Patterns support literals, character classes, groups, alternation, greedy quantifiers and
``(?i:...)`` (ASCII case-insensitive matching). Matching operates on UTF-8 bytes, so a negated class
matches any single byte of a non-ASCII character.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import isqrt
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Delimiter for concatenated texts: this byte never occurs in valid UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_PATTERNS = 64
MAX_STATES = 100_000

_BYTES = frozenset(range(SEPARATOR[0]))


class Automaton(NamedTuple):
    """A DFA in which a byte transitions from state s to ``moves[s, classes[byte]]``.

    Bit n of ``accepts[s]`` is set if state s accepts pattern n. No pattern can match from a
    ``dead`` state.
    """

    start: int
    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    dead: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into chunks that run speculatively from the start state in one vectorized
        pass. Each chunk is then replayed from the previous chunk's actual final state until the
        states converge.
        """
        classes = self.classes[data]
        chunk_size = isqrt(len(data)) // 2 + 1
        chunks = (
            np.pad(classes, (0, -len(data) % chunk_size))
            .reshape(-1, chunk_size)
            .T.copy()
        )
        chunk_states = np.empty(chunks.shape, self.moves.dtype)
        current = self.start
        for step, step_classes in enumerate(chunks):
            chunk_states[step] = current = self.moves[current, step_classes]
        states = chunk_states.T.ravel()[: len(data)]
        pending = np.arange(chunk_size, len(data), chunk_size)
        while pending.size:
            corrected = self.moves[states[pending - 1], classes[pending]]
            changed = states[pending] != corrected
            states[pending] = corrected
            pending = pending[changed & (pending + 1 < len(data))] + 1
        return states

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of each match that begins at ``start``, shortest first."""
        state = self.start
        for position in range(start, len(data) + 1):
            if self.accepts[state]:
                yield position
            if self.dead[state] or position == len(data):
                return
            state = self.moves[state, self.classes[data[position]]]


def compile_matcher(pattern: str) -> Automaton:
    """Compile a forward DFA for one pattern, anchored at the position where the scan starts."""
    nfa = _NFA(backward=False)
    return nfa.automaton(nfa.patterns([pattern]))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans reversed text and accepts at the first byte of every match."""
    nfa = _NFA(backward=True)
    unanchored_start = nfa.node(None, [nfa.patterns(patterns)])
    nfa.targets[unanchored_start].append(
        nfa.node(frozenset(range(256)), [unanchored_start])
    )
    return nfa.automaton(unanchored_start)


class _NFA:
    """An NFA whose nodes each consume one byte in their label. A None label is an epsilon move."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.labels: list[frozenset | None] = []
        self.targets: list[list[int]] = []
        self.finals: dict[int, int] = {}

    def node(self, label: frozenset | None, targets: list[int]) -> int:
        self.labels.append(label)
        self.targets.append(targets)
        return len(self.labels) - 1

    def patterns(self, patterns: Sequence[str]) -> int:
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
        entries = []
        for pattern_id, pattern in enumerate(patterns):
            parsed = syntax.parse(pattern.encode())
            final_node = self.node(frozenset(), [])
            self.finals[final_node] = 1 << pattern_id
            entries.append(self.sequence(parsed, final_node, parsed.state.flags))
        return self.node(None, entries)

    def sequence(self, items: Sequence, next_node: int, flags: int) -> int:
        """Add nodes that match ``items`` and continue to ``next_node``. Return the entry node."""
        for opcode, args in items if self.backward else reversed(items):
            if opcode.name == "SUBPATTERN":
                _, added_flags, removed_flags, subpattern = args
                next_node = self.sequence(
                    subpattern, next_node, (flags | added_flags) & ~removed_flags
                )
            elif opcode.name == "BRANCH":
                next_node = self.node(
                    None,
                    [self.sequence(branch, next_node, flags) for branch in args[1]],
                )
            elif opcode.name == "MAX_REPEAT":
                next_node = self.repeat(*args, next_node, flags)
            else:
                next_node = self.node(
                    _get_byte_set(opcode.name, args, flags), [next_node]
                )
        return next_node

    def repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Sequence,
        next_node: int,
        flags: int,
    ) -> int:
        entry = self.node(None, [next_node])
        if max_count == syntax.MAXREPEAT:
            self.targets[entry].append(self.sequence(subpattern, entry, flags))
        else:
            for _ in range(max_count - min_count):
                entry = self.node(
                    None, [next_node, self.sequence(subpattern, entry, flags)]
                )
        for _ in range(min_count):
            entry = self.sequence(subpattern, entry, flags)
        return entry

    def closure(self, nodes: Iterable[int]) -> frozenset:
        """Return the labelled nodes in the epsilon closure of ``nodes``."""
        seen, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in seen:
                seen.add(node)
                stack += self.targets[node] if self.labels[node] is None else []
        return frozenset(node for node in seen if self.labels[node] is not None)

    def automaton(self, entry: int) -> Automaton:
        """Build a DFA by subset construction over byte equivalence classes, then minimize it."""
        membership = np.array(
            [[byte in (label or ()) for label in self.labels] for byte in range(256)]
        )
        _, representatives, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        subsets, transitions = [self.closure([entry])], []
        state_ids = {subsets[0]: 0}
        for subset in subsets:
            for byte in representatives.tolist():
                next_subset = self.closure(
                    self.targets[n][0] for n in subset if byte in self.labels[n]
                )
                if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    "the patterns need too many states; use fewer counted repeats"
                )
        accepts = [
            sum(self.finals.get(node, 0) for node in subset) for subset in subsets
        ]
        transition_table = np.reshape(transitions, (len(subsets), -1))
        return _minimize_dfa(
            classes.astype(np.uint8), transition_table, np.array(accepts, np.uint64)
        )


def _minimize_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states using Moore's algorithm. Input state 0 is the start state."""
    groups = np.unique(accepts, return_inverse=True)[1]
    n_groups = 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_groups:
            break
        n_groups = len(representatives)
    transitions = groups[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    dead = (transitions == np.arange(n_groups)[:, None]).all(axis=1) & (accepts == 0)
    return Automaton(int(groups[0]), classes, transitions, accepts, dead)


def _get_byte_set(opcode: str, args: object, flags: int) -> frozenset:
    """Return the set of bytes matched by a literal or character class."""
    members = (
        [(op.name, value) for op, value in args] if opcode == "IN" else [(opcode, args)]
    )
    class_bytes, negated = b"", False
    for op_name, value in members:
        negated |= op_name in ("NEGATE", "NOT_LITERAL", "ANY")
        if op_name in ("LITERAL", "NOT_LITERAL"):
            class_bytes += bytes([value])
        elif op_name == "RANGE":
            class_bytes += bytes(range(value[0], value[1] + 1))
        elif op_name == "ANY":
            class_bytes += b"" if flags & re.DOTALL else b"\n"
        elif op_name != "NEGATE":
            raise ValueError(f"a pattern may not use {op_name.lower()}")
    if flags & re.IGNORECASE:
        class_bytes += class_bytes.swapcase()
    return _BYTES - set(class_bytes) if negated else _BYTES & set(class_bytes)
