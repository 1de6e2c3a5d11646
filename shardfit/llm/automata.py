"""Minimal acyclic acceptors, and their composition with a transducer that makes exactly one edit.

The transducer copies a prefix, deletes one symbol or substitutes a larger one, and copies the rest. Insertions and
the remaining substitutions are covered by symmetry. A deleted symbol cannot be copied immediately after its deletion,
so only the last symbol in a run of equal symbols can be deleted, and every pair has a single accepting path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

# Transducer states before and after the edit. Immediately after a deletion, the state is the deleted symbol.
_BEFORE, _AFTER = "before", "after"

# A state of the composition: (input acceptor state, transducer state, output acceptor state).
type State = tuple[int, str, int]

# An arc of the composition: (target state, input rank offset, output rank offset).
type Arc = tuple[State, int, int]


class Acceptor:
    """The minimal deterministic acceptor for distinct words sorted in ascending order (Daciuk et al., 2000).

    ``arcs[state][symbol]`` holds the target state and a rank offset: the number of words accepted from ``state`` that
    sort before this arc. The offsets along a word's path sum to its rank (Lucchesi and Kowaltowski, 1993). Arcs always
    lead to lower-numbered states.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._sizes: list[int] = []
        self._register: dict[tuple, int] = {}
        # States along the previous word that are not yet minimized, each stored as [is_final, *completed_arcs].
        path, prev_word = [[False]], ""
        for word in words:
            prefix_len = len(commonprefix([prev_word, word]))
            self._finish(path, prev_word[prefix_len:])
            path += ([False] for _ in word[prefix_len:])
            path[-1][0], prev_word = True, word
        self._finish(path, prev_word)
        self.start = self._state(*path)

    def _finish(self, path: list[list], suffix: str) -> None:
        for symbol in reversed(suffix):
            target = self._state(path.pop())
            path[-1].append((symbol, target))

    def _state(self, signature: list) -> int:
        """Get or create the unique state with the given final flag and arcs."""
        state = self._register.setdefault(tuple(signature), len(self.arcs))
        if state == len(self.arcs):
            arcs, num_words = {}, int(signature[0])
            for symbol, target in signature[1:]:
                arcs[symbol] = target, num_words
                num_words += self._sizes[target]
            self.arcs.append(arcs)
            self.final.append(signature[0])
            self._sizes.append(num_words)
        return state


def find_one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Yield the ranks of each pair of words at edit distance 1, once per pair."""
    start = acceptor.start, _BEFORE, acceptor.start
    live_states = _prune_dead_states(_compose(acceptor, start), acceptor)
    stack = [(start, 0, 0)] if live_states else []
    while stack:
        state, in_rank, out_rank = stack.pop()
        if _is_accepting(acceptor, state):
            yield in_rank, out_rank
        stack += (
            (target, in_rank + in_offset, out_rank + out_offset)
            for target, in_offset, out_offset in live_states[state]
        )


def _compose(acceptor: Acceptor, start: State) -> dict[State, list[Arc]]:
    """Build the part of the acceptor-transducer-acceptor composition that is reachable from ``start``."""
    arcs_by_state, stack = {}, [start]
    while stack:
        state = stack.pop()
        if state not in arcs_by_state:
            arcs_by_state[state] = arcs = list(_outgoing_arcs(acceptor, *state))
            stack += (arc[0] for arc in arcs)
    return arcs_by_state


def _outgoing_arcs(
    acceptor: Acceptor, in_state: int, edit_state: str, out_state: int
) -> Iterator[Arc]:
    output_arcs = acceptor.arcs[out_state]
    for in_symbol, (in_target, in_offset) in acceptor.arcs[in_state].items():
        if in_symbol != edit_state and (copy_arc := output_arcs.get(in_symbol)):
            yield (
                in_target,
                _BEFORE if edit_state == _BEFORE else _AFTER,
                copy_arc[0],
            ), in_offset, copy_arc[1]
        if edit_state == _BEFORE:
            yield (in_target, in_symbol, out_state), in_offset, 0
            for out_symbol, (out_target, out_offset) in output_arcs.items():
                if out_symbol > in_symbol:
                    yield (in_target, _AFTER, out_target), in_offset, out_offset


def _prune_dead_states(
    arcs_by_state: dict[State, list[Arc]], acceptor: Acceptor
) -> dict[State, list[Arc]]:
    """Keep states that can reach an accepting state. Every arc consumes a symbol, so targets sort before sources."""
    live_states: dict[State, list[Arc]] = {}
    for state in sorted(arcs_by_state, key=lambda state: state[0]):
        arcs = [arc for arc in arcs_by_state[state] if arc[0] in live_states]
        if arcs or _is_accepting(acceptor, state):
            live_states[state] = arcs
    return live_states


def _is_accepting(acceptor: Acceptor, state: State) -> bool:
    in_state, edit_state, out_state = state
    return (
        acceptor.final[in_state] and acceptor.final[out_state] and edit_state != _BEFORE
    )
