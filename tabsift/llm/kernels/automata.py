"""Probabilistic automata learned from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994).

Transitions are labelled by character class, which keeps the prefix tree of random keys small. Each state
also counts individual characters, so fixed prefixes are learned character by character.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
_ALPHABET = [_END_SYMBOL, *string.digits, *string.ascii_letters, *string.punctuation]
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_SYMBOL_TO_CLASS = {symbol: symbol for symbol in _ALPHABET} | {
    symbol: members for members in _CHAR_CLASSES for symbol in members
}
# Smoothing pseudocounts: the first is spread within a state's observed classes, the second over all symbols.
_CLASS_PRIOR, _UNIFORM_PRIOR = 16, 0.5


@dataclass(frozen=True)
class Automaton:
    """Maps each state and symbol to the next state and the symbol's log2 probability. State 0 is the initial state."""

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of ``text``, which must be printable ASCII without spaces."""
        transitions, state, total = self.moves, 0, 0.0
        for symbol in text:
            state, log_prob = transitions[state][symbol]
            total += log_prob
        return total + transitions[state][_END_SYMBOL][1]


@dataclass(eq=False)
class _State:
    signs: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def classes(self) -> Counter:
        counts: Counter = Counter()
        for symbol, count in self.signs.items():
            counts[_SYMBOL_TO_CLASS[symbol]] += count
        return counts


def learn_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Build a prefix tree from the examples and merge each state into the first compatible retained state."""
    retained = [_build_prefix_tree(examples)]
    while frontier := [
        (state, label)
        for state in retained
        for label, child in state.children.items()
        if child not in retained
    ]:
        parent, label = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].signs.total()
        )
        child = parent.children[label]
        merge_target = next(
            (
                state
                for state in retained
                if _are_compatible(state, child, significance)
            ),
            None,
        )
        if merge_target:
            parent.children[label] = merge_target
            _merge_states(merge_target, child)
        else:
            retained.append(child)
    # Unseen character classes lead to an extra sink state with a uniform distribution over symbols.
    state_ids = {state: state_id for state_id, state in enumerate(retained)}
    return Automaton(
        [_build_transitions(state, state_ids) for state in [*retained, _State()]]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.signs[symbol] += 1
            state = state.children.get(
                _SYMBOL_TO_CLASS[symbol]
            ) or state.children.setdefault(_SYMBOL_TO_CLASS[symbol], _State())
        state.signs[_END_SYMBOL] += 1
    return root


def _are_compatible(
    retained_state: _State, subtree: _State, significance: float
) -> bool:
    """Return whether two states and all their successors pass the Hoeffding test for equal frequencies."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(retained_state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n_left, n_right = left.signs.total(), right.signs.total()
        bound = bound_factor * (n_left**-0.5 + n_right**-0.5)
        for left_counts, right_counts in (
            (left.signs, right.signs),
            (left.classes(), right.classes()),
        ):
            if any(
                abs(left_counts[key] / n_left - right_counts[key] / n_right) > bound
                for key in left_counts.keys() | right_counts.keys()
            ):
                return False
        # Below this count no difference can be significant, for this state or its descendants.
        if n_right > bound_factor**2:
            shared_labels = left.children.keys() & right.children.keys()
            pairs += [
                (left.children[label], right.children[label]) for label in shared_labels
            ]
    return True


def _merge_states(retained_state: _State, subtree: _State) -> None:
    pairs = [(retained_state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.signs.update(source.signs)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                pairs.append((target.children[label], child))


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    class_counts = state.classes()
    total = state.signs.total()
    transitions = {}
    smoothed_total = total + (_CLASS_PRIOR if total else 0) + _UNIFORM_PRIOR
    for symbol, label in _SYMBOL_TO_CLASS.items():
        backoff_prob = class_counts[label] / max(total, 1) / max(len(label), 1)
        smoothed_count = (
            state.signs[symbol]
            + _CLASS_PRIOR * backoff_prob
            + _UNIFORM_PRIOR / len(_ALPHABET)
        )
        transitions[symbol] = state_ids.get(
            state.children.get(label), len(state_ids)
        ), math.log2(smoothed_count / smoothed_total)
    return transitions
