"""Build the suffix automaton of a token sequence (Blumer et al., 1985) and compute matching statistics against it."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_NO_TOKEN = -1


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts every substring of a sequence of n tokens, with at most 2n states and 2n branches.

    For i <= n, state i represents the prefix of length i, and ``follows[i]`` is the token that leads to state
    i + 1. Only the remaining transitions (branches) are stored explicitly, keyed by ``state << 32 | token``.
    """

    follows: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first_end: np.ndarray
    branch_keys: np.ndarray
    branch_targets: np.ndarray


def build_automaton(tokens: list[int]) -> SuffixAutomaton:
    """Build the suffix automaton of a sequence of non-negative token IDs in linear time."""
    next_token = [*tokens, _NO_TOKEN]
    link = [-1] * (len(tokens) + 1)
    length = list(range(len(link)))
    first_end = list(range(len(link)))
    branches: dict[int, dict[int, int]] = {}
    for last_state, token in enumerate(tokens):
        new_state, state = last_state + 1, link[last_state]
        while state >= 0:
            target = (
                state + 1
                if next_token[state] == token
                else branches.setdefault(state, {}).setdefault(token, new_state)
            )
            if target != new_state:
                break
            state = link[state]
        if state < 0:
            link[new_state] = 0
        elif length[target] == length[state] + 1:
            link[new_state] = target
        else:
            clone = len(link)
            branches[clone] = dict(branches.get(target, ()))
            if next_token[target] != _NO_TOKEN:
                branches[clone][next_token[target]] = target + 1
            next_token.append(_NO_TOKEN)
            link.append(link[target])
            length.append(length[state] + 1)
            first_end.append(first_end[target])
            link[new_state] = link[target] = clone
            while (
                state >= 0
                and next_token[state] != token
                and branches[state][token] == target
            ):
                branches[state][token] = clone
                state = link[state]

    keys = [
        state << 32 | token
        for state, outgoing in branches.items()
        for token in outgoing
    ]
    targets = [target for outgoing in branches.values() for target in outgoing.values()]
    state_arrays = (
        np.array(values, np.int32) for values in (next_token, link, length, first_end)
    )
    return SuffixAutomaton(
        *state_arrays, np.array(keys, np.int64), np.array(targets, np.int32)
    )


def find_earliest_matches(
    automaton: SuffixAutomaton, tokens: Iterable[int], width: int
) -> np.ndarray:
    """For each window of ``width`` tokens, return the start of its first occurrence in the automaton's sequence.

    There is one result per token, for the window ending at that token, and it is negative if there is no match.
    The matching statistic (the length of the longest match ending at a token) is capped at ``width``, because a
    longer match may first occur later than its suffix does.
    """
    next_token = automaton.follows.tolist()
    link = automaton.link.tolist()
    length = automaton.length.tolist()
    get_branch = dict(
        zip(automaton.branch_keys.tolist(), automaton.branch_targets.tolist())
    ).get
    states, state, match_length = [], 0, 0
    for token in tokens:
        while (
            not (
                target := (
                    state + 1
                    if next_token[state] == token
                    else get_branch(state << 32 | token)
                )
            )
            and state
        ):
            state = link[state]
            match_length = length[state]
        if target:
            state, match_length = target, match_length + 1
        if match_length > width:
            match_length = width
            if length[link[state]] >= width:
                state = link[state]
        states.append(state if match_length == width else 0)
    return automaton.first_end[np.array(states, np.int64)] - width
