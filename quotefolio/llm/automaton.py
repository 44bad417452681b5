"""A generalised suffix automaton over words (Blumer et al., "Complete inverted files").

It is stored as plain lists so that it can be broadcast to executors that lack this package.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

NEVER = 1 << 62


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every word n-gram of any item. Each list is indexed by state."""

    moves: list[dict[bytes, int]]
    # Suffix link: the state of the longest suffix in another state; -1 for the root, state 0.
    links: list[int]
    # Length of the longest n-gram that reaches this state.
    lengths: list[int]
    # For states that contain a window: window length -> ids of the items with that window.
    windows: dict[int, dict[int, set]]
    # Output link: the nearest state with a window among this one and its suffix links, or -1.
    nearest: list[int]
    # Minimum window length among this state and its suffix links.
    shortest: list[int]

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Scan ``words`` and yield ``(end, length, state)`` for every matching window."""
        transitions, links, lengths, windows, output_links, min_sizes = self
        vocabulary = transitions[0]
        state = match_len = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_len = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                match_len = lengths[state]
            state = transitions[state][word]
            match_len += 1
            if match_len >= min_sizes[state]:
                output_state = output_links[state]
                while output_state >= 0:
                    yield from (
                        (end, size, output_state)
                        for size in windows[output_state]
                        if size <= match_len
                    )
                    output_state = output_links[links[output_state]]


def build_automaton(
    items: Sequence[tuple[Hashable, Sequence[bytes], int]],
) -> SuffixAutomaton:
    """Build an automaton from ``(id, words, window length)`` items in time linear in word count."""
    automaton = SuffixAutomaton([{}], [-1], [0], {}, [], [])
    for _, words, _ in items:
        state = 0
        for word in words:
            state = _extend(automaton, state, word)

    transitions, links, lengths, windows, output_links, min_sizes = automaton
    for item_id, words, size in items:
        state = 0
        for end, word in enumerate(words, 1):
            state = transitions[state][word]
            if end >= size:
                while lengths[links[state]] >= size:
                    state = links[state]
                windows.setdefault(state, {}).setdefault(size, set()).add(item_id)

    output_links += [-1] * len(transitions)
    min_sizes += [NEVER] * len(transitions)
    for state in sorted(range(1, len(transitions)), key=lengths.__getitem__):
        output_links[state] = state if state in windows else output_links[links[state]]
        min_sizes[state] = min([min_sizes[links[state]], *windows.get(state, ())])
    return automaton


def _extend(automaton: SuffixAutomaton, last: int, word: bytes) -> int:
    """Get or create the state for the longest n-gram of ``last`` followed by ``word``."""
    transitions, links, lengths = automaton[:3]
    if word in transitions[last]:
        return _split_state(automaton, last, word)
    new_state = _add_state(automaton, {}, 0, lengths[last] + 1)
    while last >= 0 and word not in transitions[last]:
        transitions[last][word] = new_state
        last = links[last]
    if last >= 0:
        links[new_state] = _split_state(automaton, last, word)
    return new_state


def _split_state(automaton: SuffixAutomaton, source: int, word: bytes) -> int:
    """Return the state that ``source`` transitions to on ``word``, splitting it if needed.

    If the target holds longer n-grams, the transition is redirected to a clone without them.
    """
    transitions, links, lengths = automaton[:3]
    target = transitions[source][word]
    if lengths[target] == lengths[source] + 1:
        return target
    clone = _add_state(
        automaton, dict(transitions[target]), links[target], lengths[source] + 1
    )
    links[target] = clone
    while source >= 0 and transitions[source].get(word) == target:
        transitions[source][word] = clone
        source = links[source]
    return clone


def _add_state(
    automaton: SuffixAutomaton, transitions: dict[bytes, int], link: int, length: int
) -> int:
    automaton.moves.append(transitions)
    automaton.links.append(link)
    automaton.lengths.append(length)
    return len(automaton.moves) - 1
