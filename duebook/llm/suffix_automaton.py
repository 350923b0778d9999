"""A generalised suffix automaton for matching any substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Suffix automaton built in linear time with at most two states per token (Blumer et al., 1985).

    A state represents a substring and those of its suffixes that have the same end positions.
    State 0 represents the empty string.

    Attributes:
        lengths: Length of each state's longest substring.
        links: Each state's suffix link, pointing to its longest suffix in a different state.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self.lengths, self.links = [0], [-1]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length += 1
            yield state, length

    def windows(self, sequence: Iterable[Hashable], length: int) -> Iterator[int]:
        """Yield the state of each window of ``length`` tokens in an already indexed sequence."""
        state = 0
        for tokens_read, token in enumerate(sequence, start=1):
            state = self._moves[state][token]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if tokens_read >= length:
                yield state

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, self.lengths[last] + 1, link=0)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the successor on ``token`` of length ``lengths[state] + 1``, cloning if needed."""
        successor = self._moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[successor] == length:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]), length, self.links[successor]
        )
        self.links[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], length: int, link: int
    ) -> int:
        self._moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        return len(self._moves) - 1
