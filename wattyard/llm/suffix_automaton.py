"""A generalised suffix automaton over the words of test items.

Scanning a text yields, at each word, the longest word sequence ending there that occurs in any
item. Following the suffix links from that state covers all shorter matches, including the windows
(n-grams) that end at that word.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """A suffix automaton over ``items`` (sequences of word IDs), stored in flat arrays.

    The windows of item ``i`` are its n-grams of ``window_lengths[i]`` words. Identical windows are
    deduplicated across items.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        builder = _AutomatonBuilder(items)
        edges = [sorted(transitions.items()) for transitions in builder.moves]
        self._edge_bounds = array("i", accumulate(map(len, edges), initial=0))
        self._edge_words = array("i", (word for word, _ in chain.from_iterable(edges)))
        self._edge_targets = array(
            "i", (state for _, state in chain.from_iterable(edges))
        )
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)

        items_by_window = defaultdict(list)
        for item_id, (item, length) in enumerate(zip(items, window_lengths)):
            for state in set(builder.window_states(item, length)):
                items_by_window[state, length].append(item_id)
        windows = sorted(items_by_window)
        self._window_lengths = array("i", (length for _, length in windows))
        self._item_bounds = array(
            "i", accumulate((len(items_by_window[w]) for w in windows), initial=0)
        )
        self._items = array(
            "i", chain.from_iterable(items_by_window[window] for window in windows)
        )
        self._chain_windows([state for state, _ in windows])

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, window ID, longest match length at end) for each window occurrence."""
        bounds = self._edge_bounds
        edge_words = self._edge_words
        links = self._links
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while True:
                edge = bisect_left(edge_words, word, bounds[state], bounds[state + 1])
                if edge < bounds[state + 1] and edge_words[edge] == word:
                    state = self._edge_targets[edge]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = self._lengths[state]
            window = self._longest_window[state]
            while window != _NONE:
                if (length := self._window_lengths[window]) <= match_length:
                    yield end - length, end, window, match_length
                window = self._shorter_window[window]

    def items_with(self, window: int) -> Sequence[int]:
        return self._items[self._item_bounds[window] : self._item_bounds[window + 1]]

    def _chain_windows(self, window_states: Sequence[int]) -> None:
        """Link each state to its longest suffix window, and each window to the next shorter one."""
        windows_by_state = defaultdict(list)
        for window, state in enumerate(window_states):
            windows_by_state[state].append(window)
        self._longest_window = array("i", [_NONE]) * len(self._links)
        self._shorter_window = array("i", [_NONE]) * len(window_states)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            longest = self._longest_window[self._links[state]]
            for window in windows_by_state.get(state, ()):
                self._shorter_window[window], longest = longest, window
            self._longest_window[state] = longest


class _AutomatonBuilder:
    """Incrementally builds each state's transitions, suffix link and maximum match length."""

    def __init__(self, items: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [_NONE], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

    def window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state for each n-gram of ``length`` words in ``item``."""
        state = _ROOT
        for end, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= length:
                state = self.links[state]
            if end >= length:
                yield state

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add({}, _ROOT, self.lengths[state] + 1)
        while state != _NONE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state for ``word``, cloning it if it also represents longer matches."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
