"""A generalised suffix automaton over word sequences.

It holds every run of consecutive words of a set of items and tells, while a
text is read word by word, the longest run ending at the current word that
also occurs in an item.
"""

from __future__ import annotations


class SuffixAutomaton:
    """States stand for runs of words that end at the same places in the items.

    Runs of ``window`` words or more are found inside an item; an item with
    fewer words is found only as a whole.  Call ``add`` for each item, then
    ``finish``, then ``walk``.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        # Items per state, kept only where runs are long enough to count:
        # short runs of common words would list nearly every item.
        self.items: list[set] = [set()]
        self.short: list[tuple[object, list[int]]] = []
        self.whole: dict[int, list[tuple[object, int]]] = {}
        self.above: list[int] = []

    def _state(self, edges: dict[int, int], link: int, length: int, items: set) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.items.append(items)
        return len(self.next) - 1

    def _split(self, parent: int, child: int, word: int) -> int:
        """Move the runs of ``child`` that ``parent`` and ``word`` spell to a state of their own."""
        copy = self._state(dict(self.next[child]), self.link[child], self.length[parent] + 1, set(self.items[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _target(self, parent: int, word: int) -> int:
        child = self.next[parent][word]
        return child if self.length[child] == self.length[parent] + 1 else self._split(parent, child, word)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._target(last, word)
        new, at = self._state({}, 0, self.length[last] + 1, set()), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._target(at, word)
        return new

    def add(self, item: object, words: list[int]) -> None:
        """Add the word numbers of one item; an item without words is never found."""
        last = 0
        for word in words:
            last = self._extend(last, word)
        if 0 < len(words) < self.window:
            self.short.append((item, words))
        state = 0
        for word in words if len(words) >= self.window else ():
            state = at = self.next[state][word]
            while self.length[at] >= self.window and item not in self.items[at]:
                self.items[at].add(item)
                at = self.link[at]

    def finish(self) -> None:
        """Find the states of the short items, now that no later item can split them."""
        for item, words in self.short:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole.setdefault(state, []).append((item, len(words)))
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__) if self.whole else ():
            self.above[state] = state if state in self.whole else self.above[self.link[state]]

    def walk(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Read a text; return the places ``(start, end)`` of matches and the items found."""
        state = matched = 0
        spans, found = [], set()
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            if matched >= self.window:
                spans.append((i + 1 - matched, i + 1))
                at = state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                found |= self.items[at]
            at = self.above[state]
            while at > 0:
                for item, length in self.whole[at]:
                    if length <= matched:
                        spans.append((i + 1 - length, i + 1))
                        found.add(item)
                at = self.above[self.link[at]]
        return spans, found
