"""Segment tree of a document's character and token counts. Each leaf covers a run of whole pre-tokens."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add


@dataclass
class SegmentTree:
    """Two parallel sum trees in heap layout: node 1 is the root, node i has children 2i and 2i + 1, leaves are last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_tree(chars), _build_tree(tokens))

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start, num_leaves = 1, 0, self.leaves
        while node < num_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - num_leaves, start, start + self.chars[node]

    def replace(
        self,
        first_leaf: int,
        last_leaf: int,
        chars: Sequence[int],
        tokens: Sequence[int],
    ) -> None:
        """Replace leaves `first_leaf` through `last_leaf`. If the new leaves fit, only their ancestors are recomputed."""
        low = self.leaves + first_leaf
        high = self.leaves + last_leaf + 1
        padding = high - low - len(chars)
        if padding < 0:
            before = slice(self.leaves, low)
            after = [node for node in range(high, len(self.chars)) if self.chars[node]]
            self.chars = _build_tree(
                [*self.chars[before], *chars, *(self.chars[node] for node in after)]
            )
            self.tokens = _build_tree(
                [*self.tokens[before], *tokens, *(self.tokens[node] for node in after)]
            )
            return
        for tree, values in ((self.chars, chars), (self.tokens, tokens)):
            tree[low:high] = [*values, *[0] * padding]
            left, right = low // 2, (high - 1) // 2
            while left:
                for node in range(left, right + 1):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]
                left, right = left // 2, right // 2


def _build_tree(leaves: Sequence[int]) -> list[int]:
    level = [
        *leaves,
        *[0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)),
    ]
    tree = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]
