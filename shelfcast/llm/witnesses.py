"""Build Merkle witnesses (inclusion proofs) incrementally as a block's leaves are appended."""

import hashlib
from collections import defaultdict
from typing import NamedTuple

# The concatenated left and right sibling digests at each level, from the leaf upward.
type Witness = list[tuple[str, str]]


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[Witness]


class MerkleFrontier:
    """Tracks complete subtrees not yet merged into a parent, fewer than ``arity`` per level.

    Each subtree holds the partial witnesses of its leaves. Once a sibling group is complete, its
    witnesses are extended by one step and moved to the parent, so no node is looked up again.
    """

    def __init__(self, arity: int):
        self._arity = arity
        self._runs: dict[int, list[_Subtree]] = defaultdict(list)

    def append(self, digest: str, witness: Witness | None = None) -> None:
        """Append a leaf. If given, ``witness`` is extended in place as the tree grows."""
        self._add(0, _Subtree(digest, [] if witness is None else [witness]))

    def close(self, height: int) -> str:
        """Merge partial sibling groups in the lowest ``height`` levels and return the root digest."""
        for level in range(height):
            if self._runs[level]:
                self._complete(level)
        [root] = self._runs[height]
        return root.digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        self._runs[level].append(subtree)
        if len(self._runs[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings = self._runs.pop(level)
        digests = [subtree.digest for subtree in siblings]
        witnesses = []
        for index, subtree in enumerate(siblings):
            step = "".join(digests[:index]), "".join(digests[index + 1 :])
            for witness in subtree.witnesses:
                witness.append(step)
            witnesses += subtree.witnesses
        parent_digest = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, _Subtree(parent_digest, witnesses))
