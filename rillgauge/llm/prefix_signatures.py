"""Prefix filtering with token-combination signatures (Wang et al., "Local similarity search", 2016).

Tokens are sorted in one global order, rarest first. If at most ``m`` of a set's tokens may be missing from a match, two
similar sets must share one of their first ``m + 1`` tokens. A frequent token is a poor signature because it generates
many candidate pairs, so tokens are assigned to frequency classes, and a class ``k`` signature combines ``k`` tokens.
To share no combination of ``n`` tokens, another set must be missing ``n - k + 1`` of them; the prefix is extended
until these counts sum to ``m + 1``. The filter has no false negatives.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITMAP_WORDS = 8

# Tokens are combined only within groups of about this size, keeping the combination count linear in the prefix length.
_TOKENS_PER_GROUP = 3
_SIGNATURE_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a similarity threshold of ``percent``.

    A token is in class ``k`` if the number of sets containing it exceeds ``k - 1`` of the ``class_limits``.
    """

    percent: int
    class_limits: tuple[int, ...]

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Return the signatures of a set of ``size`` tokens, of which only ``tokens`` also occur in other sets.

        Each signature maps to an upper bound on the overlap with any set that shares none of the earlier signatures.
        """
        order = np.lexsort((tokens, frequencies))
        tokens_and_classes = (
            tokens[order].tolist(),
            (1 + np.searchsorted(self.class_limits, frequencies[order])).tolist(),
        )
        overlap_bounds = {}
        # A pair's grouping depends on its smaller set, so generate signatures for every size band that set could be in.
        for band in range(self.least_overlap(size).bit_length() - 1, size.bit_length()):
            for signature, max_overlap in self._walk_prefix(
                size, *tokens_and_classes, self._groups(1 << band)
            ):
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
        return overlap_bounds

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def _groups(self, size: int) -> int:
        """Return the group count per class for sets of at least ``size``, or 0 if too small to extend the prefix."""
        extension = sum(range(len(self.class_limits) + 1))
        target_groups = 1 + (size - self.least_overlap(size)) // _TOKENS_PER_GROUP
        return min(target_groups, (self.least_overlap(size) - 1) // max(extension, 1))

    def _walk_prefix(
        self, size: int, tokens: list[int], classes: list[int], num_groups: int
    ):
        max_overlap = len(tokens)
        min_overlap = self.least_overlap(size)
        seen_by_group = defaultdict(list)
        for token, k in zip(tokens, classes):
            if max_overlap < min_overlap:
                return
            k, group = (k, token % num_groups) if num_groups else (1, 0)
            group_tokens = seen_by_group[k, group]
            for other_tokens in combinations(group_tokens, k - 1):
                yield (token + sum(other_tokens)) & _SIGNATURE_MASK, max_overlap
            max_overlap -= len(group_tokens) >= k - 1
            if k > 1:
                group_tokens.append(token)


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap by toggling one bit per token.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(
        np.bincount((tokens >> 16) % num_bits, minlength=num_bits) & 1
    ).view(np.int64)
