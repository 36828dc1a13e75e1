"""Byte-pair encoding (BPE) merges driven by a bucket priority queue keyed by rank.

The tokens of each pre-token in a batch form a linked list in shared arrays. Every mergeable
adjacent pair is queued in the bucket for its rank, and a hierarchical bitmap finds the lowest
non-empty bucket. Deletion is lazy: an entry whose pair has changed is stale, and is skipped when
its bucket is popped. The cost of a merge is therefore roughly independent of pre-token length, and
each bucket is merged in one vectorized operation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.llm.arrays import run_start_mask, text_bytes

WORD_BITS = 64
NO_RANK = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE lookup tables: tokens by rank, single-byte ranks, and sorted pairs with their merge ranks."""

    tokens: pa.Array
    byte_tokens: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> "MergeTable":
        """Build the table from tokens in rank order. All 256 single-byte tokens must be present."""
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, NO_RANK)]).T
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pa.array(tokens), byte_tokens, pairs.copy(), pair_ranks.astype(np.int32)
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_RANK`` if it cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], NO_RANK)


class RankQueue:
    """A bucket queue of positions by rank. Each set bit marks a non-empty bucket or child bitmap word."""

    def __init__(self, size: int) -> None:
        self._rank_type = np.min_scalar_type(size)
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with ``NO_RANK``."""
        is_mergeable = ranks != NO_RANK
        ranks = ranks[is_mergeable].astype(self._rank_type)
        order = ranks.argsort(kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = run_start_mask(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, WORD_BITS)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for level in reversed(self._levels):
            lowest_set_bit = (level[rank] & -level[rank]).bit_length() - 1
            rank = rank * WORD_BITS + lowest_set_bit
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def merge_bytes(
    pre_tokens: pa.Array, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pre-tokens, returning a flat token id array and each pre-token's offset in it.

    A pre-token that is in the vocabulary becomes a single token. Otherwise, the result is equivalent
    to repeatedly merging the lowest-ranked pair, taking the leftmost on ties.
    """
    token_lists = _TokenLinkedLists(pre_tokens, table)
    while token_lists.queue:
        token_lists.merge(*token_lists.queue.pop())
    token_positions = np.flatnonzero(token_lists.token != NO_RANK)
    return token_lists.token[token_positions], token_positions.searchsorted(
        token_lists.offsets
    ).astype(np.int32)


class _TokenLinkedLists:
    """Doubly linked lists of tokens, indexed by starting byte offset and sharing one sentinel."""

    def __init__(self, pre_tokens: pa.Array, table: MergeTable) -> None:
        data, offsets = text_bytes(pre_tokens)
        sentinel = len(data)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.table, self.offsets = table, offsets
        self.token = np.append(table.byte_tokens[data], np.int32(NO_RANK))
        self.before = positions - 1
        self.after = positions + 1
        self.before[offsets] = self.after[offsets[1:] - 1] = sentinel
        # Merge rank of each token with its successor. A queue entry with a different rank is stale.
        self.rank = np.full(sentinel + 1, NO_RANK, np.int32)
        byte_pair_ranks = table.ranks(table.byte_tokens[:, None], table.byte_tokens)
        self.rank[:-2] = byte_pair_ranks[data[:-1], data[1:]]
        self.rank[offsets[1:] - 1] = NO_RANK

        vocab_ids = pc.index_in(pre_tokens.cast(pa.binary()), table.tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        in_vocab_positions = np.flatnonzero(np.repeat(in_vocab, np.diff(offsets)))
        self.token[in_vocab_positions] = self.rank[in_vocab_positions] = NO_RANK
        self.token[offsets[:-1][in_vocab]] = vocab_ids.drop_null()
        self.queue = RankQueue(len(table.tokens))
        self.queue.push(positions, self.rank)

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs in one bucket and enqueue the resulting new pairs."""
        left = np.sort(positions[self.rank[positions] == rank]).astype(np.intp)
        if not len(left):
            return
        candidates = left
        overlaps = self.after[left[:-1]] == left[1:]
        if overlaps.any():
            # In a run such as "aaaaa", merge every other pair, starting from the left.
            indices = np.arange(len(left))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left = left[(indices - run_start) % 2 == 0]
        new_ranks = self._formed_ranks(rank, left)
        if new_ranks.min() < rank:
            # A new pair takes priority over its pre-token's remaining entries, so requeue those.
            # This is rare because trained vocabularies rank a token after its constituents.
            is_first = run_start_mask(
                self.offsets.searchsorted(candidates, side="right")
            )
            self.queue.push(candidates[~is_first], self.rank[candidates[~is_first]])
            left = candidates[is_first]
            new_ranks = self._formed_ranks(rank, left)

        right = self.after[left]
        successors = self.after[right]
        self.token[left], self.after[left], self.before[successors] = (
            rank,
            successors,
            left,
        )
        self.token[right] = self.rank[right] = NO_RANK
        # When two merged tokens are adjacent, keep their pair only as the second token's left pair.
        new_ranks[1, :-1][successors[:-1] == left[1:]] = NO_RANK
        predecessors = self.before[left]
        self.rank[left] = new_ranks[1]
        self.rank[predecessors] = new_ranks[0]
        self.queue.push(
            np.concatenate([predecessors, left], dtype=np.int32), new_ranks.ravel()
        )

    def _formed_ranks(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Return the ranks of each merge's new left and right pairs, assuming left-to-right merging."""
        successors = self.after[self.after[left]]
        tokens = np.full((3, len(left)), rank, np.int32)
        tokens[0], tokens[2] = self.token[self.before[left]], self.token[successors]
        tokens[0, 1:][successors[:-1] == left[1:]] = rank
        return self.table.ranks(tokens[:2], tokens[1:])
