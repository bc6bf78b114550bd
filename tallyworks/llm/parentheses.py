"""Balanced parentheses representation of a forest, with a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal emits a 1 bit on entering a node and a 0 bit on leaving it. The *excess* at a position is
the number of ones minus the number of zeros before it. All queries are vectorized over arrays of positions.
"""

import numpy as np

from tallyworks.llm.arrays import sizes_to_offsets

BLOCK_BITS = 64


class RankBitVector:
    """Bit vector packed into blocks, with the count of ones before each block. The last block is zero-padded."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        self.bytes = np.packbits(padded, bitorder="little")
        self.blocks = self.bytes.view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit = np.divmod(positions, BLOCK_BITS)
        lower_bits = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & lower_bits
        )


def _build_forward_search_table() -> np.ndarray:
    """Build a lookup table indexed by byte, start bit and excess delta (-9 to 9, from the start of the byte).

    Each entry is the first bit at or after the start bit that reaches that delta, or 8 if there is none.
    """
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    deltas = np.cumsum(2 * bits.astype(np.int8) - 1, axis=1)[:, None, None, :]
    matches = (deltas == np.arange(-9, 10)[:, None]) & (
        np.arange(8) >= np.arange(8)[:, None, None]
    )
    return np.where(matches.any(axis=-1), matches.argmax(axis=-1), 8).astype(np.int8)


_FORWARD_SEARCH_TABLE = _build_forward_search_table()


class BalancedParentheses:
    """Supports subtree queries on a forest using its bit vector and the minimum and maximum excess of each block."""

    def __init__(self, bits: np.ndarray):
        self.opens = RankBitVector(bits)
        self.leaves = RankBitVector(bits[:-1] & ~bits[1:])

        # Store the binary tree in heap layout, with the blocks as its leaves.
        self.width = 1 << len(self.opens.blocks).bit_length()
        steps = (
            2 * np.pad(bits, (0, self.width * BLOCK_BITS - len(bits))).astype(np.int8)
            - 1
        )
        excess = np.cumsum(steps, dtype=np.int32).reshape(self.width, BLOCK_BITS)
        minima = [excess.min(axis=1)]
        maxima = [excess.max(axis=1)]
        while len(minima[0]) > 1:
            minima.insert(0, minima[0].reshape(-1, 2).min(axis=1))
            maxima.insert(0, maxima[0].reshape(-1, 2).max(axis=1))
        self.low, self.high = (
            np.concatenate([[0], *levels]) for levels in (minima, maxima)
        )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess at each position. At a node's opening parenthesis, this is its depth."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Find each matching closing parenthesis: the first position that restores the excess before the opening."""
        target = self.excess(open_positions)
        close_positions = self._search_block(open_positions, target)
        unmatched = close_positions < 0
        blocks = self._next_block(
            open_positions[unmatched] // BLOCK_BITS, target[unmatched]
        )
        close_positions[unmatched] = self._search_block(
            blocks * BLOCK_BITS, target[unmatched]
        )
        return close_positions

    def _search_block(self, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return the first position from ``start`` within its block after which the excess is ``target``, or -1."""
        positions = np.full(len(start), -1)
        pending = np.arange(len(start))
        while len(pending):
            byte, bit = np.divmod(start, 8)
            delta = np.clip(target[pending] - self.excess(8 * byte), -9, 9)
            match_bit = _FORWARD_SEARCH_TABLE[self.opens.bytes[byte], bit, delta + 9]
            positions[pending[match_bit < 8]] = (8 * byte + match_bit)[match_bit < 8]
            active = (match_bit == 8) & (8 * (byte + 1) % BLOCK_BITS != 0)
            pending = pending[active]
            start = 8 * (byte[active] + 1)
        return positions

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block whose excess range contains ``target``: ascend to a right sibling, then descend."""

        def contains_target(node: np.ndarray) -> np.ndarray:
            return (self.low[node] <= target) & (target <= self.high[node])

        node, ascending = block + self.width, np.ones(len(block), bool)
        for _ in range(self.width.bit_length()):
            sibling_matches = ascending & (node % 2 == 0) & contains_target(node | 1)
            ascending &= ~sibling_matches
            node = np.where(ascending, node // 2, node + sibling_matches)
        if ascending.any():
            raise ValueError("The parentheses are not balanced")
        while (is_internal := node < self.width).any():
            node = np.where(is_internal, 2 * node, node)
            node += ~contains_target(node)
        return node - self.width
