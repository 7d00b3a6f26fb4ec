"""CRC-32 of many spans of one buffer at once.

A CRC is linear: each byte adds, by exclusive or, a value that depends on the byte and on its
distance from the span's end alone, and the length adds a constant.  Both are looked up.  Spans
longer than the table are cut into blocks from their end; a block's value is then moved
by the bytes behind it, one doubling of the block length at a time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
# Bytes of spans that are looked up in one step.
STEP_BYTES = 1 << 20
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


def _after_zero(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (state >> np.uint32(8)) ^ table[state & np.uint32(0xFF)]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """(value by distance from the end and byte, states after 0 to BLOCK zero bytes)."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> np.uint32(1)) ^ np.uint32(_POLYNOMIAL), byte >> np.uint32(1))
    by_distance, zeros = [byte], [np.array(_ONES)]
    for _ in range(BLOCK):
        by_distance.append(_after_zero(by_distance[-1], byte))
        zeros.append(_after_zero(zeros[-1], byte))
    return np.concatenate(by_distance[:BLOCK]), np.array(zeros, np.uint32)


_BY_DISTANCE, _ZEROS = _tables()


def _moved(state: np.ndarray, move: np.ndarray) -> np.ndarray:
    out = move[0][state & np.uint32(0xFF)]
    for i in range(1, 4):
        out = out ^ move[i][(state >> np.uint32(8 * i)) & np.uint32(0xFF)]
    return out


def _moves(doublings: int = 32) -> list[np.ndarray]:
    """Per doubling, what each byte of a state becomes after BLOCK, 2 BLOCK, 4 BLOCK... zero bytes."""
    move = np.arange(256, dtype=np.uint32) << (np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK):
        move = _after_zero(move, _BY_DISTANCE[:256])
    found = [move]
    for _ in range(doublings - 1):
        found.append(_moved(found[-1], found[-1]))
    return found


_MOVES = _moves()


def _past(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Each state after so many blocks of zero bytes."""
    for i in range(int(blocks.max(initial=0)).bit_length()):
        far = np.flatnonzero((blocks >> i) & 1)
        state[far] = _moved(state[far], _MOVES[i])
    return state


def _short(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes' part of the CRC of spans of 1 to BLOCK bytes."""
    before = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum()), dtype=np.int32)
    distance = np.repeat((before + sizes - 1).astype(np.int32), sizes) - at
    at += np.repeat((starts - before).astype(np.int32), sizes)
    values = _BY_DISTANCE[(distance << 8) | data[at]]
    return np.bitwise_xor.reduceat(values, before)


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each pair; no span may be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = (ends - starts + BLOCK - 1) // BLOCK
    before = np.cumsum(blocks) - blocks
    behind = np.repeat(before + blocks - 1, blocks) - np.arange(int(blocks.sum()))
    stops = np.repeat(ends, blocks) - behind * BLOCK
    begins = np.maximum(stops - BLOCK, np.repeat(starts, blocks))
    cuts = np.searchsorted(np.cumsum(stops - begins), np.arange(STEP_BYTES, int((ends - starts).sum()), STEP_BYTES))
    steps = zip([0, *cuts], [*cuts, len(stops)], strict=True)
    values = np.concatenate([_short(data, begins[a:b], (stops - begins)[a:b]) for a, b in steps if b > a])
    values = np.bitwise_xor.reduceat(_past(values, behind), before)
    return values ^ _past(_ZEROS[(ends - starts) % BLOCK], (ends - starts) // BLOCK) ^ _ONES
