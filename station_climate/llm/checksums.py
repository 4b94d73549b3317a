"""CRC-32C of many records at once.

Arrow and Python offer CRC-32 only.  The checksum register is linear in the data, so
neighbouring parts of a record are computed apart and then joined in pairs, for all
records together.
"""

import functools

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, lowest bit first
MASK_DELTA = 0xA282EAD8


def _through_zeros(register: np.ndarray, bits: int) -> np.ndarray:
    for _ in range(bits):
        register = (register >> np.uint32(1)) ^ (register & np.uint32(1)) * np.uint32(POLYNOMIAL)
    return register


@functools.cache
def _step_tables(level: int) -> np.ndarray:
    """What ``2 ** level`` zero bytes make of each byte of the register."""
    single = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return _through_zeros(single, 8) if level == 0 else _step(_step(single, level - 1), level - 1)


def _step(register: np.ndarray, level: int) -> np.ndarray:
    tables, byte = _step_tables(level), np.uint32(255)
    low = tables[0][register & byte] ^ tables[1][register >> np.uint32(8) & byte]
    return low ^ tables[2][register >> np.uint32(16) & byte] ^ tables[3][register >> np.uint32(24)]


# What a pair of bytes leaves in the register, by its value, if 0, 1, ... 7 pairs of zero
# bytes follow: data is read in groups of 16 bytes.
PAIRS = [_through_zeros(np.arange(65536, dtype=np.uint32), 16)]
for _ in range(7):
    PAIRS.append(_step(PAIRS[-1], 1))


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each record, as record files of tensors use it."""
    lengths = np.array([len(record) for record in records], np.int64)
    start = np.full(len(records), 0xFFFFFFFF, np.uint32)
    for level in range(int(lengths.max(initial=0)).bit_length()):
        start = np.where(lengths >> level & 1, _step(start, level), start)
    # Zeros in front of a record change nothing, so that all can have whole groups.
    zeros = [bytes(k) for k in range(16)]
    data = b"".join([part for record in records for part in (zeros[-len(record) % 16], record)])
    groups = np.frombuffer(data, "<u2").reshape(-1, 8)
    values = np.zeros(len(groups), np.uint32)
    for k, table in enumerate(PAIRS):
        values ^= table[groups[:, -1 - k]]
    counts, level = -(-lengths // 16), 4
    while counts.max(initial=0) > 1:
        ends = np.cumsum(counts)
        values = np.insert(values, (ends - counts)[counts % 2 == 1], 0)
        values, counts = _step(values[::2], level) ^ values[1::2], (counts + 1) // 2
        level += 1
    last = np.zeros(len(records), np.uint32)
    last[lengths > 0] = values
    crc = ~(start ^ last)
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(MASK_DELTA)
