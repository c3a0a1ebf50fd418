"""A static, interleaved range variant of asymmetric numeral systems (rANS).

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014).
Symbol ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words. A *checkpoint* stores the states and the stream position before
a given step, so that the segments between checkpoints can be decoded in parallel.

An encoded block consists of these little-endian fields::

    symbol count u64 | lanes u32 | checkpoints u32 | steps per segment u32 | CRC-32 of the ids as u32
    per checkpoint: stream position u64, then one u64 state per lane
    stream words u32 ... | CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 512

_STATE_LOWER_BOUND = 1 << 31
_STEPS_PER_LANE = 512
_HEADER_FORMAT = "<QIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(_CHECKSUM_BYTES, "little")


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive ``counts`` to frequencies of at least 1 summing to ``2 ** PRECISION_BITS``."""
    spare_slots = (1 << PRECISION_BITS) - len(counts)
    if spare_slots < 0:
        raise ValueError(f"at most {1 << PRECISION_BITS} different ids can be coded")
    cumulative = np.cumsum(counts)
    boundaries = np.round(cumulative / cumulative[-1:] * spare_slots).astype(np.int64)
    return 1 + np.diff(boundaries, prepend=0)


class RansCoder:
    """Encodes and decodes blocks of ids using fixed ``frequencies`` for ascending ``symbols``."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self._frequencies = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self._frequencies[symbols] = frequencies
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._listed = np.append(self._frequencies > 0, False)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        size = len(self._frequencies)
        symbols = np.arange(size, dtype=np.min_scalar_type(size))
        return np.repeat(symbols, self._frequencies.astype(np.int64))

    def encode(
        self, ids: np.ndarray, lanes: int = LANES, stride: int = CHECKPOINT_STEPS
    ) -> bytes:
        """Encode ``ids`` as one independent block.

        Short blocks use fewer lanes, since each lane adds eight bytes of overhead.
        """
        ids = np.asarray(ids, "<u4")
        if not self._listed.take(ids, mode="clip").all():
            raise ValueError("an id is missing from the frequency table")
        lanes = max(1, min(lanes, -(-len(ids) // _STEPS_PER_LANE)))
        num_segments = max(1, round(len(ids) / (lanes * stride)))
        stride = max(1, -(-len(ids) // (lanes * num_segments)))
        padding = np.full(
            num_segments * stride * lanes - len(ids), self._frequencies.argmax(), "<u4"
        )
        grid = np.concatenate([ids, padding]).reshape(num_segments, stride, lanes)

        # Encode in reverse so that decoding can run forwards.
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        words_written = 0
        checkpoints = np.zeros((num_segments, 1 + lanes), "<u8")
        for checkpoint, segment in zip(checkpoints[::-1], grid[::-1]):
            for step_ids in segment[::-1]:
                symbols = step_ids.astype(np.intp)
                frequencies = self._frequencies[symbols]
                (renorm_lanes,) = (
                    states >= frequencies << 63 - PRECISION_BITS
                ).nonzero()
                words.append(states[renorm_lanes])
                states[renorm_lanes] = words[-1] >> 32
                words_written += len(renorm_lanes)
                states += states // frequencies * ((1 << PRECISION_BITS) - frequencies)
                states += self._starts[symbols]
            checkpoint[0], checkpoint[1:] = words_written, states
        checkpoints[:, 0] = words_written - checkpoints[:, 0]

        stream = np.concatenate(words[::-1], dtype="<u4", casting="unsafe")
        header = struct.pack(
            _HEADER_FORMAT, len(ids), lanes, num_segments, stride, zlib.crc32(ids)
        )
        block = header + checkpoints.tobytes() + stream.tobytes()
        return block + _checksum(block)

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block's ids from all its checkpoints in parallel and verify the checksums."""
        body = block[:-_CHECKSUM_BYTES]
        checksum = block[-_CHECKSUM_BYTES:]
        if len(body) < _HEADER_BYTES or _checksum(body) != checksum:
            raise CorruptBlockError("the bytes of a block do not match their checksum")
        num_ids, lanes, num_segments, stride, ids_checksum = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        checkpoints = np.frombuffer(
            body, "<u8", num_segments * (1 + lanes), _HEADER_BYTES
        )
        stream = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        stream = np.append(stream, np.uint32(0))
        checkpoints = checkpoints.reshape(-1, 1 + lanes)
        positions = checkpoints[:, 0].astype(np.int64)
        states = checkpoints[:, 1:].flatten()

        grid = np.empty((num_segments, stride, lanes), "<u4")
        segment_bounds = np.arange(num_segments + 1) * lanes
        for step in range(stride):
            slots = states & (1 << PRECISION_BITS) - 1
            symbols = self._symbol_of_slot[slots.view(np.int64)].astype(np.intp)
            grid[:, step] = symbols.reshape(num_segments, lanes)
            states = self._frequencies[symbols] * (states >> PRECISION_BITS)
            states += slots - self._starts[symbols]
            (renorm_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
            renorm_offsets = renorm_lanes.searchsorted(segment_bounds)
            words_needed = renorm_offsets[1:] - renorm_offsets[:-1]
            read_indices = (positions - renorm_offsets[:-1]).repeat(
                words_needed
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << 32 | stream.take(
                read_indices, mode="clip"
            )
            positions += words_needed
        ids = grid.reshape(-1)[:num_ids]
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return ids
