"""Binary format for chunks of token ids.

The ids are split into fixed-size blocks. Each block is transposed into planes that hold the same bit or byte of every
id, and each plane is stored as a checksummed Zstandard frame. Frequent tokens have small ids, so high-order planes
compress far better separately than interleaved with low-order ones. Planes above the largest id's width are omitted.

    header   magic "TKP1", bits per plane (1 byte), planes per block (1), ids per block (4), total id count (8)
    sizes    the compressed size of each plane of each block (4 bytes each)
    frames   the planes in block order, least significant first within each block

All numbers are little-endian.
"""

import struct
from dataclasses import dataclass

import numpy as np
import zstandard

from tallyhouse.llm.arrays import lengths_to_offsets

MAGIC = b"TKP1"
HEADER = struct.Struct("<4sBBIQ")
SIZE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PlaneFormat:
    """Encoding options: plane width (``plane_bits``, 1 or 8), ids per block (``block_ids``) and Zstandard ``level``."""

    plane_bits: int = 8
    block_ids: int = 1 << 16
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes hold 1 or 8 bits of each id, and blocks at least one id"
            )

    def encode(self, token_ids: np.ndarray) -> bytes:
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        shifts = range(0, int(token_ids.max(initial=1)).bit_length(), self.plane_bits)
        frames = []
        for start in range(0, len(token_ids), self.block_ids):
            for shift in shifts:
                plane = (token_ids[start : start + self.block_ids] >> shift).astype(
                    np.uint8
                )
                frames.append(
                    compressor.compress(
                        np.packbits(plane & 1) if self.plane_bits == 1 else plane
                    )
                )
        header = HEADER.pack(
            MAGIC, self.plane_bits, len(shifts), self.block_ids, len(token_ids)
        )
        return b"".join(
            [header, np.array(list(map(len, frames)), SIZE_DTYPE).tobytes(), *frames]
        )


def decode_chunk(chunk: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the token ids at positions ``[start, stop)``, decompressing only the blocks that contain them."""
    magic, plane_bits, plane_count, block_size, token_count = HEADER.unpack_from(chunk)
    if magic != MAGIC:
        raise ValueError("not a chunk of token ids")
    stop = token_count if stop is None else min(stop, token_count)
    frame_sizes = np.frombuffer(
        chunk, SIZE_DTYPE, -(-token_count // block_size) * plane_count, HEADER.size
    )
    frame_offsets = lengths_to_offsets(frame_sizes) + HEADER.size + frame_sizes.nbytes

    decompressor = zstandard.ZstdDecompressor()
    token_ids = np.zeros(token_count, np.uint32)
    for block_index in range(start // block_size, -(-stop // block_size)):
        block = token_ids[block_index * block_size : (block_index + 1) * block_size]
        for plane_index in range(plane_count):
            frame_index = block_index * plane_count + plane_index
            raw = decompressor.decompress(
                chunk[frame_offsets[frame_index] : frame_offsets[frame_index + 1]]
            )
            plane = np.frombuffer(raw, np.uint8)
            plane_values = (
                np.unpackbits(plane, count=len(block)) if plane_bits == 1 else plane
            )
            block |= plane_values.astype(np.uint32) << plane_index * plane_bits
    return token_ids[start:stop]
