"""A shard file format that bit-packs token ids at the minimum width for the vocabulary.

All numbers are little-endian. The file layout is:

1. *Blocks* of whole documents. Each is byte-aligned and packs ids least significant bit first.
2. The block table: the token offset and byte offset of each block, plus a final end entry.
3. The document table: each document's id, token count and a null flag for the id.
4. The trailer: the block count, document count, bits per id and ``MAGIC``.

The block table and fixed bit width map any token range to byte ranges, so nothing else is read.
"""

import struct
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from marketmart.llm.arrays import lengths_to_offsets
from marketmart.llm.tokenizer import TOKEN_ID

MAGIC = b"TOK1"

_TRAILER_STRUCT = struct.Struct("<qqI4s")
_BLOCK_DTYPE = np.dtype([("token", "<i8"), ("byte", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])
# Groups of eight ids are byte-aligned at any width, so each lane is vectorised across all groups.
_IDS_PER_GROUP = 8


def bits_per_id(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits (at most 32) and zero-pad the result to whole bytes."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"Id {ids.max()} does not fit in {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    # Eight padding bytes per group prevent the 64-bit windows of adjacent groups from overlapping.
    packed = np.zeros((len(groups) + 1, bit_width + 8), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        windows = np.ndarray(len(groups), "<u8", packed, byte_offset, (bit_width + 8,))
        windows |= groups[:, lane].astype(np.uint64) << np.uint64(shift)
    return packed[:, :bit_width].tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    groups = np.empty((-(-count // _IDS_PER_GROUP), _IDS_PER_GROUP), TOKEN_ID)
    padded = packed + bytes(bit_width + 8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        windows = np.ndarray(len(groups), "<u8", padded, byte_offset, (bit_width,))
        groups[:, lane] = (windows >> np.uint64(shift)) & np.uint64(2**bit_width - 1)
    return groups.ravel()[:count]


class ShardWriter:
    """Streams blocks to a file, keeping only the block and document tables in memory."""

    def __init__(self, file: BinaryIO, bit_width: int):
        self._file, self._width = file, bit_width
        self._blocks = [(0, 0)]
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block of documents whose token ids are delimited by consecutive ``offsets``."""
        self._file.write(pack_bits(token_ids, self._width))
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)
        self._blocks.append((self.n_tokens, self._file.tell()))
        columns = [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))

    def finish(self) -> None:
        self._file.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        for documents in self._documents:
            self._file.write(documents.tobytes())
        self._file.write(
            _TRAILER_STRUCT.pack(
                len(self._blocks) - 1, self.n_documents, self._width, MAGIC
            )
        )


class ShardReader:
    """A random-access shard reader that does not require Spark.

    Attributes:
        width: Number of bits per token id.
        doc_ids: Document ids in file order.
        document_offsets: Token offset of each document, followed by the total token count.
        block_offsets: Token offset of each block, followed by the total token count.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER_STRUCT.size
        trailer = (
            file.read_at(_TRAILER_STRUCT.size, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("The file is no complete token shard")
        n_blocks, n_documents, self.width, _ = _TRAILER_STRUCT.unpack(trailer)
        documents = self._table_before(trailer_offset, _DOCUMENT_DTYPE, n_documents)
        blocks = self._table_before(
            trailer_offset - documents.nbytes, _BLOCK_DTYPE, n_blocks + 1
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.document_offsets = lengths_to_offsets(documents["n_tokens"])
        self.block_offsets = blocks["token"]
        self._block_bytes = blocks["byte"]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, clamped to the shard's bounds."""
        start = max(start, 0)
        stop = min(stop, int(self.block_offsets[-1]))
        if start >= stop:
            return np.empty(0, TOKEN_ID)
        first, last = (
            np.searchsorted(self.block_offsets, [start, stop - 1], side="right") - 1
        )
        bounds = [start, *self.block_offsets[first + 1 : last + 1].tolist(), stop]
        block_spans = enumerate(pairwise(bounds), first)
        return np.concatenate(
            [self._from_block(block, *span) for block, span in block_spans]
        )

    def _from_block(self, block: int, start: int, stop: int) -> np.ndarray:
        group_index, n_skipped = divmod(
            start - int(self.block_offsets[block]), _IDS_PER_GROUP
        )
        count = n_skipped + stop - start
        byte_offset = int(self._block_bytes[block]) + group_index * self.width
        packed = self._file.read_at(-(-count * self.width // 8), byte_offset)
        return unpack_bits(packed, self.width, count)[n_skipped:]

    def _table_before(
        self, end_offset: int, row_dtype: np.dtype, n_rows: int
    ) -> np.ndarray:
        n_bytes = n_rows * row_dtype.itemsize
        return np.frombuffer(
            self._file.read_at(n_bytes, end_offset - n_bytes), row_dtype
        )
