"""Pack tokenized documents into fixed-length training sequences, preserving their order.

Splitting the token stream at fixed intervals needs no padding but starts most sequences mid-sentence, while splitting
only between documents needs a lot of padding. Dynamic programming finds the cuts that minimize padding plus penalties.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from washline.llm.ordering import assign_ordered_shards
from washline.llm.tokenizing import TextEncoder, Tokens, WordEncoder, encoder_for
from washline.llm.words import concat_ranges
from washline.llm.workers import Columns, map_partitions, slice_by_size

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

# (copy number among rows with the same id, doc_id, text)
_Document = tuple[int, int | None, bytes]
_Block = list[_Document]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and cut penalties. A penalty is the number of padding tokens worth spending to avoid a cut.

    Cuts between documents have no penalty. Within a sentence there is a candidate cut every ``stride`` tokens, so that
    any text fits. Cuts are optimal within each block of about ``block_bytes`` of text, or of ``block_rows`` documents
    if they are very short. Each block starts a new sequence.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128
    stride: int = 64
    block_bytes: int = 8 << 20
    block_rows: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must be positive and no larger than the window")
        if min(self.block_bytes, self.block_rows) < 1:
            raise ValueError("block_bytes and block_rows must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize all documents and pack them into sequences in ``doc_id`` order.

    Returns one row per piece, the part of one document in one sequence. Each row has the piece's ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``token_ids`` as little-endian uint32. Sequence ids are increasing but not consecutive. Every document ends with
    ``packing.end_id``, which is the only token of a null or empty text. Other columns are ignored.

    Rows that share an id, such as the repeats in a mixture, are all packed. ``copy`` numbers them from 0, and each
    block is ordered by copy number to keep copies of a text apart. A skewed id (possibly null) whose rows fill multiple
    blocks is spread across tasks. The result does not depend on how ``docs`` is partitioned.

    Texts are tokenized once and, except for those of skewed ids, shuffled once. ``tokenizer_file`` is read on the
    driver.
    """
    sharded = assign_ordered_shards(docs, packing.block_bytes)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return map_partitions(
        sharded,
        partial(_pack_shards, definition=definition, packing=packing),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences with ``token_ids``, ``n_tokens`` and ``piece_offsets``.

    A sequence is padded to ``window`` with ``pad_id``, unless its length is a power of two and it can be batched with
    shorter sequences as is. Each sequence has at most ``window`` pieces.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    n_bytes = expr(f"int(4 * IF(bit_count(n_tokens) = 1, n_tokens, {window}))")
    padded = rpad(token_ids, n_bytes, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        padded.alias("token_ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select cuts from sorted ``positions`` to minimize padding plus penalties, always including the first and last.

    The padding up to a cut is ``window`` times the number of sequences, minus the cut's position. A cut therefore costs
    ``window`` plus its penalty plus the minimum cost among positions at most ``window`` before it. A monotonic queue
    tracks this sliding-window minimum, so the search runs in linear time.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(positions)):
        window_start = positions[index] - window
        while positions[queue[0]] < window_start:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[index]
        predecessors.append(queue[0])
        costs.append(cost)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_shards(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, packing: PackingConfig
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        next_sequence_id = shard << 32
        for block in _iter_blocks(_iter_documents(shard_rows), packing):
            pieces = _pack_block(
                sorted(block, key=itemgetter(0)), encoder_for(definition.value), packing
            )
            yield {**pieces, "sequence_id": pieces["sequence_id"] + next_sequence_id}
            next_sequence_id += int(pieces["sequence_id"][-1]) + 1


def _iter_documents(shard_rows: Iterable[dict]) -> Iterator[_Document]:
    for (doc_id, first_copy, copy_step), rows in groupby(
        shard_rows, itemgetter("doc_id", "first_copy", "copy_step")
    ):
        texts = (row["text"] for row in rows for _ in range(row["n_copies"]))
        yield from (
            (copy, doc_id, text)
            for copy, text in zip(count(first_copy, copy_step), texts)
        )


def _iter_blocks(
    documents: Iterable[_Document], packing: PackingConfig
) -> Iterator[_Block]:
    block, n_bytes = [], 0
    for copy, doc_id, text in documents:
        if n_bytes >= packing.block_bytes or len(block) >= packing.block_rows:
            yield block
            block, n_bytes = [], 0
        block.append((copy, doc_id, text))
        n_bytes += len(text) + 1
    yield block


def _pack_block(
    block: _Block, encoder: TextEncoder | WordEncoder, packing: PackingConfig
) -> Columns:
    copy_numbers, doc_ids, texts = zip(*block)
    tokens = _build_token_stream(texts, encoder, packing.end_id)
    positions, penalties = _find_candidate_cuts(tokens, packing)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.window)
    )

    doc_bounds = np.concatenate([[0], tokens.text_ends])
    bounds = np.union1d(cuts, doc_bounds)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(tokens.ids.astype("<u4", copy=False)),
    ]
    return {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
        "copy": np.array(copy_numbers)[doc_idx],
        "start": starts - doc_bounds[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_idx],
        "sequence_id": sequence_idx,
        "offset": starts - cuts[sequence_idx],
        "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
    }


def _build_token_stream(
    texts: Sequence[bytes], encoder: TextEncoder | WordEncoder, end_id: int
) -> Tokens:
    """Tokenize and concatenate the texts, appending ``end_id`` to each as part of its last sentence."""
    chunks, offset = [], 0
    for batch_slice in slice_by_size([len(text) for text in texts]):
        ids, text_ends, sentence_ends = encoder.encode(texts[batch_slice])
        text_idx = np.searchsorted(text_ends, sentence_ends)
        is_interior = (sentence_ends > 0) & (sentence_ends < text_ends[text_idx])
        ends = text_ends + np.arange(1, len(text_ends) + 1)
        chunks.append(
            (
                np.insert(ids, text_ends, end_id),
                offset + ends,
                offset + (sentence_ends + text_idx)[is_interior],
            )
        )
        offset += ends[-1]
    return Tokens(*map(np.concatenate, zip(*chunks)))


def _find_candidate_cuts(
    tokens: Tokens, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.sort(np.concatenate([[0], tokens.text_ends, tokens.sentence_ends]))
    n_cuts = np.maximum(np.diff(boundaries) - 1, 0) // packing.stride
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], n_cuts
    ) + packing.stride * concat_ranges(np.ones_like(n_cuts), n_cuts)
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), packing.sentence_penalty)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = (
        packing.mid_sentence_penalty
    )
    penalties[np.searchsorted(positions, tokens.text_ends)] = 0
    return positions, penalties
