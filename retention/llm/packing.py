"""Packing of tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.tokens import word_memo

#: Examples waiting in a task for a sequence; more give the heuristic more choice.
POOL = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


class Packer:
    """Vector bin packing of examples into one open sequence after another.

    An example asks for tokens, one segment and loss-bearing tokens.  The next example is the one whose demand
    has the largest dot product with what the open sequence has left, each as a share of its limit.  When none
    fits whole, the one with the most tokens is cut to fill the rest.  A sequence that cannot be filled is
    shortened to a power of two, a size that needs no padding; what is cut off waits for another sequence.
    """

    def __init__(self, limits: Limits) -> None:
        self.limits = limits
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.examples: list[tuple] = []
        self.tokens = np.zeros(0, np.int64)
        self.prompt = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)
        self.sequences = 0

    def add(self, examples: list[tuple]) -> None:
        """Examples (id, ids as bytes, prompt tokens), whose prompt tokens bear no loss."""
        self.examples += examples
        self.tokens = np.append(self.tokens, [len(x[1]) // 4 for x in examples]).astype(np.int64)
        self.prompt = np.append(self.prompt, [x[2] for x in examples]).astype(np.int64)
        self.start = np.append(self.start, np.zeros(len(examples), np.int64))

    def _drop_placed(self) -> None:
        left = np.flatnonzero(self.tokens)
        self.examples = [self.examples[i] for i in left]
        self.tokens, self.prompt, self.start = self.tokens[left], self.prompt[left], self.start[left]

    def pack(self, keep: int) -> Iterator[tuple]:
        """Fill sequences until at most `keep` examples wait; gives one tuple per piece."""
        self._drop_placed()
        waiting = len(self.examples)
        while waiting > keep:
            pieces, rest = [], self.caps.copy()
            while rest.min() >= 1:
                loss = np.maximum(self.tokens - self.prompt, 0)
                fits = (self.tokens > 0) & (self.tokens <= rest[0]) & (loss <= rest[2])
                last_segment = rest[1] == 1 and (self.tokens > rest[0]).any()
                if fits.any() and not last_segment:
                    weights = rest / self.caps**2
                    i = int(np.argmax(np.where(fits, self.tokens * weights[0] + weights[1] + loss * weights[2], -1)))
                    length = int(self.tokens[i])
                else:
                    i = int(np.argmax(self.tokens))
                    length = int(min(self.tokens[i], rest[0], self.prompt[i] + rest[2]))
                if length == 0:
                    break
                pieces.append([i, int(self.start[i]), length])
                rest -= [length, 1, self._take(i, length)]
                waiting -= self.tokens[i] == 0
            total = sum(p[2] for p in pieces)
            if total < self.limits.tokens:
                waiting += self._shorten(pieces, total - (1 << (total.bit_length() - 1)))
            offset = 0
            for segment, (i, start, length) in enumerate(pieces):
                name, ids, prompt = self.examples[i]
                loss = length - min(max(prompt - start, 0), length)
                piece = ids[4 * start : 4 * (start + length)]
                yield name, start, length, len(ids) // 4, self.sequences, segment, offset, loss, piece
                offset += length
            self.sequences += 1

    def _take(self, i: int, length: int) -> int:
        """Take the next tokens of an example; gives how many of them bear loss."""
        loss = length - min(int(self.prompt[i]), length)
        self.tokens[i] -= length
        self.start[i] += length
        self.prompt[i] = max(self.prompt[i] - length, 0)
        return loss

    def _shorten(self, pieces: list[list[int]], excess: int) -> int:
        """Give back the last `excess` tokens of a sequence; gives how many examples wait again by that."""
        again = 0
        while excess:
            i, start, length = pieces.pop()
            back = min(length, excess)
            again += self.tokens[i] == 0
            self.tokens[i] += back
            self.start[i] -= back
            self.prompt[i] = max(self.examples[i][2] - int(self.start[i]), 0)
            excess -= back
            if back < length:
                pieces.append([i, start, length - back])
        return again


PIECES = (
    "start long, length long, doc_tokens long, sequence_id long, segment int, offset long, "
    "loss_tokens long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Token ids of all examples, cut into pieces that fill sequences: one row per piece.

    An example is its prompt, if a prompt column is named, its text and `end_id`; prompt tokens bear no loss.
    Each id lies in exactly one piece: `ids` (little-endian 32-bit) are the `length` ids from `start` of its
    example, at `offset` of sequence `sequence_id`.  Every task packs the rows of its own partition, so nothing
    is shuffled and memory is bounded by the pool.  Sequence ids join the partition's number and a count; the
    same partitions give the same result, so pass a stored table rather than the output of a shuffle.

    A null text or prompt counts as empty (such an example is `end_id` alone); repeated rows are packed each;
    ties go to the example read first; an empty table gives no rows.  Other columns are not read.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, packer, first = word_memo(tokenizer), Packer(limits), TaskContext.get().partitionId() << 36
        columns = [id_col, *(x.split()[0] for x in PIECES.split(", "))]

        def table(pieces: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(pieces, columns=columns)
            out["sequence_id"] += first
            return out

        for batch in batches:
            for at in range(0, len(batch), POOL):
                examples = []
                for name, text, prompt in batch.iloc[at : at + POOL].itertuples(index=False, name=None):
                    lead = memo.encode(prompt)
                    examples.append((name, lead + memo.encode(text) + end, len(lead) // 4))
                packer.add(examples)
                if pieces := list(packer.pack(POOL)):
                    yield table(pieces)
        if pieces := list(packer.pack(0)):
            yield table(pieces)

    rows = docs.select(
        F.col(id_col),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (F.coalesce(F.col(prompt_col), F.lit("")) if prompt_col else F.lit("")).alias("prompt"),
    )
    return rows.mapInPandas(pack, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PIECES}")
