"""Packing documents into token windows by the sum-of-squares rule.

Every task packs its own share of the documents as they arrive. A level array
holds, for each fill level, how many windows stand open at it. A document goes to
the level that leaves the smallest sum of squared counts: levels that many windows
share are used up first, so that for almost any next length there is a window it
fills exactly.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

WINDOW_TOKENS = 2048
SEPARATOR = 1
END_OF_TEXT = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
#: Sequences are numbered within a task; the task's number stands above these bits.
SEQUENCE_BITS = 40


def _ranked(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = _ranked(ranks)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def _halves(token: bytes, ranked: dict[bytes, int]) -> list[bytes]:
    """The two tokens that ``token`` is merged from: what the merges of lower rank leave of it."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda k: ranked.get(parts[k] + parts[k + 1], len(ranked)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


@functools.lru_cache(maxsize=2)
def _patient_encoder(ranks: bytes) -> Tokenizer:
    """The same encoding, slower but without a limit on the length of a run of white space."""
    ranked = _ranked(ranks)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in printable)}
    written = lambda token: "".join(letters[b] for b in token)
    merges = [tuple(map(written, _halves(token, ranked))) for token in sorted(ranked, key=ranked.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({written(token): rank for token, rank in ranked.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens([END_OF_TEXT])
    return tokenizer


def _encode(text: str, ranks: bytes) -> np.ndarray:
    try:
        return _encoder(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for its pattern
        return np.array(_patient_encoder(ranks).encode(text, add_special_tokens=False).ids, np.uint32)


class SumOfSquaresPacker:
    """Packs pieces ``(doc_id, start, tokens, doc_tokens)`` into windows; both methods yield finished windows."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, doc_id, tokens: np.ndarray) -> Iterator[list]:
        """A document longer than a window fills whole windows first; the rest is placed by the level array."""
        whole = len(tokens) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc_id, start, tokens[start:start + self.capacity], len(tokens))]
        size = len(tokens) - whole
        if size:
            level = self._level(size)
            window = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append((doc_id, whole, tokens[whole:], len(tokens)))
            if level + size == self.capacity:
                yield window
            else:
                self.counts[level + size] += 1
                self.open.setdefault(level + size, []).append(window)

    def _level(self, size: int) -> int:
        """The fill level whose use minimises the sum of squared counts; 0 opens a window. Of equals, the fullest."""
        counts = self.counts[:self.capacity - size + 1]
        after = self.counts[size:] * 2 + 1
        after[-1] = 0
        change = np.where(counts > 0, after - 2 * counts + 1, np.iinfo(np.int64).max)
        change[0] = after[0]
        return len(change) - 1 - int(change[::-1].argmin())

    def finish(self) -> Iterator[list]:
        """Close what is still open: refill windows by cutting, and end on sequences of a power of two, which need no padding."""
        pieces = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(piece[2]) for piece in pieces)
        window, room = [], 0
        for doc_id, start, tokens, doc_tokens in pieces:
            while len(tokens):
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1))
                    left -= room
                window.append((doc_id, start, tokens[:room], doc_tokens))
                taken = len(window[-1][2])
                start, tokens, room = start + taken, tokens[taken:], room - taken
                if not room:
                    yield window
                    window = []


def _pack(ranks: bytes, capacity: int):
    def rows(windows: Iterator[list], first: int) -> tuple[pa.RecordBatch, int]:
        out = []
        for number, window in enumerate(windows, first):
            offset = 0
            for doc_id, start, tokens, doc_tokens in window:
                out.append((doc_id, start, len(tokens), doc_tokens, number, offset, tokens.astype("<u4").tobytes()))
                offset += len(tokens)
            first = number + 1
        columns = zip(*out) if out else [()] * 7
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]), first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        number = TaskContext.get().partitionId() << SEQUENCE_BITS

        def placed(batch):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                yield from packer.add(doc_id, np.append(_encode(text.as_py() or "", ranks), np.uint32(SEPARATOR)))
        for batch in batches:
            for start in range(0, len(batch), 500):
                packed, number = rows(placed(batch.slice(start, 500)), number)
                yield packed
        yield rows(packer.finish(), number)[0]
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) into sequences of at most ``window_tokens`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of its
    document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    within the sequence, and ``tokens`` as little-endian unsigned 32-bit integers.
    A document is its tokens and a separator; a null or empty text is the separator
    alone. Rows are packed as they come: repeated ids or texts are packed each time,
    a null id stays null, and other columns are not read. An empty table gives no rows.

    Only documents longer than a window, and those in the windows still open at the
    end of a task, are cut. ``tokenizer_file`` is a byte-pair rank file; the driver
    reads it (about 1 MB) and sends it along, so executors need no copy.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(ranks, window_tokens), SCHEMA)
