"""Token ids of a corpus as binary files with keyed access.

A folder holds one pair of files per shard, and a ``manifest`` table that names them:

* ``<shard>.ids``: the token ids of its documents, one after the other, as little-endian
  unsigned integers of 16 bits, or of 32 if the vocabulary needs them. Documents lie in
  ascending order of their key, within a shard and from shard to shard.
* ``<shard>.index``: little-endian 64-bit integers that lead from a key to its documents
  through a minimal perfect hash (see ``KeyIndex``).

The manifest is written last, and by Spark, so a folder with a manifest is complete. Files
that it doesn't name were left by tasks that were run again; readers ignore them.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyops.llm.hashing import mix

END_OF_DOCUMENT = 2
#: Longer texts are encoded in slices of about this many characters, so memory stays bounded.
SLICE_CHARS = 1_000_000
#: Tokens never span white space that follows another character, so a text can be encoded word by word.
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
#: A blank starts a token unless there is white space on both sides of it.
BLANK = re.compile(r"(?<=\S) | (?=\S)")
#: Found in texts where some blanks may not start a token; others can be split at every blank, which is faster.
WIDE_BLANK = re.compile(r" (?:\s|\Z)")
#: Inside a word, tokens also end before a sign that follows a letter, and on both sides of a single line break.
PART_START = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ɏ])(?=[.,;:!?])|(?<=\S)(?=\n)|(?<=\S\n)(?=\S)")
#: Texts are encoded together up to about this many characters.
GROUP_CHARS = 20_000_000
#: So many words and parts of words are remembered with their ids (about 200 MB) before a worker starts to collect them anew.
KNOWN_WORDS = 1_000_000
#: Ids are handed on in pieces of about this many bytes.
OUTPUT_BYTES = 16_000_000
#: Bits per key on each level of the hash: more give fewer levels and a larger index.
BITS_PER_KEY = 2
MANIFEST = "shard string, documents long, ids long, id_bytes long, first_key long, last_key long"


class KeyIndex:
    """From a key to the documents that carry it, in constant time.

    Every key is hashed to a bit; keys that share theirs with no other own it, the rest
    move on to a further level of bits. The number of set bits before its own is a key's
    place among the ``entries``: a minimal perfect hash. An entry holds the key's
    fingerprint, its first document and how many there are. ``ends`` gives, for every
    document of the shard, the number of ids up to its end.
    """

    def __init__(self, levels: np.ndarray, words: np.ndarray, entries: np.ndarray, ends: np.ndarray):
        self.levels, self.words, self.entries, self.ends = levels, words, entries, ends
        self.bits = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
        self.before = np.concatenate(([0], np.cumsum(self.bits.sum(1, dtype=np.int64))))

    @classmethod
    def build(cls, keys: np.ndarray, ends: np.ndarray, unkeyed: int = 0) -> KeyIndex:
        """``keys`` in ascending order, equal ones beside each other; the first ``unkeyed`` documents have none."""
        distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
        prints = mix(distinct.astype(np.int64).view(np.uint64))
        levels, bits, left = [], [], prints
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 64) * 64
            slots = (mix(left + np.uint64(len(levels))) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            left = left[~alone[slots]]
        words = np.packbits(np.concatenate(bits) if bits else np.empty(0, bool), bitorder="little").view("<u8")
        index = cls(np.array(levels, np.int64), words, np.empty((0, 3), np.int64), ends)
        entries = np.empty((len(distinct), 3), np.int64)
        entries[index._places(prints)] = np.column_stack([prints.view(np.int64), first + unkeyed, copies])
        index.entries = entries
        return index

    def _places(self, prints: np.ndarray) -> np.ndarray:
        places, open_, offset = np.full(len(prints), -1), np.arange(len(prints)), 0
        for level, size in enumerate(self.levels.tolist()):
            slots = (mix(prints[open_] + np.uint64(level)) % np.uint64(size)).astype(np.int64) + offset
            word, bit = slots >> 6, slots & 63
            own = self.bits[word, bit] == 1
            inside = np.where(np.arange(64) < bit[own, None], self.bits[word[own]], 0).sum(1, dtype=np.int64)
            places[open_[own]] = self.before[word[own]] + inside
            open_, offset = open_[~own], offset + size
        return places

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; unknown keys have none."""
        prints = mix(keys.astype(np.int64).view(np.uint64))
        if not len(self.entries):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        places = self._places(prints)
        found = self.entries[places]
        # The fingerprint of a key is a permutation of its 64 bits, so equal fingerprints mean equal keys.
        known = (places >= 0) & (found[:, 0] == prints.view(np.int64))
        return found[:, 1], np.where(known, found[:, 2], 0)

    def to_bytes(self) -> bytes:
        header = np.array([len(self.levels), len(self.words), len(self.entries), len(self.ends)])
        return b"".join(part.astype("<i8", copy=False).tobytes() for part in (header, self.levels, self.words.view("<i8"), self.entries, self.ends))

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        numbers = np.frombuffer(data, "<i8")
        levels, words, entries, ends = np.split(numbers[4:], np.cumsum([numbers[0], numbers[1], 3 * numbers[2]]))
        return cls(levels, words.view("<u8"), entries.reshape(-1, 3), ends)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that tasks profit from the words of those before them."""
    return Encoder(definition)


class Encoder:
    """Encodes every different word of many texts once, and remembers its ids, as most words recur.

    Words are put together from parts, since the same letters stand before many signs and line breaks.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> Iterator[bytes]:
        """The token ids of ``text``, slice by slice."""
        start = 0
        while start < len(text):
            cut = WORD_START.search(text, start + SLICE_CHARS) if len(text) - start > SLICE_CHARS else None
            end = cut.start() if cut else len(text)
            yield self.encode_together(pa.array([text[start:end]], pa.large_string()), b"")[0]
            start = end

    def encode_together(self, texts: pa.Array, end: bytes) -> tuple[bytes, np.ndarray]:
        """The token ids of all ``texts``, each followed by ``end``, and the number of bytes up to the end of each."""
        split = pc.split_pattern(texts, " ")
        bounds, words = split.offsets.to_numpy(), split.flatten()
        starts, stops, others = bounds[:-1].copy(), bounds[1:].copy(), []
        for row, text in enumerate(texts):
            if WIDE_BLANK.search(text.as_py()):
                starts[row] = len(words) + len(others)
                others += BLANK.split(text.as_py())
                stops[row] = len(words) + len(others)
        words = pa.concat_arrays([words, pa.array(others, words.type)])
        coded = words.dictionary_encode()
        codes, different = coded.indices.to_numpy(), [" " + word for word in coded.dictionary.to_pylist()]
        first = words.take(pa.array(starts)).to_pylist()  # no blank stands before the first word of a text
        ids = pa.array([*self._ids(different + first), end], pa.large_binary())
        order = [part for row, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist()))
                 for part in ([len(different) + row], codes[start + 1:stop], [len(ids) - 1])]
        taken = ids.take(pa.array(np.concatenate(order).astype(np.int64)))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[np.cumsum(stops - starts + 1)]
        return taken.buffers()[2][:int(ends[-1])].to_pybytes() if ends[-1] else b"", ends

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        cut = [(word,) if word[1:].isalpha() else PART_START.split(word) for word in words]
        new = list({part for parts in cut for part in parts}.difference(self.known))
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            for part, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = np.array(encoding.ids, self.id_type).tobytes()
        return [self.known[parts[0]] if len(parts) == 1 else b"".join([self.known[part] for part in parts]) for parts in cut]


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, in groups of up to ``GROUP_CHARS`` characters; those over ``SLICE_CHARS`` stand alone."""
    start, held = 0, 0
    for row, chars in enumerate(pc.utf8_length(texts).to_pylist()):
        if row > start and (held + chars > GROUP_CHARS or max(chars, held if row - start == 1 else 0) > SLICE_CHARS):
            yield texts.slice(start, row - start)
            start, held = row, 0
        held += chars
    yield texts.slice(start)


def _write_shard(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        encoder = _encoder(definition)
        files, root = FileSystem.from_uri(folder)
        shard = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        keys, sizes, end, out = [], [], np.array([end_id], encoder.id_type).tobytes(), None
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{shard}.ids")
            # A copy, as the column alone would keep the texts of its batch in memory.
            keys.append(batch.column("key").drop_null().to_numpy().copy())
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            for group in _groups(texts):
                if len(group) > 1 or len(group[0].as_py()) <= SLICE_CHARS:
                    ids, ends = encoder.encode_together(group, end)
                    out.write(ids)
                    sizes += (np.diff(ends, prepend=0) // len(end)).tolist()
                    continue
                size = len(end)
                for ids in encoder.encode(group[0].as_py()):
                    out.write(ids)
                    size += len(ids)
                out.write(end)
                sizes.append(size // len(end))
        if out is None:
            return
        out.close()
        keyed = np.concatenate(keys)
        ends = np.cumsum(sizes)
        with files.open_output_stream(f"{root}/{shard}.index") as index:
            index.write(KeyIndex.build(keyed, ends, len(sizes) - len(keyed)).to_bytes())
        first, last = (int(keyed[0]), int(keyed[-1])) if len(keyed) else (None, None)
        numbers = {"documents": len(sizes), "ids": int(ends[-1]), "id_bytes": len(end), "first_key": first, "last_key": last}
        yield pa.RecordBatch.from_pydict({"shard": [shard]} | {name: pa.array([number], pa.int64()) for name, number in numbers.items()})
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) into token files in the new ``folder`` and return their manifest.

    A document is its tokens and ``end_id``; a null or empty text is ``end_id`` alone.
    Rows that repeat a ``doc_id`` are all written, side by side. Rows without ``doc_id``
    come first and can't be looked up. Other columns are not read. An empty table gives an
    empty manifest. Every executor must reach ``folder``, an address that pyarrow can open.

    The manifest has one row per shard: its name, ``documents``, ``ids``, ``id_bytes`` (the size
    of an id), ``first_key``, ``last_key`` and ``ids_before``, the ids in the shards before it. ``tokenizer_file`` is a
    tokenizer's JSON file; the driver reads it and sends it along.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = (documents.select(F.col("doc_id").cast("long").alias("key"), "text")
               .repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first()))
    shards = ordered.mapInArrow(_write_shard(folder, definition, end_id), MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder of token files, in order. There are as many as tasks wrote them, however many documents there are."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
            .withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0))))


def _read_shards(folder: str, shards: list[tuple[str, int, int]]):
    def rows(columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        current, index, ids = None, None, None
        for batch in batches:
            keys, numbers = (batch.column(c).to_numpy() for c in ("doc_id", "shard"))
            changes = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for first, last in zip(changes[:-1], changes[1:]):
                if first == last:
                    continue
                name, before, width = shards[numbers[first]]
                if name != current:
                    with files.open_input_stream(f"{root}/{name}.index") as file:
                        current, index = name, KeyIndex.from_bytes(file.read())
                    ids = files.open_input_file(f"{root}/{name}.ids")
                found, held = ([], [], []), 0
                for key, document, copies in zip(keys[first:last].tolist(), *(part.tolist() for part in index.find(keys[first:last]))):
                    for number in range(document, document + copies):
                        start = int(index.ends[number - 1]) if number else 0
                        stored = ids.read_at(width * (int(index.ends[number]) - start), width * start)
                        tokens = np.frombuffer(stored, f"<u{width}").astype("<u4").tobytes()
                        for column, value in zip(found, (key, before + start, tokens)):
                            column.append(value)
                        held += len(tokens)
                        if held > OUTPUT_BYTES:
                            yield rows(found)
                            found, held = ([], [], []), 0
                yield rows(found)
    return run


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up the documents of ``keys`` (``doc_id``) in the token files of ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it in the whole corpus) and
    ``tokens``, its ids as little-endian unsigned 32-bit integers. A key that several documents carry gives all of them,
    an unknown or null key none, and a repeated key counts once.
    """
    shards = read_manifest(spark, folder).where("first_key IS NOT NULL").orderBy("first_key").collect()
    starts = np.array([s.first_key for s in shards], np.int64)

    # Shards hold ascending ranges of keys: the last one that starts at or before a key is the only one that can hold it.
    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, key.to_numpy(), "right") - 1)
    routed = (keys.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
              .withColumn("shard", shard_of("doc_id")).where("shard >= 0"))
    # A row here stands for a whole document, so the number of tasks follows the shards, not the size of the keys.
    return (routed.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "doc_id")
            .mapInArrow(_read_shards(folder, [(s.shard, s.ids_before, s.id_bytes) for s in shards]), "doc_id long, start long, tokens binary"))
