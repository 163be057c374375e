"""Token ids in Arrow files of equal-length sequences that readers map without copying.

A corpus becomes one pair of Arrow IPC files per range of document keys:

* `NAME.tokens.arrow`: column `ids`, a fixed-size list of token ids, and column `mask`,
  a fixed-size list of booleans that is false on the padding at the end of the file.
  Every batch but the last holds the same number of sequences, so sequence `i` is row
  `i % rows` of batch `i // rows`.
* `NAME.documents.arrow`: `key`, `start` (ids before the document in this file) and
  `length` of each document, in key order.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.token_count import byte_alphabet

SEQUENCE = 1024
BATCH = 256
ROWS_PER_FILE = 16_384
LONGEST_SPACE = 10_000
"""Longest run of white space that the rank table's splitter is given; its stack grows with the run."""
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level tokenizers of this family split a text before merging."""

_SPACES = re.compile(r"\s+")


def _has_long_space(text: str) -> bool:
    return len(text) > LONGEST_SPACE and max(map(len, _SPACES.findall(text)), default=0) > LONGEST_SPACE


class Encoder:
    """Encodes whole texts to the ids that a tokenizers definition gives, as bytes.

    A byte-level vocabulary whose ids follow its merge order is run as a rank table,
    which is several times faster. Texts with special strings, with very long white space or
    with characters beyond U+024F, where the two libraries might class a letter
    differently, and all other kinds of definition go through the tokenizers library itself.
    """

    def __init__(self, definition: str, kind: str):
        self.kind = np.dtype(kind)
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranked = None
        parts = json.loads(definition)
        vocabulary, merges = parts["model"].get("vocab"), parts["model"].get("merges")
        splitter = parts["pre_tokenizer"] or {}
        plain = (parts["model"]["type"] == "BPE" and parts["normalizer"] is None
                 and splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
                 and not splitter.get("add_prefix_space") and not parts["model"].get("end_of_word_suffix")
                 and not parts["post_processor"])
        if plain:
            pairs = (m if isinstance(m, list) else m.split(" ") for m in merges)
            if all(vocabulary["".join(pair)] == 256 + i for i, pair in enumerate(pairs)):
                value = {c: b for b, c in byte_alphabet().items()}
                names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
                ranks = {bytes(value[c] for c in t): i for t, i in vocabulary.items() if t not in names}
                self.ranked = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                                special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.ranked and (text.isascii() or max(text) < "\u0250") and not any(
                s in text for s in self.special) and not _has_long_space(text):
            ids = self.ranked.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.kind).tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str, kind: str) -> Encoder:
    return Encoder(definition, kind)


def id_type(vocabulary: int) -> str:
    """The smallest little-endian unsigned type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class TokenWriter:
    """Writes documents one after the other as sequences of equal length."""

    def __init__(self, folder: str, name: str, kind: str, sequence: int = SEQUENCE, batch: int = BATCH):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.sequence, self.size, self.kind = sequence, sequence * batch, np.dtype(kind)
        item = pa.from_numpy_dtype(self.kind)
        self.schema = pa.schema([("ids", pa.list_(item, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.about = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
        self.token_sink = self.files.open_output_stream(f"{root}/{name}.tokens.arrow")
        self.document_sink = self.files.open_output_stream(f"{root}/{name}.documents.arrow")
        self.tokens = pa.ipc.new_file(self.token_sink, self.schema)
        self.documents = pa.ipc.new_file(self.document_sink, self.about)
        self.waiting, self.held, self.start = [], 0, 0

    def write(self, keys: list[int], ids: list[bytes]) -> None:
        """Append documents given as the bytes of their ids."""
        lengths = np.array([len(x) for x in ids], np.int64) // self.kind.itemsize
        starts = self.start + np.cumsum(lengths) - lengths
        self.documents.write_batch(pa.record_batch(
            [pa.array(keys, pa.int64()), pa.array(starts), pa.array(lengths)], schema=self.about))
        self.start += int(lengths.sum())
        self.waiting += ids
        self.held += int(lengths.sum())
        if self.held >= self.size:
            flat = np.frombuffer(b"".join(self.waiting), self.kind)
            whole = len(flat) // self.size * self.size
            for at in range(0, whole, self.size):
                self._batch(flat[at:at + self.size], self.size)
            self.waiting, self.held = [flat[whole:].tobytes()], len(flat) - whole

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.tokens.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (ids, mask)],
            schema=self.schema))

    def close(self) -> int:
        """Write what waits, padded to whole sequences; returns the number of ids."""
        flat = np.frombuffer(b"".join(self.waiting), self.kind)
        if len(flat):
            self._batch(np.pad(flat, (0, -len(flat) % self.sequence)), len(flat))
        for x in (self.tokens, self.documents, self.token_sink, self.document_sink):
            x.close()
        return self.start


class TokenFile:
    """Random access to the sequences and documents of one pair of files."""

    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        paths = [f"{root}/{name}.{part}.arrow" for part in ("tokens", "documents")]
        local = isinstance(files, fs.LocalFileSystem)
        self.tokens, self.documents = (
            pa.ipc.open_file(pa.memory_map(p) if local else files.open_input_file(p)) for p in paths)
        self.rows = self.tokens.get_batch(0).num_rows if self.tokens.num_record_batches else 1
        self.length = self.tokens.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence `i`; on a local disk the ids are a view of the mapped file."""
        batch, row = self.tokens.get_batch(i // self.rows), i % self.rows
        ids, mask = (batch.column(c).slice(row, 1).flatten() for c in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def batches(self) -> Iterator[np.ndarray]:
        """All real ids, a batch at a time."""
        for i in range(self.tokens.num_record_batches):
            batch = self.tokens.get_batch(i)
            ids, mask = batch.column(0).flatten(), batch.column(1).flatten()
            yield ids.to_numpy()[:mask.true_count]

    def each_document(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, start and ids of every document, in order."""
        source, held, at = self.batches(), np.zeros(0, np.uint16), 0
        for i in range(self.documents.num_record_batches):
            for row in self.documents.get_batch(i).to_pylist():
                parts, missing = [held[at:at + row["length"]]], row["length"] - (len(held) - at)
                at += row["length"]
                while missing > 0:
                    held = next(source)
                    parts.append(held[:missing])
                    at, missing = missing, missing - len(held)
                yield row["key"], row["start"], parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(texts: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text", rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Encode whole texts and write them in key order, each followed by `end_id`.

    Returns the list of files (`part`, `name`, `tokens`) in key order, already written.
    Each attempt of a task writes under a name of its own and only names of finished
    attempts are listed, so a lost executor leaves at most an unlisted file. `folder`
    is a URI that all executors reach. A null text counts as empty; rows with a null
    key come first; repeated keys are all written.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = id_type(max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1))
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value, kind), np.array([end_id], kind).tobytes()
        part, out = TaskContext.get().partitionId(), None
        for batch in batches:
            if not out:
                name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
                out = TokenWriter(folder, name, kind)
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                out.write(rows.column(0).to_pylist(),
                          [encoder.encode(t or "") + end for t in rows.column(1).to_pylist()])
        if out:
            yield pa.record_batch([pa.array([part], pa.int64()), pa.array([name]),
                                   pa.array([out.close()], pa.int64())], ["part", "name", "tokens"])

    files = max(1, -(-texts.count() // rows_per_file))
    return (texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .repartitionByRange(files, "key").sortWithinPartitions("key", "text")
            .mapInArrow(write, "part long, name string, tokens long").checkpoint())


def read_documents(files: DataFrame, folder: str, summary: Callable[[np.ndarray], int]) -> DataFrame:
    """Read listed files back: `key`, `start` in the whole corpus, `n_tokens`, `summary` of the ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(key, before + start, len(ids), summary(ids))
                        for key, start, ids in TokenFile(folder, name).each_document()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      ["key", "start", "n_tokens", "summary"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return (listed.repartition(max(1, files.count()), "name")
            .mapInArrow(read, "key long, start long, n_tokens long, summary long"))


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
