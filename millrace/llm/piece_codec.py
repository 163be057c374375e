"""SentencePiece encoding that says which bytes of the original text each piece came from."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

MEMO_CHUNKS = 300_000
SPACE = "▁"
_BYTE, _UNKNOWN = 6, 2


class CharacterMap:
    """The compiled map of a model's normaliser: replacements for the longest matching prefix.

    The map is a double-array trie over UTF-8 bytes, followed by the replacement strings
    that its leaves point to, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size:]
        self.memo: dict[bytes, tuple[int, bytes] | None] = {}

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of `data[at:]` and its replacement."""
        found, node = None, self._offset(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[i]:
                break
            leaf = self.units[node] >> 8 & 1
            node ^= self._offset(self.units[node])
            if leaf:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])]


class PieceCodec:
    """Encodes texts to piece ids with byte spans, and decodes ids, as the library does."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = model_pb2.ModelProto.FromString(model)
        self.spec = model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.sizes = np.array([1 if kind == _BYTE else len(p.encode()) for p, kind in zip(pieces, self.kinds)],
                              np.int32)
        self.unknown = self.kinds.index(_UNKNOWN)
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces) or any(k == 4 for k in self.kinds)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+") if not crossing and not self.suffix else None
        core = proto.normalizer_spec
        core.precompiled_charsmap = b""
        core.add_dummy_prefix = core.remove_extra_whitespaces = False
        core.escape_whitespaces = True
        self.core = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.memo: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int32)
        if not self.map.units and not self.spec.remove_extra_whitespaces and not self.suffix:
            values = np.frombuffer(data, np.uint8)
            place = np.arange(len(data) + 1, dtype=np.int32)
            place = np.repeat(place, np.append(np.where(values == 32, 3, 1), 1))
            start = self.spec.add_dummy_prefix
            return (SPACE if start else "") + text.replace(" ", SPACE), (
                np.concatenate([np.zeros(3, np.int32), place]) if start else place)
        return self._mapped(data)

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        steps, at = [], 0
        while at < len(data):
            found = self.map.longest(data, at) if self.map.units else None
            if not found:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                found = size, data[at:at + size]
            steps.append((at, found[1]))
            at += found[0]
        end, trim = len(data), self.spec.remove_extra_whitespaces
        if trim:
            first = next((i for i, (_, new) in enumerate(steps) if new.strip(b" ")), len(steps))
            steps = steps[first:]
            if not steps:
                return "", np.full(1, end, np.int32)
        out, places, spaced = [], [], trim
        if self.spec.add_dummy_prefix and not self.suffix:
            out.append(SPACE.encode())
            places += [steps[0][0]] * 3
            spaced = trim
        for at, new in steps:
            if spaced:
                new = new.lstrip(b" ")
            if new:
                mapped = new.replace(b" ", SPACE.encode())
                out.append(mapped)
                places += [at] * len(mapped)
                spaced = trim and new.endswith(b" ")
        joined = b"".join(out)
        while trim and joined.endswith(SPACE.encode()):
            joined, end = joined[:-3], places[len(joined) - 3]
        places = places[:len(joined)]
        if self.spec.add_dummy_prefix and self.suffix:
            joined, places = joined + SPACE.encode(), places + [end] * 3
        return joined.decode(), np.array([*places, end], np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a whole text, and the first and past-the-last original byte of each piece."""
        normal, place = self.normalise(text)
        found, memo = [], self.memo
        for chunk in self.chunks.findall(normal) if self.chunks else [normal]:
            ids = memo.get(chunk)
            if ids is None:
                if len(memo) >= MEMO_CHUNKS:
                    memo.clear()
                ids = memo[chunk] = array("i", self.core.encode(chunk)).tobytes()
            found.append(ids)
        ids = np.frombuffer(b"".join(found), np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([len(p.encode()) for p in self.core.encode(normal, out_type=str)], np.int32)
        ends = np.cumsum(sizes)
        return ids, place[ends - sizes], place[ends]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(texts: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and decode them again: `key`, `ids`, `starts`, `ends`, `decoded`.

    `starts` and `ends` are byte offsets into the UTF-8 text. A null or empty text gives
    empty lists and an empty string; repeated rows are encoded alike; other columns are
    ignored. The model file is read on the driver.
    """
    with open(model_file, "rb") as f:
        shared = texts.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                cuts = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(c), pa.int32()))
                         for c in zip(*found)]
                decoded = pa.array([codec.decode(f[0].tolist()) for f in found], pa.string())
                yield pa.record_batch([part.column(0), *lists, decoded],
                                      [key, "ids", "starts", "ends", "decoded"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(F.col(key), F.col(text)).mapInArrow(
        encode, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")
