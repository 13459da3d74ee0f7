"""Byte-pair encoding and decoding of whole documents with chunk reuse.

A rolling hash of the last 16 bytes cuts each text into chunks, so a passage
found in several documents gives the same chunks wherever it stands. A chunk
is encoded the first time a worker meets it and looked up afterwards. What a
cut may have split, from the last space of one chunk to the first space of
the next, is joined and encoded anew, over further chunks if need be, until
both ends lie where the tokenizer itself would split. The ids are therefore
exactly those of encoding the whole text at once.

The tokenizer must be byte-level with the usual split pattern, in which a
piece never runs on into white space that follows it; special tokens must
hold no spaces.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewbooks.llm.texts import BYTE_CODES, add_text_columns, list_array

ROLL = 16
CUT_BITS = 9  # one cut in 512 bytes on average
#: The split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Anything but Latin text with usual punctuation, where libraries may class characters differently.
UNCOMMON = re.compile("[^\t\n\r -~\u00a1-\u024f\u2010-\u2027\u20ac]")
_CODES = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def read_spec(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent along
    with the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cuts(data: bytes) -> list[int]:
    """Where the rolling hash cuts ``data``."""
    if len(data) <= ROLL:
        return []
    h, step, base = _CODES[np.frombuffer(data, np.uint8)], 1, np.uint32(0x9E3779B1)
    while step < ROLL:
        h = h[:-step] * base + h[step:]
        step, base = step * 2, np.uint32(int(base) ** 2 % 2**32)
    return (np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + ROLL).tolist()


def closed(piece: bytes) -> bool:
    """Whether the tokenizer always splits after ``piece`` when a space
    follows: it ends in something other than white space."""
    if not piece:
        return False
    if piece[-1] < 128:
        return not piece[-1:].isspace() and not 28 <= piece[-1] <= 31
    return not piece[-4:].decode("utf-8", "ignore")[-1:].isspace()


class ChunkEncoder:
    """Encodes texts to 32-bit ids, remembering the chunks it has met.

    The memory is bounded; forgetting only costs encoding again. Text in
    common characters goes through tiktoken with ranks made from the same
    tokenizer file: as every id's own text encodes to that id alone, merging
    by rank and merging by rule give the same ids. Anything else, such as a
    special token's text, goes through the tokenizers library.
    """

    def __init__(self, spec: str, max_chunks: int = 12_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {t["id"] for t in json.loads(spec)["added_tokens"]}
        ranks = {b: i for i, b in enumerate(id_bytes(spec)) if i not in added}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.max_chunks = max_chunks
        self.chunks: dict[bytes, tuple[int, int, bytes] | None] = {}

    def ids(self, text: bytes) -> bytes:
        """Ids of ``text`` encoded at once."""
        s = text.decode("utf-8")
        if UNCOMMON.search(s) or any(t in s for t in self.special):
            return array("i", self.tokenizer.encode(s, add_special_tokens=False).ids).tobytes()
        return array("i", self.fast.encode_ordinary(s)).tobytes()

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes] | None:
        """The first and last space at which the tokenizer always splits, and
        the ids between them; None if there are no two such spaces."""
        i, j = chunk.find(b" ", 1), chunk.rfind(b" ")
        if i < 0 or j <= i or not closed(chunk[:i]) or not closed(chunk[:j]):
            return None
        return i, j, self.ids(chunk[i:j])

    def encode(self, text: bytes) -> bytes:
        out, between, lo = [], b"", 0
        for hi in [*cuts(text), len(text)]:
            chunk, lo = text[lo:hi], hi
            if chunk in self.chunks:
                known = self.chunks[chunk]
            else:
                if len(self.chunks) >= self.max_chunks:
                    self.chunks.clear()
                known = self._chunk(chunk)
                if len(chunk) < 4096:
                    self.chunks[chunk] = known
            if known:
                i, j, ids = known
                out += [self.ids(between + chunk[:i]), ids]
                between = chunk[j:]
            else:
                between += chunk
        out.append(self.ids(between))
        return b"".join(out)


_encoders: dict[int, ChunkEncoder] = {}


def encoder(spec: str) -> ChunkEncoder:
    """This worker's encoder, kept from task to task."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(spec)
    return _encoders[key]


def id_bytes(spec: str) -> list[bytes]:
    """The bytes that each id stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes shown as themselves
    of = {chr(b): b for b in plain}
    of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    d = json.loads(spec)
    table = [b""] * (1 + max([*d["model"]["vocab"].values(), *(t["id"] for t in d["added_tokens"])]))
    for token, i in d["model"]["vocab"].items():
        table[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
    for t in d["added_tokens"]:
        table[t["id"]] = t["content"].encode()
    return table


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of int) to every row of ``docs``, and with
    ``decode`` also ``decoded``, the text that the ids give back.

    A null or empty text has no ids and decodes to an empty text. ``keep``
    names the columns to carry along, all by default; columns of ``docs``
    called ``ids`` or ``decoded`` are replaced.
    """
    spec = read_spec(tokenizer)

    def make():
        enc = encoder(spec)
        table = id_bytes(spec) if decode else []

        def work(texts):
            ids = [np.frombuffer(enc.encode(t) if t else b"", np.int32) for t in texts]
            out = [list_array(np.concatenate(ids), [len(i) for i in ids])]
            if decode:
                back = [b"".join([table[i] for i in doc.tolist()]) for doc in ids]
                out.append(pa.array([b.decode("utf-8", "replace") for b in back], pa.string()))
            return out

        return work

    return add_text_columns(docs, make, "ids array<int>" + ", decoded string" * decode, keep)
