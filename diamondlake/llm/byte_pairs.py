"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

A text is cut by the split pattern and each piece is encoded on its own. The
bytes of a piece are mapped to the Latin-1 characters of the same number, so
that an Aho-Corasick automaton over the vocabulary finds the longest token at
each place. The encoder walks from longest match to longest match. Where two
neighbours would not survive as they are when their bytes are merged by rank,
it tries the next shorter token or goes back one token. Which neighbours are
compatible is remembered, so a piece takes time in proportion to its length and
gets exactly the tokens that merging by rank gives.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import whole

#: How texts are cut before merging, for the rank files this module reads.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts of ASCII characters alone, which the standard library cuts faster.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose tokens a worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Documents that leave a worker at a time.
OUTPUT_DOCS = 256


def read_ranks(path: str | None = None) -> bytes:
    """The rank file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class Codec(dict):
    """Tokens by piece, worked out when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.beginnings: dict[int, int | None] = {}
        self.cut_any = regex.compile(SPLIT_PATTERN).findall
        self.cut_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall

    def cut(self, text: str) -> list[str]:
        return self.cut_ascii(text) if text.isascii() else self.cut_any(text)

    def merged(self, data: bytes) -> list[bytes]:
        """Merge by rank, step by step. For short strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ids):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        found = self.compatible.get((left, right))
        if found is None:
            a, b = self.tokens[left], self.tokens[right]
            found = self.compatible[left, right] = self.merged(a + b) == [a, b]
        return found

    def shorter(self, token: int) -> int | None:
        """The longest token that the given one begins with, other than itself."""
        if token not in self.beginnings:
            data = self.tokens[token]
            self.beginnings[token] = next((self.ids[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ids), None)
        return self.beginnings[token]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ids:
            found = (self.ids[data],)
        else:
            found = self.walk(data.decode("latin-1"))
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = found
        return found

    def walk(self, piece: str) -> tuple[int, ...]:
        longest: list = [None] * len(piece)
        for end, (size, token) in self.automaton.iter(piece):  # in order of their ends: the last one at a place is the longest
            longest[end - size + 1] = token
        path: list[int] = []
        at, token, dead = 0, longest[0], set()  # dead: places from which no way leads on
        while at < len(piece):
            while token is not None:
                end = at + len(self.tokens[token])
                if end not in dead and (not path or self.fits(path[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= len(self.tokens[token])
                continue
            path.append(token)
            at = end
            token = longest[at] if at < len(piece) else None
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.cut(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_codecs: dict[int, Codec] = {}


def codec(ranks: bytes) -> Codec:
    """The codec of this process for a rank file."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     ranks: bytes | None = None) -> DataFrame:
    """One row per document: its id, ``token_ids`` and ``decoded``, the bytes that the ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())  # a vocabulary: under 1 MB
    rows = docs.select(F.col(doc_id).alias("id"), whole(text).alias("text"))

    def encode(batches):
        own = codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, OUTPUT_DOCS):
                some = batch.slice(at, OUTPUT_DOCS)
                ids = [own.encode(text) for text in some.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), pa.binary())],
                    [doc_id, "token_ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{doc_id}` {kind}, token_ids array<int>, decoded binary")
