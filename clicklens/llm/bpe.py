"""Byte-pair encoding that reuses the tokens of passages which texts share.

Texts are cut into chunks where a rolling hash over the last bytes hits a
fixed pattern, so equal passages give equal chunks wherever they stand. A
task encodes each distinct chunk once and remembers its tokens. Tokens
around a chunk boundary may differ from those of the whole text; they are
repaired by encoding the stretch between the nearest points at which the
vocabulary's split pattern always starts a new piece, and by checking that
the chunks' tokens also begin and end there. If they don't, the text is
encoded as a whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicklens.llm.text import slices

#: File with the byte sequences of the vocabulary and their ranks, and its special tokens.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
#: The pattern that splits a text into the pieces which are merged separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern, which would run out of stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
#: Bytes that a boundary depends on, and the mean length of a chunk.
WINDOW = 16
CHUNK_BYTES = 1024
#: Chunks remembered at least and, twice that, at most.
REMEMBERED = 4_000

_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(0xD6E8FEB86659FD93)
_GRAPH = np.zeros(256, dtype=bool)
_GRAPH[33:127] = True


def load_encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def chunk_bounds(data: np.ndarray) -> np.ndarray:
    """Positions at which chunks begin, by a hash of the ``WINDOW`` bytes before; never inside a character."""
    rolled, width = _GEAR[data], 1
    while width < WINDOW:
        longer = rolled * np.uint64(31 ** width % 2 ** 64)
        longer[width:] += rolled[:-width]
        rolled, width = longer, 2 * width
    hit = (rolled >> np.uint64(40)) % np.uint64(CHUNK_BYTES) == 0
    hit[:WINDOW - 1] = False
    hit[:-1] &= (data[1:] & 0xC0) != 0x80
    hit[-1:] = False
    return np.flatnonzero(hit) + 1


class ReusingEncoder:
    """Encodes texts exactly as the vocabulary does, each distinct chunk once."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        # Takes a text as a single piece.
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", special_tokens={},
                                       mergeable_ranks={encoding.decode_single_token_bytes(t): t for t in range(encoding.n_vocab)
                                                        if t not in SPECIAL.values()})
        self.lengths = np.zeros(encoding.n_vocab, dtype=np.int64)
        for token in range(encoding.n_vocab):
            self.lengths[token] = len(encoding.decode_single_token_bytes(token))
        self.recent: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.older: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def plain(self, text: bytes) -> np.ndarray:
        """Tokens of a text by itself.

        Of white space before a word, the pattern makes all but the last
        character one piece; at the end of a text or before a special token,
        all of it.
        """
        text, tokens, done = text.decode("utf-8"), [], 0
        for space in LONG_SPACE.finditer(text):
            last = space.end() == len(text) or text.startswith(tuple(SPECIAL), space.end())
            end = space.end() if last else space.end() - 1
            tokens += self.encoding.encode(text[done:space.start()], allowed_special="all")
            tokens += self.whole.encode(text[space.start():end])
            done = end
        return np.array(tokens + self.encoding.encode(text[done:], allowed_special="all"), dtype=np.int32)

    def chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a chunk and where each begins."""
        known = self.recent.get(text)
        if known is None:
            known = self.older.get(text)
            if known is None:
                tokens = self.plain(text)
                known = tokens, np.concatenate(([0], np.cumsum(self.lengths[tokens]))).astype(np.int32)
            if len(self.recent) >= REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[text] = known
        return known

    def encode(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        joins = chunk_bounds(data) if len(data) > WINDOW else np.zeros(0, dtype=np.int64)
        if not len(joins):
            return self.chunk(text)[0]
        # A space between two visible ASCII characters always starts a piece, whatever else the text holds.
        safe = np.flatnonzero((data[1:-1] == 32) & _GRAPH[data[:-2]] & _GRAPH[data[2:]]) + 1
        safe = np.concatenate(([0], safe, [len(data)]))
        left = safe[np.searchsorted(safe, joins, side="right") - 1]
        right = safe[np.searchsorted(safe, joins, side="left")]
        bounds = [0, *joins.tolist(), len(data)]
        out, done = [], 0
        for k in range(len(bounds) - 1):
            begin, end = bounds[k], bounds[k + 1]
            upto = int(left[k]) if k < len(joins) else end
            if upto > done:  # the chunk's own part, from the repair before it to the one after it
                tokens, starts = self.chunk(text[begin:end])
                a, b = np.searchsorted(starts, (done - begin, upto - begin))
                if starts[a] != done - begin or starts[b] != upto - begin:
                    return self.plain(text)
                out.append(tokens[a:b])
                done = upto
            if k < len(joins) and right[k] > done:
                out.append(self.plain(text[done:right[k]]))
                done = int(right[k])
        return np.concatenate(out)


def _tokenizer_dir(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def encode(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, token_ids)`` of every row's whole text; a NULL or empty text has no tokens.

    The folder of tokenizer files defaults to ``TOKENIZER_DIR`` of the Python
    process that encodes; all executors need the files under that path.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ReusingEncoder(load_encoding(_tokenizer_dir(tokenizer_dir)))
            for part in slices(batch.column(1)):
                found = [encoder.encode(part.data[a:b]) for a, b in zip(part.offsets[:-1], part.offsets[1:])]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(part.first, part.rows), tokens], names=["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_partition, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; special tokens stay in the text."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = None
        for batch in batches:
            encoding = encoding or load_encoding(_tokenizer_dir(tokenizer_dir))
            texts = [encoding.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                     for ids in batch.column("token_ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(per_partition, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
