"""Token ids of Arrow text columns.

The tokenizers that this module serves never join a word to the white space or the punctuation
after it. A text is thus a sequence of such units, and each distinct unit is encoded once. That
gives the same ids as encoding whole texts, at a fraction of the cost. Added tokens such as
``<|endoftext|>`` are found before words are, so no unit ends inside one.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventide.llm.text_blocks import IS_SPACE, span_hashes, text_blocks

MAX_KNOWN = 1_000_000
RUN_UNITS = 32  # units encoded as one text; longer texts cost more for each unit
IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, which travels to the tasks, so only the caller needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the runs that start at ``firsts`` and hold ``sizes`` items, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + sizes, sizes)


def _added_tokens(definition: str) -> list[bytes] | None:
    """The tokens that the tokenizer takes from a text as written; None if it has others, whose
    place depends on the text around them or on its normal form."""
    added = json.loads(definition).get("added_tokens") or []
    if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
        return None
    return [t["content"].encode() for t in added if t["content"]]


def _unit_starts(offsets: np.ndarray, data: np.ndarray, added: list[bytes] | None) -> np.ndarray:
    """First bytes of units: each text's start, white space after a word, punctuation after a
    letter, but none inside an added token. With ``added`` None each text is one unit."""
    if added is None:
        return offsets[:-1][np.diff(offsets) > 0]
    space = IS_SPACE[data]
    opens = np.zeros(len(data), bool)
    opens[1:] = space[1:] & ~space[:-1]
    # Wide white space belongs to the white space that follows: don't cut after such characters.
    opens[2:] &= data[:-2] != 0xC2
    opens[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    opens[1:] |= IS_PUNCTUATION[data[1:]] & IS_LETTER[data[:-1]]
    raw = data.tobytes()
    for token in added:
        at = raw.find(token)
        while at >= 0:
            opens[at + 1:at + len(token)] = False
            at = raw.find(token, at + 1)
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


class TextEncoder:
    """Encodes text columns block by block and remembers the units that it has met."""

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = _added_tokens(definition)
        self.separator = self.added[-1].decode() if self.added else None
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.firsts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units and the number of each one's.

        An added token separates the units, so that one call encodes many of them: what it parts is
        encoded piece by piece. Should a unit hold that token itself, each unit gets a call."""
        if self.added:
            texts = [self.separator.join(units[k:k + RUN_UNITS]) for k in range(0, len(units), RUN_UNITS)]
            mark = self.tokenizer.token_to_id(self.separator)
            ids = np.concatenate([np.array([*x.ids, mark], np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            ends = np.flatnonzero(ids == mark)
            if len(ends) == len(units):
                return ids[ids != mark], np.diff(ends, prepend=-1) - 1
        found = [x.ids for x in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum())), sizes

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        ids, sizes = self._encode(units)
        firsts = np.cumsum(sizes) - sizes + len(self.ids)
        order = np.argsort(both := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = both[order]
        self.firsts = np.concatenate([self.firsts, firsts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, offsets of its texts, ids), each text closed by the end id.

        Null texts count as empty."""
        for first, offsets, data in text_blocks(column):
            starts = _unit_starts(offsets, data, self.added)
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            hashes, example, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > MAX_KNOWN:
                self._forget()
            new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
            if len(new):
                raw = data.tobytes()
                self._learn(hashes[new], [raw[starts[i]:ends[i]].decode() for i in example[new]])
            place = np.searchsorted(self.hashes, hashes)[unit]
            sizes = self.sizes[place]
            before = np.concatenate([[0], np.cumsum(sizes)])
            texts = before[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
            out = np.full(texts[-1], self.end_id, np.int32)
            inside = np.ones(len(out), bool)
            inside[texts[1:] - 1] = False
            out[inside] = self.ids[spread(self.firsts[place], sizes)]
            yield first, texts, out


@lru_cache(maxsize=1)
def encoder_of(definition: str, end_id: int) -> TextEncoder:
    """The worker's encoder, which Spark's next task in the same process finds with all that it has learned."""
    return TextEncoder(definition, end_id)


def with_checksums(rows: DataFrame, ids: str, name: str = "ids_crc32") -> DataFrame:
    """Replace the column of id lists by the CRC-32 of the ids as little-endian 32-bit numbers."""
    others = [c for c in rows.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(sums, pa.int64())], [*others, name])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(run, f"{schema}, `{name}` bigint")
