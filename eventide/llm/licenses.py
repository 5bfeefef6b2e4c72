"""Licences of files, found in their text or inherited from the nearest directory with one.

Each line, each paragraph and the whole of a file are compared with licence texts and notices by
the cosine of their sparse TF-IDF vectors. Directories take the licence of their licence file. A
file that names no licence gets that of the closest directory above it, found by joins on
directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import license_texts
from eventide.llm.text_blocks import LOWER, span_hashes, text_blocks, word_bounds
from eventide.session import materialize

LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
LEAST_KNOWN = 0.2  # share of a segment's weight in words that some notice holds

WORD_BYTES = np.full(256, 32, np.uint8)  # all but letters and digits count as white space
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]


def _frequency(counts: np.ndarray) -> np.ndarray:
    """Weight of a word that comes so often: each further time adds less."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


class _Notices:
    """TF-IDF vectors of the notices, by hashed word."""

    def __init__(self, notices: dict[str, list[str]]):
        pairs = [(name, Counter(re.findall(r"[a-z0-9]+", text.lower()))) for name, texts in notices.items() for text in texts]
        self.names = [name for name, _ in pairs]
        seen_in = Counter(w for _, words in pairs for w in words)
        raw = [w.encode() for w in seen_in]
        ends = np.cumsum([len(w) for w in raw])
        hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends)
        order = np.argsort(hashes)
        self.unseen = math.log(1 + len(pairs)) + 1
        words = [list(seen_in)[i] for i in order]
        self.words = hashes[order]
        # The last place stands for all words that no notice holds.
        self.idf = np.array([math.log((1 + len(pairs)) / (1 + seen_in[w])) + 1 for w in words] + [self.unseen])
        vectors = _frequency(np.array([[counts[w] for w in words] + [0] for _, counts in pairs])) * self.idf
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T

    def best(self, hashes: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[tuple[int, float, str]]:
        """(segment, cosine, name) for segments of words that come close enough to a notice."""
        place = np.searchsorted(self.words, hashes)
        place[place < len(self.words)] = np.where(self.words[place[place < len(self.words)]] == hashes[place < len(self.words)],
                                                  place[place < len(self.words)], len(self.words))
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            return
        # Most segments are made of words that no notice holds. Those with little else need no closer look.
        weight = np.add.reduceat(self.idf[place] ** 2, bounds[filled])
        known = np.add.reduceat((place < len(self.words)) * self.idf[place] ** 2, bounds[filled])
        for segment in filled[known >= LEAST_KNOWN * weight]:
            at = slice(bounds[segment], bounds[segment + 1])
            _, firsts, counts = np.unique(hashes[at], return_index=True, return_counts=True)
            vector = _frequency(counts) * self.idf[place[at][firsts]]
            cosines = vector @ self.vectors[place[at][firsts]] / np.linalg.norm(vector)
            top = int(cosines.argmax())
            if cosines[top] >= least and np.count_nonzero(self.vectors[place[at][firsts], top]) > 1:  # one word names no licence
                yield int(segment), float(cosines[top]), self.names[top]


def _segments(offsets: np.ndarray, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Starts of the lines, then of the paragraphs, then of the texts themselves.

    A line without a word ends a paragraph, also one that holds the mark of a comment."""
    newline = np.flatnonzero(data == 10)
    blank = newline[1:][np.diff(np.searchsorted(starts, newline)) == 0]
    for cuts in (newline, blank, offsets[:0]):
        yield np.union1d(cuts, offsets)


def _reader(notices: dict[str, list[str]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = _Notices(notices)
        for batch in batches:
            names: list[str | None] = [None] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            for first, offsets, data in text_blocks(batch.column("text")):
                clean = WORD_BYTES[LOWER[data]]
                starts, ends, _ = word_bounds(offsets, clean)
                hashes = span_hashes(clean, starts, ends)
                for cuts in _segments(offsets, data, starts):
                    for segment, score, name in vectors.best(hashes, np.searchsorted(starts, cuts), least):
                        row = first + int(np.searchsorted(offsets, cuts[segment], "right")) - 1
                        if score > scores[row]:
                            scores[row], names[row] = score, name
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("path"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["key", "path", "license", "similarity"])

    return run


def find_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.6, key: str = "doc_id",
                  path: str = "path", text: str = "text") -> DataFrame:
    """Per row: key, path, license, similarity, origin (``own``, ``inherited`` or null), directory.

    ``notices`` are texts by licence name, by default those of ``license_texts``.
    ``directory`` is where an inherited licence comes from. Files with several notices get the
    closest match. Null and empty texts can only inherit; null paths can't. If a directory has
    several licence files, the closest match counts, then the first name. Repeated rows are kept.
    """
    rows = files.select(F.col(key).cast("long").alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    found = rows.mapInArrow(_reader(notices or license_texts.notices(), least), "key long, path string, license string, similarity double")
    found = materialize(found.withColumn("directory", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)))
    holders = (found.where(F.col("license").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
               .groupBy("directory").agg(F.max(F.struct("similarity", "license")).alias("held"))
               .select(F.col("directory").alias("above"), "held.license", "held.similarity"))
    parts = F.split("directory", "/")  # a directory ends with a slash, so its last part is empty
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    directories = found.where("license is null and directory is not null").select("directory").distinct()
    nearest = (directories.select("directory", F.explode(above).alias("above")).join(holders, "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "license", "similarity")).alias("from")))
    joined = found.join(nearest, "directory", "left")
    own = F.col("license").isNotNull()
    return joined.select(
        F.col("key").alias(key), F.col("path").alias(path), F.coalesce("license", "from.license").alias("license"),
        F.when(own, F.col("similarity")).otherwise(F.col("from.similarity")).alias("similarity"),
        F.when(own, "own").when(F.col("from").isNotNull(), "inherited").alias("origin"),
        F.when(~own, F.col("from.above")).alias("directory"))
