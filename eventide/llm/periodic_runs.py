"""Periodic runs in texts: stretches of words that repeat with a period, at least twice.

Runs of short period are read off directly, by comparing the text with itself some words further on.
Longer periods are proposed by string synchronising sets. At scale t, a place belongs to the set when
the least hash among the t-word windows that start in the next t places is that of the first or the
last of them. That depends on the words there alone, so copies of a passage are marked at the same
places, and two places with equal contexts of 2t words propose their distance as a period. Scales
double, each serving periods from 3t to 6t. Windows that have a period of t/3 or less are left out of
the sets, since all their hashes recur at once. Where such a region fills a whole period, it touches
another one of the same short period, and the two together supply the longer periods that the set
omits. Each proposal is extended to both sides as far as the text keeps the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_blocks import mix, span_hashes, text_blocks, word_bounds
from eventide.llm.token_ids import spread
from eventide.session import table_path

FIRST_SCALE = 8
NOWHERE = np.iinfo(np.uint64).max
RUN = "struct<start: long, length: long, period: long>"


class _Windows:
    """Hashes of the windows of 2**k words at every place, and common extensions of two places."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words]
        for k in range(longest.bit_length()):
            last, half = self.levels[-1], 1 << k
            if len(last) <= half:
                break
            factor = mix(np.array([k + 1], np.uint64)) | np.uint64(3)
            self.levels.append(last[:-half] * factor + last[half:])

    def extend(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Words that agree from places a < b on, or before them with ``back``."""
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, size = self.levels[k], 1 << k
            i, j = (a - common - size, b - common - size) if back else (a + common, b + common)
            fits = (i >= 0) & (j < len(level))
            common[fits] += size * (level[i[fits]] == level[j[fits]])
        return common


def _short_periods(words: np.ndarray, below: int) -> list[np.ndarray]:
    """(start, end, period) of the stretches of at least two periods, for each period under a limit."""
    found = []
    for period in range(1, min(below, len(words) // 2 + 1)):
        same = np.flatnonzero(words[:-period] == words[period:])
        if len(same) >= period:
            cuts = np.flatnonzero(np.diff(same) != 1) + 1
            firsts, ends = same[np.concatenate([[0], cuts])], same[np.concatenate([cuts - 1, [-1]])] + 1
            long = ends - firsts >= period
            found.append(np.stack([firsts[long], ends[long] + period, np.full(long.sum(), period)], axis=1))
    return found


def _smallest(runs: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and then period."""
    runs = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _covered(size: int, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(firsts, minlength=size + 1)[:size + 1] - np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(steps)[:size] > 0


def _synchronised(windows: _Windows, size: int, level: int, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place, distance) of synchronising places with equal contexts, a period of this scale apart."""
    scale = 1 << level
    hashes = windows.levels[level][:size - scale + 1].copy()
    hashes[_covered(len(hashes), regions[:, 0], regions[:, 1] - scale + 1)] = NOWHERE
    least = hashes
    for k in range(level):
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    least = np.minimum(least[:-1], hashes[scale:])
    chosen = np.flatnonzero((least != NOWHERE) & ((hashes[:len(least)] == least) | (hashes[scale:] == least)))
    contexts = windows.levels[level + 1][chosen]
    order = np.argsort(contexts, kind="stable")
    contexts, places = contexts[order], chosen[order]
    here, apart, gap = [], [], 1
    left = np.arange(len(places) - 1)
    # Equal contexts lie more than a third of the scale apart, so few of them fit within a period.
    while len(left):
        left = left[left + gap < len(places)]
        distance = places[left + gap] - places[left]
        near = (contexts[left + gap] == contexts[left]) & (distance < 6 * scale)
        left, distance = left[near], distance[near]
        here.append(places[left[distance >= 3 * scale]])
        apart.append(distance[distance >= 3 * scale])
        gap += 1
    return np.concatenate([np.zeros(0, np.int64), *here]), np.concatenate([np.zeros(0, np.int64), *apart])


def _between_regions(windows: _Windows, scale: int, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place, distance) where two regions of equal short period touch or overlap."""
    regions = regions[regions[:, 1] - regions[:, 0] >= 3 * scale]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    one, two = regions[:-1], regions[1:]
    meet = (one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1])
    one, two = one[meet], two[meet]
    longest = np.minimum(one[:, 1] - one[:, 0], two[:, 1] - two[:, 0]) + one[:, 2]
    counts = np.minimum(longest + 1, 6 * scale) - 3 * scale
    periods, ends = spread(np.full(len(counts), 3 * scale), counts), np.repeat(one[:, 1], counts)
    places = ends - periods
    fits = places >= 0
    places, periods, ends = places[fits], periods[fits], ends[fits]
    # A run of two periods agrees for half a period at least on one side of where the regions meet.
    level = windows.levels[scale.bit_length() - 1]
    after = level[places] == level[np.minimum(ends, len(level) - 1)]
    agree = after | (places >= scale) & (level[np.maximum(places - scale, 0)] == level[ends - scale])
    return places[agree], periods[agree]


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, end, smallest period) of every stretch of at least two periods that can't be extended.

    ``words`` holds the word hashes of texts of falling ``sizes``, each closed by a value found nowhere
    else, so that no run leaves its text.
    """
    ends = np.cumsum(sizes + 1)
    longest = int(sizes[0]) if len(sizes) else 0
    windows = _Windows(words, longest)
    runs = _smallest(_short_periods(words, 3 * FIRST_SCALE))
    level = FIRST_SCALE.bit_length() - 1
    while 6 << level <= longest:
        scale = 1 << level
        size = int(ends[np.count_nonzero(sizes >= 6 * scale) - 1])  # texts that can hold such a run
        regions = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] <= size)]
        places, periods = map(np.concatenate, zip(_synchronised(windows, size, level, regions),
                                                  _between_regions(windows, scale, regions), strict=True))
        if len(places):
            firsts = places - windows.extend(places, places + periods, back=True)
            lasts = places + periods + windows.extend(places, places + periods)
            whole = lasts - firsts >= 2 * periods
            runs = _smallest([runs, np.stack([firsts, lasts, periods], axis=1)[whole]])
        level += 1
    return runs


def _block_runs(words: np.ndarray, firsts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and (start, end, period) of each run of a block, places counted over the whole block."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 1]
    kept = sizes[order]
    places = np.cumsum(kept + 1) - kept - 1
    laid = mix(np.arange(int((kept + 1).sum()), dtype=np.uint64) + np.uint64(1 << 60))
    laid[spread(places, kept)] = words[spread(firsts[order], kept)]
    runs = periodic_runs(laid, kept)
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    rank = np.searchsorted(places, runs[:, 0], "right") - 1
    texts = order[rank]
    runs[:, :2] += (firsts[texts] - places[rank])[:, None]
    by_text = np.argsort(texts, kind="stable")
    return texts[by_text], runs[by_text]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Texts of the words that stay, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    sizes = ends[kept] - starts[kept]
    bounds = np.searchsorted(kept, firsts)  # kept words before each text
    last = np.zeros(len(kept), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    padded = np.append(data, np.uint8(32))
    wide = sizes + ~last
    out = padded[spread(starts[kept], wide)]
    filled = np.concatenate([[0], np.cumsum(wide)])
    out[filled[1:][~last] - 1] = 32
    return pa.LargeStringArray.from_buffers(len(firsts) - 1, pa.py_buffer(filled[bounds].astype(np.int64)), pa.py_buffer(out))


def find_runs(docs: DataFrame, min_words: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, runs (start, length, period in words, by start and then period) and text.

    A run has at least ``min_words`` words and two periods, and no neighbouring word continues it.
    The returned text has each run's first period only, its words joined by single spaces. Null and
    empty texts have no runs and become empty. Rows are treated one by one, so repeated rows get equal
    results; other columns play no part. A task needs some 200 bytes for each word of its longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text")):
                starts, ends, firsts = word_bounds(offsets, data)
                texts, runs = _block_runs(span_hashes(data, starts, ends), firsts, min_words)
                dropped = _covered(len(starts), runs[:, 0] + runs[:, 2], runs[:, 1])
                places = [runs[:, 0] - firsts[texts], runs[:, 1] - runs[:, 0], runs[:, 2]]
                lists = pa.ListArray.from_arrays(
                    np.searchsorted(texts, np.arange(len(offsets))).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in places], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(offsets) - 1), lists,
                     _collapsed(data, starts, ends, firsts, dropped).cast(pa.string())], ["key", "runs", "text"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, runs array<{RUN}>, text string")
    return found.select(F.col("key").alias(key), "runs", F.col("text").alias(text))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    period = -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def periodic_runs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every periodic run of at least 12 words in the documents."""
    return run_digests(find_runs(spark.read.parquet(table_path(sf_dir, "documents"))))
