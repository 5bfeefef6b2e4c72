"""Consecutive-event patterns over a stream, in event-time order per key.

Events of a key arrive out of time order, so each key's events are held in state until the
watermark passes them, then released in (time, seq) order and paired with the previously
released event. Only the last released event and the held events stay in state; an
event-time timeout releases a quiet key's events and clears its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUT = "user_id string, first_seq long, second_seq long, first_time long, second_time long"
STATE = "times array<long>, seqs array<long>, hits array<boolean>, last_time long, last_seq long, last_hit boolean"


def consecutive_failures_stream(events: DataFrame, key: str = "user_id", within_s: int = 3,
                                inclusive: bool = False, delay: str = "0 seconds") -> DataFrame:
    """Adjacent failed logins of one key less than ``within_s`` seconds apart (at most, with
    ``inclusive``), from a stream of ``seq, user_id, result, time`` (epoch seconds)."""

    def close_enough(gap: int) -> bool:
        return gap <= within_s if inclusive else gap < within_s

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            times, seqs, hits, lt, ls, lh = state.get
            held = list(zip(times or [], seqs or [], hits or []))
            last = (lt, ls, lh) if ls is not None else None
        else:
            held, last = [], None
        if not state.hasTimedOut:
            for pdf in chunks:
                held.extend(zip(pdf["time"].tolist(), pdf["seq"].tolist(), pdf["_hit"].tolist()))
        held.sort(key=lambda e: (e[0], e[1]))
        wm = state.getCurrentWatermarkMs()
        release_all = state.hasTimedOut
        out, keep = [], []
        for e in held:
            if release_all or e[0] * 1000 <= wm:
                if last is not None and last[2] and e[2] and close_enough(e[0] - last[0]):
                    out.append((k[0], last[1], e[1], last[0], e[0]))
                last = e
            else:
                keep.append(e)
        if state.hasTimedOut:
            state.remove()
        else:
            state.update(([e[0] for e in keep], [e[1] for e in keep], [e[2] for e in keep],
                          last[0] if last else None, last[1] if last else None, last[2] if last else None))
            horizon = max([e[0] for e in keep] + ([last[0]] if last else [])) * 1000 + within_s * 1000 + 1
            state.setTimeoutTimestamp(max(horizon, wm + 1))
        yield pd.DataFrame(out, columns=["user_id", "first_seq", "second_seq", "first_time", "second_time"])

    timed = (events.withColumn("_hit", F.coalesce(F.col("result") == "failure", F.lit(False)))
             .withColumn("_ts", F.timestamp_seconds("time")).withWatermark("_ts", delay))
    return timed.select(key, "seq", "time", "_hit", "_ts").groupBy(key).applyInPandasWithState(
        step, OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
