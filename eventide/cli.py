"""Command-line runner: ``python -m eventide.cli JOB --input DIR --output DIR``.

Runs one batch job over the tables in ``--input`` and writes its result as parquet to
``--output`` (replacing it). ``python -m eventide.cli --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import activity, app_events, audience, changes, shop, streams, traffic, words

MODULES = (app_events, audience, traffic, shop, words, activity, changes, streams)


def jobs() -> dict:
    """Every ``*_job`` function of the plan modules that takes ``(spark, base)``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                params = list(inspect.signature(fn).parameters.values())
                required = [p for p in params if p.default is inspect.Parameter.empty]
                if len(required) == 2:
                    found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder holding the input tables")
    parser.add_argument("--output", help="folder receiving the result as parquet")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    table[args.job](spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
