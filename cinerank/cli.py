"""Run one job from the command line and write its result as Parquet.

    python -m cinerank popular_items /data/recsys /out/popular --param m=25
    python -m cinerank batch_refresh /data/recsys /out/stats --master 'local[8]'

Jobs are the ``(spark, folder)`` functions of :mod:`cinerank.plans`; ``--param key=value`` passes
keyword arguments (integers and decimals are converted).
"""

from __future__ import annotations

import argparse
import inspect

from cinerank.plans import (catalog_jobs, change_jobs, feed_jobs, model_jobs, poster_jobs, publish_jobs,
                            serving_jobs)
from cinerank.session import build_session

_MODULES = [catalog_jobs, change_jobs, feed_jobs, model_jobs, poster_jobs, publish_jobs, serving_jobs]


def jobs() -> dict:
    """Every public job function, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinerank", description="Run a cinerank job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"cinerank-{args.job}", master=args.master)
    result = jobs()[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output)
