"""Command line: run one job of the catalog over a data folder.

    python -m cardpulse JOB ROOT [--out PATH] [--param NAME=VALUE ...] [--master URL]

Without --out the first rows are printed; with it the result is written as
Parquet. Parameter values are read as integers when they look like one.
"""

from __future__ import annotations

import argparse
import inspect

from cardpulse.plans import catalog
from cardpulse.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(catalog).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == catalog.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def _value(text: str):
    if text.lstrip("-").isdigit():
        return int(text)
    if "," in text and all(p.strip().lstrip("-").isdigit() for p in text.split(",")):
        return [int(p) for p in text.split(",")]
    return text


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="cardpulse", description="Run one cardpulse job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE, e.g. year=2016")
    parser.add_argument("--master", help="Spark master URL (clusters usually set it for you)")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"cardpulse-{args.job}", args.master)
    df = jobs[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
