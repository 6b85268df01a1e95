"""Run one job from the command line and show or save its result.

    python -m lading lading.plans.statements:customer_statements /data/tables
    python -m lading lading.plans.retries:retry_routing /data/tables --param keep_key=false --out /data/out/routes

Parameters are passed as ``name=value`` (integers, ``true``/``false`` and text).  With
``--out`` the result is written as Parquet; otherwise the first rows are printed.
``--explain`` prints the formatted physical plan of the result first.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lading", description="Run one lading job.")
    parser.add_argument("job", help="module:function, for example lading.plans.words:word_count_by_word")
    parser.add_argument("root", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)

    from lading.session import build_session

    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    params = dict((k, _value(v)) for k, _, v in (p.partition("=") for p in args.param))
    spark = build_session(args.master)
    result = job(spark, args.root, **params)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
