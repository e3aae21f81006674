"""Run one job over a tables folder and store its result.

    python -m searchgram plans.trends.top_window_terms /data/tables /out/top --param n=10
    spark-submit --py-files searchgram.zip searchgram/__main__.py \
        plans.model.autocomplete_build /data/tables /out/model

The job is named by its module path below ``searchgram`` and called as
``job(spark, tables_dir, **params)``; the returned DataFrame is written as
Parquet (or ``--format csv|json``) to a new output folder.
"""

from __future__ import annotations

import argparse
import importlib

from searchgram.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="searchgram", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.model.autocomplete_build")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword parameter of the job (repeatable)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    module_path, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"searchgram.{module_path}"), name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = job(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
