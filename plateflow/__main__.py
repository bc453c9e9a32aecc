"""Run one plateflow job from the command line and write its result.

    python -m plateflow daily_order_metrics /data/landing --out /data/out/daily --format parquet

Jobs are the functions of :mod:`plateflow.plans` that take ``(spark, source_dir)`` (and
nothing else without a default), named as
``module.function`` or by the function name alone when it is unique. ``--list`` shows them.
Without ``--out`` the result is printed. Before the job runs, the source tables present in
``source_dir`` are checked against their documented schemas (file footers only), and a
mismatch stops the run.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import plateflow.plans
from plateflow.operators.quality import require_schemas
from plateflow.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from plateflow.session import build_session
from plateflow.sources.paths import path_exists
from plateflow.sources.tables import read_sources, table_path


def available_jobs() -> dict[str, object]:
    jobs: dict[str, object] = {}
    for info in pkgutil.iter_modules(plateflow.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"plateflow.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = (fn.__module__ == module.__name__
                        and [p.name for p in params[:2]] == ["spark", "source_dir"]
                        and all(p.default is not p.empty or p.kind == p.VAR_KEYWORD
                                for p in params[2:]))
            if runnable:
                jobs[f"{info.name}.{name}"] = fn
    return jobs


def summary(job) -> str:
    """First line of a job's docstring."""
    return (inspect.getdoc(job) or "").split("\n")[0]


def _resolve(name: str, jobs: dict[str, object]):
    if name in jobs:
        return jobs[name]
    matches = [fn for key, fn in jobs.items() if key.split(".", 1)[1] == name]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {name!r}; use --list")
    return matches[0]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plateflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="folder or URI to write the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--skip-schema-check", action="store_true",
                        help="do not check the source tables' schemas before the job")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:52s} {summary(jobs[name])}")
        return
    job = _resolve(args.job, jobs)
    spark = build_session(f"plateflow {args.job}", args.master)
    if not args.skip_schema_check:
        present = tuple(n for n in SOURCE_TABLES
                        if path_exists(spark, table_path(args.source_dir, n)))
        require_schemas(spark, read_sources(spark, args.source_dir, present),
                        {n: SOURCE_SCHEMAS[n] for n in present})
    result = job(spark, args.source_dir)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
