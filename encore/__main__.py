"""Command line: run one job, the full build or the play stream over a landing area.

    python -m encore list
    python -m encore run JOB --root LANDING [--out PATH] [--show N]
    python -m encore refresh --root LANDING --out WAREHOUSE [--fail-on-check]
    python -m encore stream --root LANDING --state STATE_DIR [--once]

``run`` writes the job's result as Parquet to the new folder ``--out`` or prints the first
``--show`` rows. The session comes from :func:`encore.session.build_session`; pass Spark
settings with ``spark-submit --conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from encore.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="encore")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    refresh = commands.add_parser("refresh", help="rebuild the warehouse")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--fail-on-check", action="store_true")
    stream = commands.add_parser("stream", help="run the play-history stream")
    stream.add_argument("--root", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--once", action="store_true",
                        help="process what has landed, then stop")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    if spark is None:
        from encore.session import build_session
        spark = build_session()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.root)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "refresh":
        from encore.plans.warehouse import Warehouse
        Warehouse(spark, args.root).refresh(args.out, args.fail_on_check).show(50, False)
    else:
        from encore.streaming.plays import stream_plays
        query, _ = stream_plays(spark, args.root, args.state, available_now=args.once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
