"""Command line for the pipeline jobs and the named queries.

    python -m leadflow init    --tables DIR --store DIR
    python -m leadflow stage   --store DIR --leads DIR [--identity path|content] [--now T] [--dry-run]
    python -m leadflow load    --store DIR [--import-id N] [--now T] [--dry-run]
    python -m leadflow claim   --store DIR --out DIR [--size N] [--now T] [--dry-run]
    python -m leadflow apply   --store DIR --results DIR [--now T] [--no-requeue] [--dry-run]
    python -m leadflow refresh --store DIR [--export DIR] [--dry-run]
    python -m leadflow query   NAME --tables DIR [--out DIR] [--show N]

Every command prints one JSON line with its statistics. Under ``spark-submit``
the cluster's session and settings are used; otherwise a local session starts.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from leadflow.plans import jobs, queue, reports, staging, streams
from leadflow.plans.common import AS_OF, CLAIM_SIZE
from leadflow.session import build_session
from leadflow.sources import files


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session("leadflow-cli")


def _plans() -> dict:
    out = {}
    for module in (staging, queue, reports, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="leadflow", description="Customer-record verification jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    def cmd(name: str, store: bool = True) -> argparse.ArgumentParser:
        c = sub.add_parser(name)
        if store:
            c.add_argument("--store", required=True, help="table store folder")
        c.add_argument("--now", type=datetime.fromisoformat, default=AS_OF, help="as-of time (ISO)")
        c.add_argument("--dry-run", action="store_true")
        return c

    c = cmd("init")
    c.add_argument("--tables", required=True, help="folder of <table>.parquet snapshots")
    c = cmd("stage")
    c.add_argument("--leads", required=True, help="folder of ;-separated lead files")
    c.add_argument("--identity", choices=["path", "content"], default="path", help="what makes a file already staged")
    cmd("load").add_argument("--import-id", type=int)
    c = cmd("claim")
    c.add_argument("--out", required=True, help="folder for batch files and manifests")
    c.add_argument("--size", type=int, default=CLAIM_SIZE)
    c = cmd("apply")
    c.add_argument("--results", required=True, help="folder of CPF;UC;PN;ATIVO;ERRO result files")
    c.add_argument("--no-requeue", action="store_true")
    cmd("refresh").add_argument("--export", help="folder for JSON exports of the reports")
    c = cmd("query", store=False)
    c.add_argument("name")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", help="write the result as Parquet here")
    c.add_argument("--show", type=int, default=0, help="print this many rows")
    return p


def run(argv: list[str]) -> dict:
    args = _parser().parse_args(argv)
    spark = _session()
    if args.command == "query":
        df = _plans()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        rows = [r.asDict() for r in df.limit(args.show).collect()] if args.show else []
        return {"query": args.name, "columns": df.columns, "rows": rows}
    if args.command == "init":
        jobs.init_store(spark, args.tables, args.store)
        return {"store": args.store}
    store = jobs.open_store(spark, args.store)
    if args.command == "stage":
        lines = files.read_lead_files(spark, args.leads)
        res = jobs.stage(spark, store, lines, args.now, dry_run=args.dry_run, identity=args.identity)
    elif args.command == "load":
        res = jobs.load(spark, store, args.now, import_id=args.import_id, dry_run=args.dry_run)
    elif args.command == "claim":
        res = jobs.claim_batch(spark, store, args.size, args.now, args.out, dry_run=args.dry_run)
    elif args.command == "apply":
        answers = files.read_result_files(spark, args.results)
        res = jobs.apply_results(spark, store, answers, args.now, dry_run=args.dry_run, requeue=not args.no_requeue)
    else:
        res = jobs.refresh_reports(spark, store, export_dir=args.export, dry_run=args.dry_run)
    return {"command": args.command, **res.stats}


def main() -> None:
    print(json.dumps(run(sys.argv[1:]), default=str))


if __name__ == "__main__":
    main()
