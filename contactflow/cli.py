"""Command line: run the export, refresh it, resume stopped runs, rotate keys, erase people, or write any query's result.

    python -m contactflow export  --tables DIR --out DIR [--protected] [--key-id N] [--refresh]
    python -m contactflow export  --identity PATH --profiles PATH --out DIR
    python -m contactflow rotate  --tables DIR --out DIR [--key-id N]
    python -m contactflow erase   --tables DIR --out DIR --request ADDRESS|@DOMAIN ...
    python -m contactflow resume  --tables DIR --out DIR
    python -m contactflow query   NAME --tables DIR --out DIR [--format parquet|json|csv]

The same module works as a ``spark-submit`` application; session settings
come from the submit command or ``spark-defaults.conf``, on top of the
library's recommended ones.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from contactflow.operators.shape import FLAT, PROTECTED
from contactflow.session import build_session

QUERY_MODULES = ["lines", "export", "protect", "diagnostics", "sketches", "staged", "rotation", "outputs", "recovery", "history", "masking", "erasure"]


def available_queries() -> dict:
    """Every ``(spark, tables_dir)`` query of ``contactflow.plans``, by name."""
    found = {}
    for name in QUERY_MODULES:
        module = importlib.import_module(f"contactflow.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == [
                    "spark", "tables_dir"]:
                found[fn_name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contactflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    export = sub.add_parser("export", help="run the whole export and write every output")
    export.add_argument("--protected", action="store_true", help="tokens, M/F gender, nested phones")
    export.add_argument("--key-id", type=int, default=None, help="cipher key (default: the one in use)")
    export.add_argument("--refresh", action="store_true", help="--out is an export root: replace the current export and list changes")
    export.add_argument("--identity", help="raw identity CSV files (path or glob) instead of --tables")
    export.add_argument("--profiles", help="raw profile CSV files (path or glob) instead of --tables")
    rotate = sub.add_parser("rotate", help="put staged tokens under the key in use")
    rotate.add_argument("--key-id", type=int, default=None, help="new key (default: the one in use)")
    erase = sub.add_parser("erase", help="write the tables again without the rows about some people")
    erase.add_argument("--request", nargs="+", required=True, help="e-mail addresses, or @domain for all of a domain")
    sub.add_parser("resume", help="finish the runs staged in staged_records")
    query = sub.add_parser("query", help="write one query's result")
    query.add_argument("name", choices=sorted(available_queries()))
    query.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    for p in (export, rotate, erase, sub.choices["resume"], query):
        p.add_argument("--tables", required=p is not export, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output folder; must not exist yet")
    args = parser.parse_args(argv)
    if args.command == "export":
        if bool(args.identity) != bool(args.profiles) or bool(args.tables) == bool(args.identity):
            parser.error("export needs either --tables, or --identity and --profiles")
        if args.protected and not args.tables:
            parser.error("--protected needs --tables, which holds the cipher keys")

    spark = build_session(f"contactflow-{args.command}")
    from contactflow.plans import erasure, jobs, refresh, rotation
    from contactflow.sinks.files import write_csv
    from contactflow.sources.files import landed_from_files
    from contactflow.sources.keys import read_keys
    from contactflow.sources.landed import read_identity_lines, read_profile_lines
    from contactflow.sources.staged import read_protected, read_staged

    if args.command == "export":
        keys = read_keys(spark, args.tables) if args.protected else None
        if args.identity:
            lines = [landed_from_files(spark, path, by_arrival=False) for path in (args.identity, args.profiles)]
        else:
            lines = [read_identity_lines(spark, args.tables), read_profile_lines(spark, args.tables)]
        run = refresh.refresh_export if args.refresh else jobs.run_export
        run(spark, *lines, args.out, PROTECTED if args.protected else FLAT, keys, args.key_id)
    elif args.command == "rotate":
        records = {"staged_records": read_staged(spark, args.tables), "protected_records": read_protected(spark, args.tables)}
        rotation.run_rotation(records, read_keys(spark, args.tables), args.out, args.key_id)
    elif args.command == "erase":
        erasure.run_erasure(erasure.read_personal_tables(spark, args.tables), read_keys(spark, args.tables), args.out, args.request)
    elif args.command == "resume":
        jobs.run_resume(spark, read_staged(spark, args.tables), args.out)
    else:
        df = available_queries()[args.name](spark, args.tables)
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.format(args.format).save(args.out)
