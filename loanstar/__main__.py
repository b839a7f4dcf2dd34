"""Command line: run the warehouse jobs on a Spark session.

    python -m loanstar ingest    --landing DIR --store DIR [--on-bad-record quarantine]
    python -m loanstar transform --store DIR [--as-of 2025-11-30] [--lenient]
    python -m loanstar refresh   --landing DIR --store DIR [--as-of ...] [--lenient] [--on-bad-record ...]
    python -m loanstar deliver   --store DIR
    python -m loanstar report NAME --staging DIR --out DIR [--as-of ...]
    python -m loanstar report NAME --store DIR --out DIR

``--landing`` holds the folders ``fact_db``, ``customer`` and ``location`` of CSV files;
``--store`` is the folder of stored tables. A report with ``--store`` reads the stored mart and rebuilds
nothing. ``deliver`` replaces the tables of a relational database with the stored ones; it takes the
JDBC connection from the environment (``LOANSTAR_DATABASE_URL``, ``_USER``, ``_PASSWORD``, ``_DRIVER``), so
that no credentials stand on the command line. Use ``spark-submit -m loanstar`` style launchers
or plain ``python -m`` with a configured Spark installation; the master comes from the
environment (``--master`` overrides it).
"""

from __future__ import annotations

import argparse
import inspect
import os

from loanstar.operators import portfolio
from loanstar.plans import refresh, reports
from loanstar.session import build_session
from loanstar.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="loanstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest", "transform", "refresh", "deliver", "report"])
    parser.add_argument("name", nargs="?", help="report to run (with 'report'), e.g. portfolio_at_risk_by_branch")
    parser.add_argument("--staging", help="folder of staged tables (with 'report')")
    parser.add_argument("--out", help="new folder for the report's Parquet output (with 'report')")
    parser.add_argument("--landing", help="landing root holding fact_db/, customer/ and location/")
    parser.add_argument("--store", help="folder of stored tables")
    parser.add_argument("--as-of", default=None, help="reporting date (default: today)")
    parser.add_argument("--lenient", action="store_true", help="turn uncastable values into NULL instead of failing")
    parser.add_argument("--on-bad-record", default="fail", choices=["fail", "quarantine"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("loanstar-" + args.job, master=args.master)
    if args.job == "report":
        if args.store:
            run_stored_report(TableStore(spark, args.store), args.name, args.out)
        else:
            run_report(spark, args.name, args.staging, args.out, args.as_of)
        return
    if not args.store:
        parser.error("--store is required")
    store = TableStore(spark, args.store)
    if args.job == "deliver":
        refresh.deliver_to_database(spark, store, os.environ["LOANSTAR_DATABASE_URL"], database_properties())
        return
    strict = not args.lenient
    if args.job == "ingest":
        report = refresh.ingest_portfolio(spark, args.landing, store, args.on_bad_record)
    elif args.job == "transform":
        report = refresh.transform_staged_tables(spark, store, args.as_of, strict)
    else:
        report = refresh.refresh_warehouse(spark, args.landing, store, args.as_of, strict, args.on_bad_record)
    report.show(truncate=False)


def available_reports() -> list[str]:
    """Names of the reports that run from a staging folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def database_properties() -> dict[str, str]:
    """User, password and driver class of the database, as far as the environment names them."""
    named = {key: os.environ.get(f"LOANSTAR_DATABASE_{key.upper()}") for key in ("user", "password", "driver")}
    return {key: value for key, value in named.items() if value}


def stored_reports() -> dict:
    """Reports that need the stored mart only, by name."""
    functions = dict(inspect.getmembers(portfolio, inspect.isfunction))
    return {n: f for n, f in functions.items() if n in available_reports() + ["portfolio_pack"] and "mart" in inspect.signature(f).parameters}


def run_stored_report(store: TableStore, name: str | None, out: str | None) -> None:
    """Run one report over the stored mart and write it to a new Parquet folder."""
    if name not in stored_reports():
        raise SystemExit(f"no report {name!r} over a stored mart; choose from: {', '.join(stored_reports())}")
    if not out:
        raise SystemExit("report needs --out")
    stored_reports()[name](refresh.read_mart(store)).write.mode("errorifexists").parquet(out)
    print(f"wrote {name} to {out}")


def run_report(spark, name: str | None, staging_dir: str | None, out: str | None, as_of: str | None) -> None:
    """Run one report over a staging folder and write it to a new Parquet folder."""
    if name not in available_reports():
        raise SystemExit(f"unknown report {name!r}; choose from: {', '.join(available_reports())}")
    if not staging_dir or not out:
        raise SystemExit("report needs --staging and --out")
    fn = getattr(reports, name)
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, staging_dir, **kwargs).write.mode("errorifexists").parquet(out)
    print(f"wrote {name} to {out}")


if __name__ == "__main__":
    main()
