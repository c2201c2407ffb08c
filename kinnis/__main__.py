"""Run one job from the command line.

    python -m kinnis <job> <root> [--out PATH] [--show N] [--master URL]

``<job>`` is any function of :mod:`kinnis.jobs` (for example
``cheapest_listings`` or ``quality_audit``) and ``<root>`` the folder holding
the tables as ``<name>.parquet``.  With ``--out`` the result is written as
Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from kinnis import jobs
from kinnis.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kinnis", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"kinnis-{args.job}")
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
