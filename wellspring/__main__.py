"""Run one job from the command line.

    python -m wellspring JOB BASE_DIR [--out FOLDER] [--show N]

(with the repository on PYTHONPATH; Spark settings come from the usual
spark-defaults or PYSPARK_SUBMIT_ARGS).
BASE_DIR holds the raw tables as <table>.parquet.  With --out the result is
written there as Parquet (the folder must not exist yet); otherwise the first
N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import analysis, checkins, engagement, files, moods, privacy, roster, streams, text


def jobs() -> dict:
    """Every runnable job of (spark, base_dir), by name."""
    out = {}
    for module in (moods, checkins, engagement, privacy, roster, files, text, analysis, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="wellspring", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    from .session import build_session
    spark = build_session(f"wellspring-{args.job}")
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
