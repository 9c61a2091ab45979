"""Run a named batch job over a folder of sensor tables and write its result.

    python -m sensorflow count_window_mean --tables /data/sensors --out /data/out/cwm
    python -m sensorflow --list
"""

from __future__ import annotations

import argparse
import sys

from sensorflow.plans import fleet, history, keyvalue, lines, readings, redistribution, text, topic
from sensorflow.session import build_session

MODULES = (readings, fleet, lines, text, topic, keyvalue, redistribution, history)
EXCLUDE = {"threshold_outputs", "latest_reading_fields", "strict_line_fields", "newest_topic_fields", "merged_history", "write_reading_history"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and not name.endswith("_into") and name not in EXCLUDE):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (Parquet)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode; an existing output is kept unless you choose otherwise")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = build_session(f"sensorflow-{args.job}", master=args.master)
    available[args.job](spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
