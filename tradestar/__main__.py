"""Run one job from a shell: ``python -m tradestar <job> <source_dir> [rows]``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from . import jobs


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"tradestar {argv[0]}").getOrCreate()
    rows = int(argv[2]) if len(argv) > 2 else 20
    getattr(jobs, argv[0])(spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
