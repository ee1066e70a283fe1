"""Run one named job from the command line.

    python -m starforge <job> <tables_dir> [<output_dir>]
    spark-submit --py-files starforge.zip starforge/__main__.py <job> <tables_dir> [<output_dir>]

The job's result is written as Parquet to ``output_dir``, which must not
exist yet, or counted when no output is given.  ``python -m starforge
list`` prints the job names.
"""

from __future__ import annotations

import inspect
import sys

from starforge.plans import (activity, business, evaluation, explanation, history, ingestion, modeling, recommendation,
                             scans, similarity, surroundings, training, tuning)
from starforge.session import build_session
from starforge.streaming import activity as stream_activity
from starforge.streaming import profiles as stream_profiles
from starforge.streaming import ratings as stream_ratings
from starforge.streaming import scoring as stream_scoring

_MODULES = (business, activity, ingestion, scans, training, history, similarity, surroundings, evaluation,
            modeling, explanation, recommendation, tuning, stream_ratings, stream_activity, stream_profiles, stream_scoring)


def jobs() -> dict:
    """Every public function of the job modules taking ``(spark, tables_dir)``
    and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and \
                    str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    registry = jobs()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        print("\n".join(sorted(registry)))
        return 0
    if len(argv) < 2 or argv[0] not in registry:
        print(f"usage: python -m starforge <job> <tables_dir> [<output_dir>]; jobs: {', '.join(sorted(registry))}",
              file=sys.stderr)
        return 2
    spark = build_session(app_name=f"starforge-{argv[0]}")
    result = registry[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.parquet(argv[2])
        print(f"{argv[0]}: written to {argv[2]}")
    else:
        print(f"{argv[0]}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
