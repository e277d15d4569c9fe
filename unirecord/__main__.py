"""Run one job from the command line (also usable with ``spark-submit``).

    python -m unirecord patient_master /data/extracts/2027-01-10 --out /data/master
    python -m unirecord data_quality_report /data/extracts/2027-01-10 --show 50

Jobs that write take ``--out``; other jobs print their result (``--show`` rows) or, with
``--save``, write it as Parquet into a new run folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from unirecord.plans import (access, addresses, analytics, documents, exports, identity, linkage, master, persons, quality, releases, research,
                             search, sketches)
from unirecord.sources.sinks import VersionedFolder
from unirecord.streaming import jobs as streams

MODULES = (master, exports, analytics, identity, quality, sketches, linkage, persons, documents, addresses, releases, research, search, access,
           streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required:
                jobs[name] = fn
    # Building blocks of other jobs (a raw stream, a pair of frames), not jobs by themselves.
    jobs.pop("landed_rows_stream", None)
    jobs.pop("multi_hop_master_frame", None)
    jobs.pop("research_details", None)
    return jobs


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m unirecord", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the four extracts as Parquet")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--save", help="write the result as Parquet into a new run of this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    # A batch run needs no web UI; keep it off so the job opens no port of its own.
    spark = (SparkSession.builder.appName(f"unirecord-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.save:
        folder = VersionedFolder(spark, args.save)
        run = folder.commit(folder.write(result))
        folder.show(run)
        print(f"wrote {folder.path(run)}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
