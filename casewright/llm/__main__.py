"""Run one text job on a folder of tables, and store its result in a workspace under its name."""

import argparse
import inspect
from collections.abc import Sequence

from casewright.llm import jobs
from casewright.session import build_session
from casewright.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="casewright.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in available_jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(available_jobs), metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="workspace for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--memory", default="4g", help="memory for a local run (default: 4g)"
    )
    args = parser.parse_args(argv)
    workspace = Workspace(build_session(args.local, args.memory), args.output)
    workspace.replace(args.job, available_jobs[args.job](workspace.spark, args.data))
    print(workspace.location(args.job))


if __name__ == "__main__":
    main()
