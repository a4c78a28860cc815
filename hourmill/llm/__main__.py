"""Run one corpus plan from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourmill.llm.plans import PLANS
from hourmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then write the plan's result as Parquet."""
    plans = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(
        prog="hourmill.llm", description="Run a corpus operator over all documents."
    )
    parser.add_argument("plan", choices=plans)
    parser.add_argument(
        "--input", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    plans[args.plan](
        SparkSession.getActiveSession() or build_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
