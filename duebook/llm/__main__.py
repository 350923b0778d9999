"""Run one corpus audit: ``python -m duebook.llm AUDIT FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from duebook.llm import queries

AUDITS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="duebook.llm",
        description="Audit a training corpus.",
        epilog="\n".join(
            f"{name}\n    {audit.__doc__}" for name, audit in AUDITS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "audit", choices=AUDITS, metavar="audit", help="as listed below"
    )
    parser.add_argument(
        "folder", help="holds documents, labels, benchmark and pages as Parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"duebook {args.audit}").getOrCreate()
    AUDITS[args.audit](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
