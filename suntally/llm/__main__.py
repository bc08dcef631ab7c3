"""Run a corpus plan from the command line: ``python -m suntally.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from suntally.llm import plans
from suntally.session import build_session

COMMANDS = (
    plans.toxicity_scores,
    plans.quality_scores,
    plans.language_model_scores,
    plans.duplicate_classes,
    plans.benchmark_contamination,
    plans.secret_findings,
    plans.document_token_counts,
    plans.packed_documents,
    plans.embedding_neighbours,
    plans.page_texts,
    plans.whitened_vectors,
    plans.token_files,
    plans.token_records,
    plans.infilling_texts,
    plans.infilling_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "suntally.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for plan in COMMANDS:
        subparser = subparsers.add_parser(
            plan.__name__.replace("_", "-"), help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for name, parameter in inspect.signature(plan).parameters.items():
            if parameter.annotation in (int, float):
                option_kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                subparser.add_argument(
                    f"--{name}", type=parameter.annotation, **option_kwargs
                )
        subparser.set_defaults(plan=plan)

    options = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    plan = options.pop("plan")
    corpus = options.pop("corpus")
    if "output" in inspect.signature(plan).parameters:
        plan(spark, corpus, **options)
    else:
        output = options.pop("output")
        plan(spark, corpus, **options).write.parquet(output)


if __name__ == "__main__":
    main()
