"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from vigia.catalog import discover_jobs
from vigia.plans.dashboards import load_published_inputs
from vigia.reports.adhoc import StatementRefused
from vigia.session import build_session
from vigia.sources.store import Store
from vigia.sources.tables import Inputs, read_catalog_table
from vigia.streaming.dashboard import live_inputs
from vigia.warehouse.catalog_intake import load_catalog_table
from vigia.warehouse.export_files import load_export_folder
from vigia.warehouse.quality import QualityError

_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    int: {"type": int},
    Sequence[str]: {"nargs": "*"},
}


def get_commands() -> dict[str, Callable]:
    """Return the discovered jobs plus the export-folder and catalog-table loaders, keyed by name."""
    return discover_jobs() | {
        loader.__name__: loader for loader in (load_export_folder, load_catalog_table)
    }


def _add_input_options(subparser: argparse.ArgumentParser) -> None:
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--published",
        metavar="DIR",
        help="read what the model batch published in DIR instead",
    )
    source_group.add_argument(
        "--live", metavar="DIR", help="take the incidents from the live silver in DIR"
    )
    help_text = "take an input table from the catalog"
    subparser.add_argument(
        "--table",
        nargs=2,
        metavar=("INPUT", "NAME"),
        action="append",
        default=[],
        help=help_text,
    )


def _resolve_inputs(spark: SparkSession, options: dict) -> Inputs:
    published_dir = options.pop("published")
    live_dir = options.pop("live")
    table_overrides = options.pop("table")
    inputs = (
        load_published_inputs(Store(spark, published_dir))
        if published_dir
        else Inputs.of(options["data_dir"])
    )
    inputs = live_inputs(Store(spark, live_dir), inputs) if live_dir else inputs
    return inputs.replacing(
        **{
            name: read_catalog_table(spark, table, name)
            for name, table in table_overrides
        }
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving arguments, options and help text from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="vigia", description="Incident-operations analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        for parameter in list(parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            type_kwargs = _OPTION_TYPES.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
        if "data_dir" in parameters:
            _add_input_options(subparser)
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="also store the whole result as the table DIR/JOB",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vigia").setLevel(logging.INFO)
    spark = build_session()
    if "data_dir" in options:
        options["data_dir"] = _resolve_inputs(spark, options)
    try:
        result_df = get_commands()[job_name](spark, **options)
    except (QualityError, StatementRefused) as error:
        raise SystemExit(f"{job_name}: {error}") from None
    if output_dir:
        result_df = Store(spark, output_dir).save(job_name, result_df)
    result_df.show(num_rows, truncate=60)
