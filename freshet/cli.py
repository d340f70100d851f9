"""The command line: ``python -m freshet <command> --output FOLDER``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from freshet import commands
from freshet.domain import ALARM_THRESHOLD, RISK_LEVELS, SEASON_CODES
from freshet.models.recurrent_training import Schedule
from freshet.operators.sampling import FOLDS
from freshet.plans.stages import STAGES, Outputs
from freshet.plans.streams import STREAM_NAMES
from freshet.reports.view_analyses import ANALYSES
from freshet.session import session_builder
from freshet.sources.spreadsheet_files import READERS
from freshet.sources.workspace import SHARED_FOLDER_VARIABLE
from freshet.warehouse.view import VIEW_NAME

log = logging.getLogger("freshet")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report, and return the exit status: 1 if anything failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        outputs = Outputs(session_builder().getOrCreate(), options.output)
        os.environ.setdefault(SHARED_FOLDER_VARIABLE, f"{outputs.root}/work")
        options.command(options, outputs).show(options.show, truncate=False)
    except FileNotFoundError as missing:
        log.error("%s", missing)
        return 1
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "freshet", description="Flood-hazard analytics on Spark."
    )
    choices = parser.add_subparsers(required=True)

    def declare(command: Callable) -> Callable:
        purpose = command.__doc__
        own = choices.add_parser(command.__name__, help=purpose, description=purpose)
        own.set_defaults(command=command)
        own.add_argument(
            "--output", required=True, help="shared folder that holds all outputs"
        )
        own.add_argument(
            "--show", type=int, default=50, help="rows of the report to print"
        )
        return own.add_argument

    add = declare(commands.run)
    _add_source_options(add, required=False)
    add("--stage", choices=STAGES, default="all")
    add("--stamp", help="yyyyMMdd_HHmm of an interrupted run to resume")
    add("--skip-load", action="store_true", help="leave the warehouse alone")
    add("--skip-sequence", action="store_true", help="don't train the sequence model")
    add(
        "--recurrent",
        action="store_const",
        const=Schedule(),
        help="forecast with the network",
    )
    add(
        "--explain", action="store_true", help="store explanations of the anomaly model"
    )
    add(
        "--weather-booster",
        action="store_true",
        help="always train a booster of daily weather",
    )
    add("--folds", type=int, default=FOLDS, help="cross-validation folds; 0 for none")

    _add_source_options(declare(commands.audit), required=True)

    for command in (commands.charts, commands.figures, commands.critical):
        add = declare(command)
        add(
            "--years", type=int, nargs=2, metavar=("FROM", "TO"), help="both ends count"
        )
        add("--provinces", nargs="+", default=(), metavar="NAME")

    add = declare(commands.detail)
    add("--district")
    add("--season", choices=SEASON_CODES)
    add("--risk", choices=RISK_LEVELS)
    add("--flooded", action=argparse.BooleanOptionalAction)
    add("--summary", action="store_true", help="give totals instead of records")

    for command in (
        commands.export,
        commands.compare,
        commands.warn,
        commands.forecast,
    ):
        declare(command)
    declare(commands.villages)("--threshold", type=float, default=ALARM_THRESHOLD)
    declare(commands.check)

    def declare_for_one_load(command: Callable) -> Callable:
        add = declare(command)
        add("--stamp", help="yyyyMMdd_HHmm of the load to use instead of the newest")
        return add

    declare_for_one_load(commands.score)(
        "--deliveries", help="Parquet files of outside scores"
    )
    declare_for_one_load(commands.analyse)("--report", choices=ANALYSES)
    example = f"for example: SELECT count(*) FROM {VIEW_NAME}"
    declare_for_one_load(commands.sql)("statement", help=example)

    add = declare(commands.stream)
    add("job", choices=STREAM_NAMES)
    add("--inbox", required=True, help="folder in which Parquet deliveries appear")
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )
    return parser


def _add_source_options(add: Callable, required: bool) -> None:
    add("--sources", required=required, help="folder of source files")
    add(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the sources",
    )
    add(
        "--sheets",
        choices=READERS,
        help="take the reports from spreadsheets in this format",
    )
