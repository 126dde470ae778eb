"""Command-line interface: run pipeline stages, query the warehouse, or run any query on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics import growth, history, lookups, market, rankings
from claimbook.analytics.deliveries import WantedQuarters
from claimbook.catalog import discover_queries
from claimbook.errors import ClaimbookError, MissingInputError
from claimbook.functions.periods import QUARTERS
from claimbook.functions.roles import Role, StatementRoles
from claimbook.model import DEFAULT_YEAR
from claimbook.plans.full_run import Workspace
from claimbook.session import build_session
from claimbook.sinks.versions import publish_table
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.files import scan_files

log = logging.getLogger("claimbook")

Arguments = argparse.Namespace

REPORTS = {
    "state-distribution": rankings.state_distribution,
    "above-average": market.repeatedly_above_average,
    "top-providers": rankings.top_providers,
    "statistics": rankings.dashboard_document,
}

_ARGUMENTS = {
    "landing": {
        "help": "folder with the landed *.zip archives and *.csv statements, at any depth"
    },
    "workspace": {"help": "folder that holds the outputs of the stages"},
    "key": {"type": int, "help": "a provider's registro_ans"},
    "name": {"help": "a name that 'queries' lists"},
    "data_dir": {"help": "folder with the input tables"},
    "--registry": {
        "action": "append",
        "help": "where to look for the real registry; repeat for fallbacks",
    },
    "--database": {
        "help": "also declare the tables in this database of Spark's catalog"
    },
    "--amount-column": {
        "help": "read amounts from this statement column instead of the leftmost balance"
    },
    "--period-from-file-name": {
        "action": "store_true",
        "help": "date lines by names like 2T2023.csv",
    },
    "--one-archive-per-quarter": {
        "type": int,
        "metavar": "YEAR",
        "help": "from each folder named YEAR, take only the first sound archive of every quarter",
    },
    "--quarters": {
        "nargs": "+",
        "choices": QUARTERS,
        "default": WantedQuarters.quarters,
        "help": "those quarters",
    },
    "--refresh": {
        "action": "store_true",
        "help": "also run the stages that are finished",
    },
    "--search": {"help": "text that the name must contain; %% and _ are wildcards"},
    "--page": {"type": int, "default": 1},
    "--limit": {
        "type": int,
        "default": lookups.DEFAULT_PAGE_SIZE,
        "help": "rows per page",
    },
    "--year": {"type": int, "default": DEFAULT_YEAR},
    "--output": {
        "help": "where a job keeps what it writes; give it again to resume a stream or update a table"
    },
    "--save": {
        "help": "publish the result as a Parquet table here instead of printing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Results go to standard output as JSON lines."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (ClaimbookError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimbook", description=__doc__)
    parser.set_defaults(
        registry=None,
        database=None,
        amount_column=None,
        period_from_file_name=False,
        one_archive_per_quarter=None,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        help_text: str,
        handler: Callable[[Arguments], object],
        arguments: str = "",
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    ingest_options = "--amount-column --one-archive-per-quarter --quarters"
    load_options = "--registry --database --period-from-file-name"
    add_command(
        "run",
        "run or resume all four stages",
        _run,
        f"landing workspace --refresh {ingest_options} {load_options}",
    )
    add_command(
        "ingest",
        "stage 1: consolidate the claims",
        _ingest,
        f"landing workspace {ingest_options}",
    )
    add_command(
        "placeholders",
        "stage 2: write a stand-in registry",
        _derive_placeholders,
        "workspace",
    )
    add_command(
        "summary",
        "stage 3: write the expense summary",
        _summarize,
        "workspace --registry",
    )
    add_command(
        "load",
        "stage 4: replace the warehouse tables",
        _load,
        f"workspace {load_options}",
    )
    add_command(
        "providers",
        "one page of the provider list",
        _list_providers,
        "workspace --search --page --limit",
    )
    add_command("provider", "one provider's record", _show_provider, "workspace key")
    add_command(
        "history", "one provider's expense lines", _show_history, "workspace key"
    )
    add_command(
        "top-growth",
        "the providers that grew most within a year",
        _show_growth,
        "workspace --year",
    )
    add_command(
        "state-distribution",
        "the states with the highest expenses",
        _show_report,
        "workspace",
    )
    add_command(
        "above-average",
        "providers repeatedly above the market mean",
        _show_report,
        "workspace",
    )
    add_command(
        "top-providers",
        "the names with the highest expenses",
        _show_report,
        "workspace",
    )
    add_command("statistics", "the dashboard's figures", _show_report, "workspace")
    add_command("queries", "list the queries", _list_queries)
    add_command(
        "query",
        "run a query over a data folder",
        _run_query,
        "name data_dir --output --save",
    )
    return parser


def _run(arguments: Arguments) -> None:
    _open_workspace(arguments).run(
        *_scan_landing_files(arguments), refresh=arguments.refresh
    )


def _ingest(arguments: Arguments) -> None:
    _open_workspace(arguments).ingest(*_scan_landing_files(arguments))


def _derive_placeholders(arguments: Arguments) -> None:
    _open_workspace(arguments).derive_placeholders()


def _summarize(arguments: Arguments) -> None:
    _open_workspace(arguments).summarize(require_registry=False)


def _load(arguments: Arguments) -> None:
    _open_workspace(arguments).load()


def _list_providers(arguments: Arguments) -> None:
    _print_rows(
        lookups.page_providers(
            _open_warehouse(arguments).providers(),
            arguments.search,
            arguments.page,
            arguments.limit,
        )
    )


def _show_provider(arguments: Arguments) -> None:
    _print_rows(_require_provider(_open_warehouse(arguments), arguments.key))


def _show_history(arguments: Arguments) -> None:
    warehouse = _open_warehouse(arguments)
    _print_rows(
        history.get_provider_history(
            warehouse.expenses(),
            _require_provider(warehouse, arguments.key),
            arguments.key,
        )
    )


def _show_growth(arguments: Arguments) -> None:
    warehouse = _open_warehouse(arguments)
    _print_rows(
        growth.top_growth(
            warehouse.expenses(arguments.year), warehouse.providers(), arguments.year
        )
    )


def _show_report(arguments: Arguments) -> None:
    warehouse = _open_warehouse(arguments)
    _print_rows(REPORTS[arguments.command](warehouse.expenses(), warehouse.providers()))


def _list_queries(_: Arguments) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28}{query.__doc__}")


def _run_query(arguments: Arguments) -> None:
    query = discover_queries().get(arguments.name)
    if query is None:
        raise ValueError(f"there is no query named {arguments.name}")
    if arguments.output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{arguments.name} writes nothing; use --save to keep its result"
        )
    options = {"output": arguments.output} if arguments.output else {}
    result = query(build_session(), arguments.data_dir, **options)
    if arguments.save:
        publish_table(result, arguments.save)
    else:
        _print_rows(result)


def _open_workspace(arguments: Arguments) -> Workspace:
    amount_role = (
        Role.named(arguments.amount_column.upper())
        if arguments.amount_column
        else StatementRoles.amount
    )
    year = arguments.one_archive_per_quarter
    return Workspace(
        build_session(),
        arguments.workspace,
        registries=arguments.registry or (),
        database=arguments.database,
        period_from_file_name=arguments.period_from_file_name,
        roles=StatementRoles(amount=amount_role),
        one_archive_per=(
            WantedQuarters(year, tuple(arguments.quarters)) if year else None
        ),
    )


def _open_warehouse(arguments: Arguments) -> Warehouse:
    warehouse = _open_workspace(arguments).warehouse
    if not (warehouse.has_providers() or warehouse.has_expenses()):
        raise MissingInputError(f"nothing has been loaded into {warehouse.location}")
    return warehouse


def _scan_landing_files(arguments: Arguments) -> tuple[DataFrame, DataFrame]:
    spark = build_session()
    return scan_files(spark, arguments.landing, "zip"), scan_files(
        spark, arguments.landing, "csv"
    )


def _require_provider(warehouse: Warehouse, provider_key: int) -> DataFrame:
    provider = lookups.get_provider(warehouse.providers(), provider_key)
    if provider.isEmpty():
        raise MissingInputError(f"there is no provider {provider_key}")
    return provider


def _print_rows(df: DataFrame) -> None:
    """Print rows as JSON lines, one partition at a time, to avoid collecting the full result on the driver."""
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
