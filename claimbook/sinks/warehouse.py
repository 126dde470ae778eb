"""The stored provider and expense tables, and their entries in Spark's catalog."""

from pyspark.sql import DataFrame, SparkSession

from claimbook import filesystem
from claimbook.functions.periods import QUARTERS
from claimbook.model import (
    EXPENSE_COLUMNS,
    EXPENSE_SCHEMA,
    PROVIDER_KEY,
    PROVIDER_COLUMNS,
    PROVIDER_SCHEMA,
)
from claimbook.sinks.period_table import (
    INVALID_PERIOD_PARTITION,
    PeriodTable,
    partition_name,
)
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.tables import read_parquet


class Warehouse:
    """The ``operadoras`` and ``despesas`` tables under one location. Every write is atomic.

    With a ``database``, both are registered in the catalog under these names. There, ``despesas`` is a view that unions
    two external tables: one partitioned by ``ano`` and ``trimestre`` for partition pruning, and one for lines without a
    valid period, whose malformed values must not become partitions. The catalog is updated one partition at a time,
    so a SQL query that starts during an update may see a mix of old and new periods.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        if database is not None and not database.isidentifier():
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.database = database
        self._providers = VersionedFolder(spark, f"{self.location}/operadoras")
        self._expenses = PeriodTable(
            spark, f"{self.location}/despesas", EXPENSE_SCHEMA, order=[PROVIDER_KEY]
        )

    def has_providers(self) -> bool:
        """Return whether the provider table has ever been loaded."""
        return self._providers.current() is not None

    def has_expenses(self) -> bool:
        """Return whether the expense table has any rows."""
        return bool(self._expenses.folders())

    def providers(self) -> DataFrame:
        """Read the provider table, which is empty before the first load."""
        folder = self._providers.current()
        return read_parquet(self.spark, PROVIDER_SCHEMA, [folder] if folder else [])

    def expenses(self, year: int | None = None) -> DataFrame:
        """Read the expense table, optionally filtering to one year and pruning the other years' partitions."""
        if year is None:
            return self._expenses.read()
        df = self._expenses.read(
            [
                INVALID_PERIOD_PARTITION,
                *(partition_name(year, quarter) for quarter in QUARTERS),
            ]
        )
        return df.filter(df.ano == year)

    def replace_providers(self, providers: DataFrame) -> None:
        """Overwrite the provider table."""
        with self._providers.publishing() as folder:
            providers.select(*PROVIDER_COLUMNS).write.parquet(folder)
        self._declare_providers()

    def replace_expenses(self, expenses: DataFrame, rebalanced: bool = False) -> None:
        """Overwrite the expense table. Input already ``rebalanced`` by period is read once and not shuffled again."""
        self._expenses.replace(expenses.select(*EXPENSE_COLUMNS), rebalanced)
        self._declare_expenses()

    def replace_expense_periods(self, expenses: DataFrame) -> None:
        """Overwrite the periods present in ``expenses``, leaving the other periods' files unchanged."""
        self._expenses.replace_periods(expenses.select(*EXPENSE_COLUMNS))
        self._declare_expenses()

    def create_tables(self) -> None:
        """Register both tables in the catalog if they do not exist, and point them at the current files."""
        self._declare_providers()
        self._declare_expenses()

    def _declare_providers(self) -> None:
        if self.database is None:
            return
        table, empty_folder = self._create(
            "operadoras", f"({PROVIDER_SCHEMA}) USING parquet"
        )
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_sql_literal(self._providers.current() or empty_folder)}"
        )

    def _declare_expenses(self) -> None:
        if self.database is None:
            return
        folders = self._expenses.folders()
        invalid_period_table, empty_folder = self._create(
            "despesas_sem_periodo", f"({EXPENSE_SCHEMA}) USING parquet"
        )
        self.spark.sql(
            f"ALTER TABLE {invalid_period_table} SET LOCATION {_sql_literal(folders.pop(INVALID_PERIOD_PARTITION, empty_folder))}"
        )

        table_ddl = f"({EXPENSE_SCHEMA}) USING parquet PARTITIONED BY (ano, trimestre)"
        partitioned_table, empty_folder = self._create(
            "despesas_por_periodo", table_ddl
        )
        # Point removed periods at an empty folder, since dropping a partition can delete files.
        for (existing_partition,) in self.spark.sql(
            f"SHOW PARTITIONS {partitioned_table}"
        ).collect():
            name = partition_name(
                *(part.partition("=")[2] for part in existing_partition.split("/"))
            )
            folder = folders.pop(name, empty_folder)
            self.spark.sql(
                f"ALTER TABLE {partitioned_table} {_partition_spec(name)} SET LOCATION {_sql_literal(folder)}"
            )
        if folders:
            partition_clauses = " ".join(
                f"{_partition_spec(name)} LOCATION {_sql_literal(folder)}"
                for name, folder in folders.items()
            )
            self.spark.sql(
                f"ALTER TABLE {partitioned_table} ADD IF NOT EXISTS {partition_clauses}"
            )

        union_sql = " UNION ALL ".join(
            f"SELECT {', '.join(EXPENSE_COLUMNS)} FROM {table}"
            for table in (partitioned_table, invalid_period_table)
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{self.database}`.despesas AS {union_sql}"
        )

    def _create(self, name: str, table_ddl: str) -> tuple[str, str]:
        """Create an external table over an empty folder if it does not exist; return its qualified name and that folder."""
        table = f"`{self.database}`.{name}"
        database_location = f"{self.location}/catalog"
        empty_folder = f"{database_location}/{name}"
        filesystem.make_folder(self.spark, empty_folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_sql_literal(database_location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {table_ddl} LOCATION {_sql_literal(empty_folder)}"
        )
        return table, empty_folder


def _partition_spec(name: str) -> str:
    year, _, quarter = name.partition("-")
    return f"PARTITION (ano = {year}, trimestre = {_sql_literal(quarter)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
