"""Resumable four-stage pipeline from landed files to the warehouse."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook import filesystem
from claimbook.analytics.deliveries import WantedQuarters
from claimbook.analytics.summary import SUMMARY_SCHEMA
from claimbook.errors import MissingInputError
from claimbook.functions.aggregates import total_of
from claimbook.functions.roles import StatementRoles
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY
from claimbook.operators.columns import union_by_name
from claimbook.operators.joins import join_null_safe
from claimbook.plans.ingest import IngestResult, ingest_claims, ingest_selected_archives
from claimbook.plans.load import LoadReport, load_warehouse
from claimbook.plans.placeholder_registry import write_placeholder_registry
from claimbook.plans.progress import StageTracker
from claimbook.plans.summary_report import write_summary_report
from claimbook.sinks.locale_csv import read_locale_csv
from claimbook.sinks.versions import VersionedFolder
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.consolidated import ClaimExport, Claims
from claimbook.sources.files import fingerprint, scan_files, scan_committed_files
from claimbook.sources.registry import open_first_available, open_registry

log = logging.getLogger(__name__)


class Workspace:
    """An output location and the pipeline stages that write to it. Each stage reads the published upstream outputs.

    ``registries`` lists read-only paths to search for the real registry, in priority order. The first registry
    found is used instead of the placeholder. If ``one_archive_per`` is set, ingestion reads only the first valid
    archive per delivery for each of those quarters and ignores standalone files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        registries: Sequence[str] = (),
        database: str | None = None,
        period_from_file_name: bool = False,
        roles: StatementRoles = StatementRoles(),
        one_archive_per: WantedQuarters | None = None,
    ):
        location = location.rstrip("/")
        self.spark = spark
        self.registries = registries
        self.period_from_file_name = period_from_file_name
        self.roles = roles
        self.one_archive_per = one_archive_per
        self.claims = VersionedFolder(spark, f"{location}/claims")
        self.placeholders = VersionedFolder(spark, f"{location}/placeholder_registry")
        self.report = VersionedFolder(spark, f"{location}/summary")
        self.warehouse = Warehouse(spark, f"{location}/warehouse", database)
        self._progress = StageTracker(spark, f"{location}/_progress")

    def ingest(self, archives: DataFrame, files: DataFrame) -> IngestResult:
        """Stage 1: consolidate the claims from the landed files."""
        return self._ingest(
            archives, files, fingerprint(union_by_name([archives, files]))
        )

    def derive_placeholders(self, claims: Claims | None = None) -> DataFrame:
        """Stage 2: write a placeholder registry for the providers in the claims."""
        with self._recording("placeholders"):
            return write_placeholder_registry(
                claims or self._claims(), self.placeholders.path
            )

    def summarize(
        self, require_registry: bool = True, claims: Claims | None = None
    ) -> DataFrame:
        """Stage 3: write the summary report."""
        with self._recording("summary"):
            return write_summary_report(
                claims or self._claims(),
                self._registry(require_registry),
                self.report.path,
            )

    def load(self, claims: Claims | None = None) -> LoadReport:
        """Stage 4: overwrite both warehouse tables."""
        with self._recording("load"):
            claims = claims or self._claims()
            return load_warehouse(
                self.warehouse, claims, self._registry(), self.period_from_file_name
            )

    def run(
        self, archives: DataFrame, files: DataFrame, refresh: bool = False
    ) -> list[str]:
        """Run the pending stages and return their names. ``refresh`` forces all stages to run.

        A stage is skipped if it last completed with the current inputs and settings, so an interrupted
        run resumes where it stopped and a new delivery restarts the pipeline from ingestion.
        Downstream stages share one read of the published ``claims``; when called directly, each reads them itself.
        """
        executed_stages = []
        input_fingerprint = fingerprint(union_by_name([archives, files]))
        if refresh or not self._progress.is_finished(
            "ingest", (input_fingerprint, *self._inputs("ingest"))
        ):
            self._ingest(archives, files, input_fingerprint)
            executed_stages.append("ingest")
        downstream_stages = {
            "placeholders": self.derive_placeholders,
            "summary": self.summarize,
            "load": self.load,
        }
        with self._claims().read_once() as claims:
            for name, run_stage in downstream_stages.items():
                if not self._progress.is_finished(name, self._inputs(name)):
                    run_stage(claims=claims)
                    executed_stages.append(name)
        if "load" not in executed_stages:
            self.warehouse.create_tables()
        log.info(
            "stages run: %s", ", ".join(executed_stages) or "none, all were finished"
        )
        return executed_stages

    def read_report(self) -> DataFrame:
        """Read the published summary report."""
        return read_locale_csv(self.spark, self.report.path, SUMMARY_SCHEMA)

    def compare_outputs(self) -> DataFrame:
        """Return each provider row's warehouse line count and total, with the report total for its name and state."""
        warehouse_totals = (
            self.warehouse.expenses()
            .groupBy(PROVIDER_KEY)
            .agg(
                F.count("*").alias("stored_lines"),
                total_of(AMOUNT_COLUMN).alias("stored_total"),
            )
        )
        report_totals = self.read_report().select(
            "Razao_Social", "UF", "Total_Despesas"
        )
        return (
            join_null_safe(self.warehouse.providers(), warehouse_totals, [PROVIDER_KEY])
            .join(
                report_totals.toDF("razao_social", "uf", "report_total"),
                ["razao_social", "uf"],
                "left",
            )
            .select(
                PROVIDER_KEY,
                "razao_social",
                "stored_lines",
                "stored_total",
                "report_total",
            )
        )

    def _ingest(
        self, archives: DataFrame, files: DataFrame, input_fingerprint: str
    ) -> IngestResult:
        if self.one_archive_per:
            result = ingest_selected_archives(
                archives, self.claims.path, self.one_archive_per, self.roles
            )
        else:
            result = ingest_claims(archives, files, self.claims.path, self.roles)
        if result.folder is None:
            raise MissingInputError("none of the landed files is a usable statement")
        self._progress.record("ingest", (input_fingerprint, *self._inputs("ingest")))
        return result

    @contextmanager
    def _recording(self, stage: str) -> Iterator[None]:
        inputs = self._inputs(stage)
        yield
        self._progress.record(stage, inputs)

    def _inputs(self, stage: str) -> tuple:
        """Return the published versions and settings that a stage's output depends on."""
        claims_version = basename(self.claims.current() or "")
        if stage == "ingest":
            return claims_version, self.roles, self.one_archive_per
        if stage == "placeholders":
            return (claims_version,)
        existing_paths = [
            path for path in self.registries if filesystem.exists(self.spark, path)
        ]
        registry_fingerprints = [
            fingerprint(scan_files(self.spark, path, "csv")) for path in existing_paths
        ]
        inputs = (
            claims_version,
            basename(self.placeholders.current() or ""),
            registry_fingerprints,
        )
        return (*inputs, self.period_from_file_name) if stage == "load" else inputs

    def _claims(self) -> ClaimExport:
        return ClaimExport(read_locale_csv(self.spark, self.claims.path))

    def _registry(self, required: bool = True) -> DataFrame | None:
        registry = open_first_available(self.spark, self.registries)
        if registry is None and (required or self.placeholders.current()):
            return open_registry(
                scan_committed_files(self.spark, self.placeholders.require())
            )
        return registry
