"""Study jobs. Each reads upstream results from the output directory, so it can run independently."""

import copy
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from wardspan.cohort import assembly, summaries
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import parse_chain_number
from wardspan.functions.numbers import sum_or_zero
from wardspan.operators.frames import (
    attach_features,
    content_fingerprint,
    fill_zero,
    union_with_label,
)
from wardspan.plans.outputs import (
    CHAIN_TABLE,
    COHORT,
    SITE_HISTOGRAM,
    SITE_SUMMARY,
    SITE_THRESHOLDS,
    output_columns,
)
from wardspan.reports import diagnostics, thresholds
from wardspan.reports.thresholds import quantile_columns
from wardspan.session import run_concurrently
from wardspan.sources import files
from wardspan.sources.catalog import TableLayout, publish_table
from wardspan.sources.csv_files import read_csv, read_external_csv, write_csv
from wardspan.sources.jdbc import Database, write_jdbc
from wardspan.sources.scratch import Scope, materialize, new_scratch_path, scratch_scope
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.stays.markers import chain_markers
from wardspan.vocabulary import concept_sets

logger = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "scratch"
PUBLISHED_TABLE = "icu_visits_with_chains"
CHAIN_WINDOWS_VIEW = "chain_windows"
_ICU_FLAGS = ("icu_level_care", "has_procedure", "has_drugs")
_CHAINS_PER_BUCKET = 10_000_000
_MIN_BUCKETS = 4
_SOURCE_MARKER = "_CHAIN_TABLE"


class StepFailed(RuntimeError):
    """Raised when a study step fails, with the original exception chained as the cause."""


class _StoredChains(NamedTuple):
    """A materialized chain table, its row count, and its version ID at materialization time."""

    rows: DataFrame
    n_rows: int
    origin: str | None


@contextmanager
def _step_scope(description: str) -> Iterator[Scope]:
    logger.info("Starting to %s", description)
    try:
        with scratch_scope() as scope:
            yield scope
    except Exception as error:
        raise StepFailed(f"Could not {description}: {error}") from error


def _log_report(title: str, report: DataFrame) -> None:
    """Collect and log a report. Use only for reports with a small, fixed number of rows."""
    lines = [report.columns, *report.collect()]
    logger.info("%s\n%s", title, "\n".join("\t".join(map(str, line)) for line in lines))


def typed_chain_windows(markers: DataFrame) -> DataFrame:
    """Select each chain's numeric key and time bounds for joining to events in SQL."""
    chain_id = parse_chain_number(col(CHAIN_KEY)).alias("chain_id")
    return markers.select("person_id", "src_name", chain_id, "chain_start", "chain_end")


class Study:
    """The study pipeline for a given source, configuration and CSV output directory.

    ``output`` defaults to a scratch directory that lasts until the application ends. If
    ``chain_file`` is set, downstream steps read chains from that external CSV file or directory.
    Each step computes its full result before overwriting an output, and raises ``StepFailed``
    on failure. ``rows_written`` holds the row count of each output written by this study.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None,
        config: StudyConfig = PROTOCOL_CONFIG,
        output: str | None = None,
        chain_file: str | None = None,
    ):
        self.spark = spark
        self.tables = ClinicalTables(spark, source)
        self.config = config
        self.output = output or new_scratch_path(spark, "study")
        self.chain_file = chain_file
        self.rows_written: dict[str, int] = {}
        self._lasting_output = output
        self._stamp_by_listing: dict[str, str] = {}
        self._chains: _StoredChains | None = None

    def with_stored_chains(self, prebuilt_chains: DataFrame | None = None) -> "Study":
        """Return a study whose downstream steps share one materialized chain table.

        Pass the result of ``build_chain_table`` as ``prebuilt_chains`` to reuse it. Otherwise the
        CSV is parsed eagerly and materialized for the lifetime of the caller's scratch scope.
        """
        if self._chains and prebuilt_chains is None:
            return self
        with _step_scope("read the chain table") as scope:
            output_df = self.read(CHAIN_TABLE)
            chain_version = self._origin(CHAIN_TABLE)
            if prebuilt_chains is None:
                observation = Observation()
                chains = scope.keep(
                    materialize(
                        output_df.observe(observation, count("*").alias("rows"))
                    )
                )
                n_rows = observation.get["rows"]
            else:
                chains, n_rows = prebuilt_chains, self.rows_written[CHAIN_TABLE]
        cached_study = copy.copy(self)
        cached_study._chains = _StoredChains(chains, n_rows, chain_version)
        return cached_study

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return files.join(self.output, name)

    def read(self, name: str) -> DataFrame:
        """Read the named output using its declared schema.

        Raises:
            FileNotFoundError: if the output is missing, incomplete, or built from a different
                version of the chain table.
        """
        columns = output_columns(self.config)[name]
        if name == CHAIN_TABLE and self._chains:
            return self._chains.rows
        if name == CHAIN_TABLE and self.chain_file:
            return read_external_csv(self.spark, self.chain_file, columns)
        if not files.is_complete(self.spark, self.path(name)):
            raise FileNotFoundError(f"There is no complete output at {self.path(name)}")
        if self._origin(CHAIN_TABLE) not in (None, self._origin(name)):
            raise FileNotFoundError(
                f"{self.path(name)} is stale: the chain table has changed"
            )
        return read_csv(self.spark, self.path(name), columns)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named output with ``rows`` and read it back."""
        if name == CHAIN_TABLE:
            self._chains = None
        chain_version = (
            uuid4().hex if name == CHAIN_TABLE else self._origin(CHAIN_TABLE)
        )
        # Observe the row count in the write stage, where retried tasks are not double-counted.
        observation = Observation()
        write_csv(rows.observe(observation, count("*").alias("rows")), self.path(name))
        self.rows_written[name] = observation.get["rows"]
        files.write_text(
            self.spark, files.join(self.path(name), _SOURCE_MARKER), chain_version or ""
        )
        files.mark_complete(self.spark, self.path(name))
        logger.info("Wrote %s", self.path(name))
        return self.read(name)

    def build_concept_sets(self) -> dict[str, DataFrame]:
        """Register both concept sets as views and return them as ``build_chain_table`` kwargs."""
        with _step_scope("build the concept sets"):
            procedures, vasopressors = run_concurrently(
                self.spark,
                lambda: concept_sets.register_procedure_set(self.tables),
                lambda: concept_sets.register_vasopressor_set(self.tables),
            )
        return {"procedure_concepts": procedures, "vasopressor_concepts": vasopressors}

    def build_chain_table(self, **prebuilt_concept_sets: DataFrame) -> DataFrame:
        """Chain visits, flag intensive care, and write the table that all downstream jobs read."""
        with _step_scope("build the chain table") as scope:
            if self.chain_file:
                raise ValueError(f"this study takes its chains from {self.chain_file}")
            markers = materialize(
                chain_markers(self.tables, self.config, **prebuilt_concept_sets)
            )
            self.write(CHAIN_TABLE, markers)
            logger.info("The chain table has %d chains", self.rows_written[CHAIN_TABLE])
            return scope.keep(markers)

    def reload_chain_table(self) -> DataFrame:
        """Read the chain table, add ``chain_id``, and register the chain windows as a view."""
        markers = self.read(CHAIN_TABLE)
        materialize(typed_chain_windows(markers), CHAIN_WINDOWS_VIEW)
        return markers.withColumn("chain_id", parse_chain_number(col(CHAIN_KEY)))

    def build_site_summary(self) -> DataFrame:
        """Write each site's counts and percentages."""
        with _step_scope("summarize the sites"):
            report = diagnostics.site_summary(self.read(CHAIN_TABLE))
            return self._write_report(SITE_SUMMARY, report)

    def log_diagnostics(self) -> None:
        """Log the totals per ICU reason. No patient-level data is logged."""
        with _step_scope("total the ICU reasons"):
            _log_report(
                "Stays by reason", diagnostics.reason_totals(self.read(CHAIN_TABLE))
            )

    def build_site_thresholds(self) -> DataFrame:
        """Write each site's monitoring quantiles."""
        with _step_scope("compute the site thresholds"):
            report = thresholds.site_thresholds(self.read(CHAIN_TABLE), self.config)
            return self._write_report(SITE_THRESHOLDS, report)

    def build_site_histogram(self) -> DataFrame:
        """Write each site's histogram of monitoring rates."""
        with _step_scope("compute the site histogram"):
            report = thresholds.site_histogram(self.read(CHAIN_TABLE), self.config)
            return self._write_report(SITE_HISTOGRAM, report, "bin")

    def merged_cohort(self) -> DataFrame:
        """Return all adult stays in the chain table with their cohort columns."""
        return assembly.merged_cohort(self.read(CHAIN_TABLE), self.tables, self.config)

    def build_cohort(self) -> DataFrame:
        """Write the ICU cohort and log the merged and ICU cohort sizes and insulin band counts."""
        with _step_scope("build the cohort") as scope:
            merged_df = materialize(self.merged_cohort())
            icu_df = assembly.icu_cohort(merged_df, self.config)
            sizes = summaries.cohort_sizes({"merged": merged_df, "icu": icu_df})
            run_concurrently(
                self.spark,
                lambda: self.write(COHORT, icu_df),
                lambda: _log_report("Cohort sizes", sizes),
                lambda: _log_report(
                    "Insulin bands", summaries.insulin_band_counts(icu_df)
                ),
            )
            scope.keep(merged_df)
        return icu_df

    def publish(self, namespace: str | None = DEFAULT_NAMESPACE) -> DataFrame | None:
        """Publish the chain table to the Spark catalog with a layout optimized for lookups.

        Skipped if ``namespace`` is None.
        """
        if not namespace:
            return None
        with _step_scope("publish the chain table"):
            markers = self.read(CHAIN_TABLE)
            n_rows = self._chains.n_rows if self._chains else markers.count()
            n_buckets = max(n_rows // _CHAINS_PER_BUCKET, _MIN_BUCKETS)
            layout = TableLayout("src_name", "person_id", _ICU_FLAGS, n_buckets)
            return publish_table(
                markers,
                namespace,
                PUBLISHED_TABLE,
                layout,
                self._lasting_output,
                n_rows,
            )

    def publish_to_database(
        self, database: Database, namespace: str | None = DEFAULT_NAMESPACE
    ) -> None:
        """Publish the chain table over JDBC, with indexes on site, patient and ICU flags."""
        if not namespace:
            return
        with _step_scope("publish the chain table to the database"):
            target = replace(database, namespace=namespace)
            indexes = [["src_name"], ["person_id"], _ICU_FLAGS]
            write_jdbc(self.read(CHAIN_TABLE), target, PUBLISHED_TABLE, indexes)

    def run(self, cohort: bool = True, namespace: str | None = None) -> DataFrame:
        """Run all jobs in order, stopping at the first failure, and return the ``inventory``.

        Set ``cohort=False`` to skip the cohort. The chain table is published if ``namespace`` is set.
        """
        if not self.chain_file:
            with scratch_scope():
                self.build_chain_table(**self.build_concept_sets())
        self.log_diagnostics()
        self.build_site_summary()
        self.build_site_thresholds()
        self.build_site_histogram()
        self.publish(namespace)
        if cohort:
            with scratch_scope():
                self.build_cohort()
        return self.inventory(
            [name for name in output_columns() if cohort or name != COHORT]
        )

    def inventory(self, names: list[str]) -> DataFrame:
        """Return the row, column and chain counts of each named output."""
        chain_count_exprs = {
            CHAIN_TABLE: count_distinct(CHAIN_KEY),
            SITE_SUMMARY: sum_or_zero("chains"),
            SITE_THRESHOLDS: sum_or_zero("n"),
            SITE_HISTOGRAM: sum_or_zero("chains"),
            COHORT: count_distinct(CHAIN_KEY),
        }

        def summarize_output(name: str) -> DataFrame:
            output_df = self.read(name)
            return output_df.agg(
                count("*").alias("n_rows"),
                lit(len(output_df.columns)).alias("n_columns"),
                chain_count_exprs[name].alias("n_chains"),
            )

        return union_with_label(
            {name: summarize_output(name) for name in names}, "output_name"
        )

    def site_overview(self, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
        """Summarize the written reports, the published table and the cohort by site."""

        def aggregate_by_site(
            rows: DataFrame, count_alias: str, *agg_exprs: str
        ) -> DataFrame:
            return rows.groupBy("src_name").agg(
                count("*").alias(count_alias), *map(expr, agg_exprs)
            )

        cohort_agg_exprs = (
            "sum(insulin_count) AS insulin_sum",
            "sum(status) AS status_sum",
            "avg(twa_glucose) AS mean_glucose",
        )
        site_metrics = [
            self.read(SITE_THRESHOLDS).select(
                "src_name", [*quantile_columns(self.config)][-1]
            ),
            aggregate_by_site(self.read(SITE_HISTOGRAM), "histogram_rows"),
            aggregate_by_site(
                self.spark.table(f"{namespace}.{PUBLISHED_TABLE}"), "published_rows"
            ),
            aggregate_by_site(self.read(COHORT), "cohort_rows", *cohort_agg_exprs),
        ]
        sites = self.read(SITE_SUMMARY).select("src_name", "chains", "n_icu")
        count_cols = (
            "histogram_rows",
            "published_rows",
            "cohort_rows",
            "insulin_sum",
            "status_sum",
        )
        return fill_zero(attach_features(sites, site_metrics, ["src_name"]), count_cols)

    def _origin(self, name: str) -> str | None:
        """Return the chain table's version ID, or the version a downstream output was built from."""
        if name == CHAIN_TABLE and self._chains:
            return self._chains.origin
        if name == CHAIN_TABLE and self.chain_file:
            return self._chain_file_stamp()
        marker_path = files.join(self.path(name), _SOURCE_MARKER)
        return (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else None
        )

    def _chain_file_stamp(self) -> str:
        """Return the chain file's content fingerprint, cached until its file listing changes.

        The listing is not a reliable version ID, because hosts may report different modification
        times for the same shared file.
        """
        cache_key = content_fingerprint(files.listing(self.spark, [self.chain_file]))
        if not (fingerprint := self._stamp_by_listing.get(cache_key)):
            fingerprint = content_fingerprint(self.spark.read.text(self.chain_file))
            self._stamp_by_listing = {cache_key: fingerprint}
        return fingerprint

    def _write_report(self, name: str, report: DataFrame, *sort_cols: str) -> DataFrame:
        # Reports have only a few rows per site. A single partition avoids the sort's sampling pass.
        coalesced_df = materialize(report).coalesce(1)
        return self.write(name, diagnostics.order_by_site(coalesced_df, *sort_cols))
