"""Streaming jobs that build reports and family totals from incoming files."""

from pyspark.sql import DataFrame

from foldcensus.filesystem import OrganismFolders
from foldcensus.operators import hit_files, reports, summaries
from foldcensus.sinks.named_files import write_reports
from foldcensus.streaming.job import StreamingJob, commit_once


class ReportWriterJob(StreamingJob):
    """Parses incoming hit files into the ``reports`` table, routing failures to ``quarantine``.

    If ``report_folders`` is set, each report is also written there as a ``<id>.parsed`` file.
    """

    def __init__(
        self,
        search_output: DataFrame,
        output_dir: str,
        report_folders: OrganismFolders | None = None,
    ):
        super().__init__(hit_files.verdicts(search_output), output_dir)
        self._report_folders = report_folders
        self.reports = self._table("reports", self._stream.schema)
        self.quarantine = self._table("quarantine", self._stream.schema)

    def store(self, batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            if self._report_folders:
                write_reports(batch.filter(hit_files.is_ok()), self._report_folders)
            commit_once(self.reports, batch.filter(hit_files.is_ok()), label)
            commit_once(self.quarantine, batch.filter(~hit_files.is_ok()), label)
        finally:
            batch.unpersist()
        self.reports.merge_recent()
        self.quarantine.merge_recent()

    def result(self) -> DataFrame:
        return self.reports.appended().union(self.quarantine.appended())


class FamilySummaryJob(StreamingJob):
    """Adds each batch of reports to the totals in ``summary``, which is the job's only state."""

    def __init__(self, report_files: DataFrame, organisms: DataFrame, output_dir: str):
        super().__init__(reports.extract_family_counts(report_files), output_dir)
        self._organisms = organisms
        self.summary = self._table(
            "summary", "organism STRING, cath_id STRING, count DECIMAL(38)"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        totals = summaries.compute_exact_totals(
            batch.union(self.summary.latest()), self._organisms
        )
        commit_once(self.summary, totals, label)

    def result(self) -> DataFrame:
        return summaries.compute_totals(self.summary.latest(), self._organisms)
