"""Streaming jobs for ingesting hits and labelling domains."""

from pyspark.sql import DataFrame

from foldcensus.operators import library_search
from foldcensus.operators.hit_store import deduplicate_hits
from foldcensus.schemas import HIT_KEY, STORED_HITS_SCHEMA
from foldcensus.streaming.job import StreamingJob, commit_once
from foldcensus.streaming.log import HourlyLog, epoch_hour, get_distinct_hours

_MATCHES_SCHEMA = (
    "domain_id BIGINT, status STRING, target_id BIGINT, cath_id STRING, score DOUBLE"
)


class HitIngest(StreamingJob):
    """Deduplicates incoming hits and appends the new ones to the ``hits`` table.

    Duplicates can arrive arbitrarily late, so streaming state would have to hold every key forever.
    Batches are anti-joined against a compact ``keys`` table instead. Duplicates have the same
    ``loaded_at``, so only the keys for the hours present in the batch are read.
    """

    def __init__(self, hits: DataFrame, output_dir: str):
        super().__init__(hits, output_dir)
        self.hits = self._table("hits", STORED_HITS_SCHEMA, by_organism=True)
        self.keys = HourlyLog(
            self._table("keys", _select_dedup_keys(hits).schema, sorted_by="hour")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        hours = get_distinct_hours(batch, "loaded_at")
        new_hits = deduplicate_hits(batch).join(
            self.keys.during(hours), HIT_KEY, "left_anti"
        )
        commit_once(self.hits, new_hits, label)
        self.keys.append(_select_dedup_keys(self.hits.labelled(label)), hours, label)
        self.hits.merge_recent()

    def result(self) -> DataFrame:
        return self.hits.appended()


def _select_dedup_keys(hits: DataFrame) -> DataFrame:
    return hits.select(*HIT_KEY, epoch_hour("loaded_at"))


class DomainLabeller(StreamingJob):
    """Appends each incoming domain's best match in a static library to the ``matches`` table."""

    def __init__(
        self, domains: DataFrame, library: DataFrame, min_score: float, output_dir: str
    ):
        super().__init__(domains.select("domain_id", "embedding"), output_dir)
        self._index = library_search.build_library_index(library)
        self._min_score = min_score
        self.matches = self._table("matches", _MATCHES_SCHEMA)

    def store(self, batch: DataFrame, label: str) -> None:
        match_results = library_search.match_domains(
            batch, self._index, self._min_score
        )
        commit_once(self.matches, match_results, label)
        self.matches.merge_recent()

    def result(self) -> DataFrame:
        return self.matches.appended()
