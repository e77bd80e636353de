"""Vector similarity join on Spark.

The join strategy depends on the target count. A small target set is broadcast, and probes are
searched within their partitions without a shuffle. A larger set is split into shards of nearby
vectors; each probe is routed only to shards that could contain a match, and the per-shard results
are merged. Dense regions span several shards and hot shards are salted across several tasks, so
task input stays bounded as the data grows. Both strategies return the same rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.tasks import broadcast, task_count
from foldcensus.vectors.blocks import Block
from foldcensus.vectors.cells import Cells, collapse_rings
from foldcensus.vectors.embeddings import as_matrix, normalize_rows, unit_matrix
from foldcensus.vectors.sampling import hash_sample, downsample
from foldcensus.vectors.search import (
    MATCH_COLUMNS,
    ROUTE_COLUMNS,
    VectorSearch,
    ShardLayout,
)
from foldcensus.vectors.selections import (
    BestPerTagSelector,
    ConnectivitySelector,
    TopKSelector,
)


@dataclass(frozen=True)
class IndexLimits:
    """Row limits that bound driver and per-task memory use. Each vector takes under 1 kB."""

    broadcast_targets: int = 50_000
    shard_targets: int = 32_768
    task_probes: int = 32_768
    cells: int = 32_768
    sample_per_cell: int = 8
    probe_sample: int = 1_000
    crowd: int = 2_000


DEFAULT_LIMITS = IndexLimits()

# Salt buckets (lanes) vary widely in cost, so run several tasks per core to balance the load.
_TASKS_PER_LANE = 4


class Calibration(NamedTuple):
    """A calibrated search ``depth``, reusable for other probes if based on enough matches."""

    depth: int
    is_reusable: bool


class VectorIndex:
    """Index over ``targets``: rows with a unique ``target_id``, a ``tag`` and a valid ``embedding``.

    Probes must have a unique ``domain_id`` and a valid ``embedding``. Results contain every probe
    column except ``embedding``, plus the ``target_id``, ``tag`` and ``score`` of the match. The
    score is the double-precision cosine similarity, rounded to six decimals. Pass ``n_targets`` to
    avoid counting the targets.
    """

    def __init__(
        self,
        targets: DataFrame,
        limits: IndexLimits = DEFAULT_LIMITS,
        n_targets: int | None = None,
    ):
        self._spark = targets.sparkSession
        self._limits = limits
        self._n_targets = targets.count() if n_targets is None else n_targets
        self._is_sharded = self._n_targets > limits.broadcast_targets
        self._targets = to_collect = targets.select("target_id", "tag", "embedding")
        if self._is_sharded:
            sample_size = self._n_cells * limits.sample_per_cell
            to_collect = hash_sample(
                self._targets, self._n_targets, "target_id", sample_size
            )
        self._in_memory = to_collect.toArrow()

    def nearest(
        self,
        probes: DataFrame,
        k: int = 1,
        min_score: float | None = None,
        avoid: str | None = None,
        depth: int | None = None,
    ) -> DataFrame:
        """Return each probe's top ``k`` targets with their ``rank``, breaking ties by smallest id.

        Targets whose tag equals the probe column named by ``avoid`` are excluded. Setting ``depth``
        makes the search approximate: each probe scans only that many of its nearest cells. A probe
        with a null ``embedding`` is returned once, with null match columns.
        """
        selector = TopKSelector(k, -1.0 if min_score is None else min_score)
        search = VectorSearch(selector, _passthrough_columns(probes), avoid)
        if self._n_targets:
            search = replace(search, depth=depth)
        matches = self._join(probes, search).drop("n_targets")
        if not self._is_sharded:
            return matches
        ranked = matches.withColumn("rank", _rank_within_group("domain_id")).filter(
            col("rank") <= k
        )
        return ranked.withColumn(
            "rank", when(isnotnull("score"), col("rank").cast("long"))
        )

    def best(
        self, probes: DataFrame, min_score: float = -1.0, avoid: str | None = None
    ) -> DataFrame:
        """Return one row per probe with its best target, or nulls if none reaches ``min_score``."""
        if self._is_sharded:
            matches = self.nearest(probes, 1, min_score, avoid)
            matches = matches.select("domain_id", "target_id", "tag", "score")
            return probes.drop("embedding").join(matches, "domain_id", "left")
        search = VectorSearch(
            TopKSelector(1, min_score),
            _passthrough_columns(probes),
            avoid,
            keep_unmatched=True,
        )
        return self._join(probes, search).drop("rank", "n_targets")

    def best_per_tag(self, probes: DataFrame, min_score: float) -> DataFrame:
        """Return the best match for each probe and tag.

        ``n_targets`` counts the targets with that tag that score at least ``min_score``.
        """
        matches = self._join(
            probes,
            VectorSearch(BestPerTagSelector(min_score), _passthrough_columns(probes)),
        ).drop("rank")
        if not self._is_sharded:
            return matches
        total = F.sum("n_targets").over(Window.partitionBy("domain_id", "tag"))
        merged = matches.withColumns(
            {"place": _rank_within_group("domain_id", "tag"), "n_targets": total}
        )
        return merged.filter(col("place") == 1).drop("place")

    def connections(self, probes: DataFrame, min_score: float) -> DataFrame:
        """Return ``(domain_id, target_id)`` edges with the match graph's connected components."""
        search = VectorSearch(ConnectivitySelector(min_score), ["domain_id"])
        return self._join(probes, search).select("domain_id", "target_id")

    def release(self) -> None:
        """Unpersist the broadcast variables on the executors. A later search rebroadcasts them."""
        for value in vars(self).values():
            if isinstance(value, Broadcast):
                value.unpersist()

    def _join(self, probes: DataFrame, search: VectorSearch) -> DataFrame:
        schema = _extend_schema(
            probes.select(search.carried),
            self._targets.drop("embedding").schema,
            MATCH_COLUMNS,
        )
        if self._is_sharded or search.depth is not None:
            search = replace(search, cells=self._cells)
        if self._is_sharded:
            return self._join_shards(probes, search, schema)
        block = self._flat_block if search.depth is None else self._cell_block

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search.matches(batch, block.value)

        return probes.mapInArrow(search_block, schema)

    def _join_shards(
        self, probes: DataFrame, search: VectorSearch, schema: StructType
    ) -> DataFrame:
        """Route probes to shards, salt each shard by probe count, and search each salt bucket."""
        shards, layout = self._shards
        sample = self._floor_block

        def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search.routed(batch, layout.value, sample.value)

        def search_bucket(bucket_probes: pa.Table, targets: pa.Table) -> pa.Table:
            zones = targets["zone"].to_numpy()
            block = Block(
                targets, zones if search.depth is None else collapse_rings(zones)
            )
            batch = pa.concat_batches(bucket_probes.to_batches())
            return pa.Table.from_batches(search.matches(batch, block))

        routed = checkpoint_to_parquet(
            probes.mapInArrow(route_probes, _extend_schema(probes, ROUTE_COLUMNS))
        )
        shard_probes = routed.withColumn("shard", explode("shards")).drop("shards")
        n_salts = ceil(count("*") / self._limits.task_probes).alias("n_lanes")
        salt_counts = checkpoint_to_parquet(shard_probes.groupBy("shard").agg(n_salts))

        def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
            salted = (
                df.join(salt_counts, "shard").withColumn("lane", salt).drop("n_lanes")
            )
            repartitioned = salted.repartition(
                _TASKS_PER_LANE * task_count(self._spark), "shard", "lane"
            )
            return repartitioned.groupBy("shard", "lane")

        probe_salt = pmod(xxhash64("domain_id"), col("n_lanes"))
        all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
        cogrouped = group_by_salted_shard(shard_probes, probe_salt).cogroup(
            group_by_salted_shard(shards, all_salts)
        )
        null_probes = routed.filter(isnull("bar")).select(search.carried)
        return cogrouped.applyInArrow(search_bucket, schema).unionByName(
            null_probes, allowMissingColumns=True
        )

    def calibrate(
        self,
        probes: DataFrame,
        recall: float,
        k: int = 1,
        min_score: float | None = None,
        avoid: str | None = None,
    ) -> Calibration:
        """Estimate the ``depth`` at which :meth:`nearest` achieves the given ``recall``.

        The estimate comes from an exact search of sampled probes and includes a safety margin of
        two standard errors. The sample grows until it has enough matches to support that margin.
        """
        n_probes = probes.count()
        sample_size = self._limits.probe_sample
        while True:
            sample = downsample(probes, n_probes, "domain_id", sample_size)
            sample = sample.withColumn("probe", col("embedding"))
            exact_matches = self.nearest(sample, k, min_score, avoid)
            pairs = self._targets.join(
                exact_matches.select("target_id", "probe"), "target_id"
            )
            pairs = pairs.select("probe", "embedding").toArrow()
            n_required = len(pairs) * recall
            quantile_index = math.ceil(
                n_required + 2 * math.sqrt(n_required * (1 - recall))
            )
            if quantile_index < len(pairs) or sample_size >= n_probes:
                break
            sample_size *= 4
        if not len(pairs):
            return Calibration(1, is_reusable=False)
        depths = self._cells.value.depths(
            normalize_rows(as_matrix(pairs["probe"])), unit_matrix(pairs)
        )
        depth = int(np.sort(depths)[min(quantile_index, len(pairs) - 1)])
        return Calibration(depth, is_reusable=quantile_index < len(pairs))

    @property
    def _n_cells(self) -> int:
        """Number of cells. Finer cells give tighter bounds, which pays off when shuffling probes."""
        multiplier = 16 if self._is_sharded else 2
        return min(self._limits.cells, multiplier * math.isqrt(self._n_targets))

    @cached_property
    def _cells(self) -> Broadcast:
        return broadcast(
            self._spark, Cells.fit(unit_matrix(self._in_memory), self._n_cells)
        )

    @cached_property
    def _flat_block(self) -> Broadcast:
        return broadcast(self._spark, Block(self._in_memory))

    @cached_property
    def _cell_block(self) -> Broadcast:
        zones = self._cells.value.zones(unit_matrix(self._in_memory))
        return broadcast(self._spark, Block(self._in_memory, collapse_rings(zones)))

    @cached_property
    def _floor_block(self) -> Broadcast:
        """The most central sampled target in each cell, so every probe has a nearby target."""
        zones = self._cells.value.zones(unit_matrix(self._in_memory))
        zone_order = np.argsort(zones, kind="stable")
        _, first_indices = np.unique(
            collapse_rings(zones[zone_order]), return_index=True
        )
        return broadcast(
            self._spark, Block(self._in_memory.take(zone_order[first_indices]))
        )

    @cached_property
    def _shards(self) -> tuple[DataFrame, Broadcast]:
        """The targets with ``zone`` and ``shard`` columns, and the broadcast shard layout.

        Targets are range-partitioned by zone into equal-sized shards. The number of zones is
        bounded, so their counts are safe to collect. A target's offset within its zone's range
        comes from a hash of its id.
        """
        cells = self._cells
        shard_size = self._limits.shard_targets

        def add_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "zone", pa.array(cells.value.zones(unit_matrix(batch)))
                )

        schema = _extend_schema(self._targets, "zone BIGINT")
        zoned_targets = checkpoint_to_parquet(
            self._targets.mapInArrow(add_zones, schema)
        )
        zone_counts = zoned_targets.groupBy("zone").count().toArrow().sort_by("zone")
        ends = np.cumsum(zone_counts["count"].to_numpy())
        starts = ends - zone_counts["count"].to_numpy()
        layout = ShardLayout(
            zone_counts["zone"].to_numpy(),
            starts // shard_size,
            (ends - 1) // shard_size,
        )
        zone_counts = self._spark.createDataFrame(
            zone_counts.append_column("start", [starts])
        )
        offset = col("start") + pmod(xxhash64("target_id"), col("count"))
        shards = zoned_targets.join(F.broadcast(zone_counts), "zone").select(
            *zoned_targets.columns, floor(offset / shard_size).alias("shard")
        )
        return shards, broadcast(self._spark, layout)


def _passthrough_columns(probes: DataFrame) -> list[str]:
    return [name for name in probes.columns if name != "embedding"]


def _extend_schema(df: DataFrame, *extra_schemas: StructType | str) -> StructType:
    schemas = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
        for schema in extra_schemas
    )
    return StructType(
        [field for schema in (df.schema, *schemas) for field in schema]
    ).toNullable()


def _rank_within_group(*partition_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "target_id")
    )
