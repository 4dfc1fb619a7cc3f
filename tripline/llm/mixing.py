"""Order documents so that every stretch holds its sources in their target proportions.

Each source's documents form blocks. A source with weight w owes its k-th block (from 1) to the slots
from (k - 1) / w to k / w: that is the block's release time and deadline. Giving each slot to the
released block with the earliest deadline meets all deadlines, so no source is ever a whole block
ahead or behind.

When a source has no blocks left, the others go on in the same proportions, and their times move
up accordingly. All times are exact fractions of the weights asked for, so nothing adds up however
long the schedule gets.

Who gets a slot depends on the slots before it. The driver runs through the schedule once and notes
where every stretch of it starts, a few numbers a source; the stretches' places are then worked out in
parallel, and every document finds its slot by a join.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from math import isfinite, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.numbering import numbered
from tripline.sources.tables import read_table

BLOCK_ROWS = 16
# Target weights are sizes to this power, which lifts small sources and holds back large ones.
TEMPERATURE = 0.5
# Slots that one task places at a time.
STRETCH_SLOTS = 1 << 14

_PLACES = "plan_source string, plan_block long, weight double, release long, slot long, deadline long"


class Schedule:
    """Slots for ``blocks[i]`` blocks of each source i, in proportion to ``weights[i]``."""

    def __init__(self, weights: list[float], blocks: list[int]):
        if not all(isfinite(weight) and weight > 0 for weight in weights):
            raise ValueError("weights must be positive")
        exact = [Fraction(weight) for weight in weights]
        whole = lcm(*[weight.denominator for weight in exact])
        self.weights, self.blocks = [int(weight * whole) for weight in exact], blocks
        # In the order in which sources run out: blocks, weight, and what was gone and left until then.
        self.phases, gone, left = [], 0, sum(self.weights)
        for count, weight in sorted(zip(blocks, self.weights), key=lambda source: Fraction(*source)):
            self.phases.append((count, weight, gone, left))
            gone, left = gone + count, left - weight

    def turns(self, taken: list[int], slots: int) -> Iterator[tuple[int, int, float, int, int, int]]:
        """(source, block, share, release, slot, deadline) of the next ``slots`` slots.

        ``taken`` has the number of blocks of each source that are placed already, and is kept up to date.
        """
        waiting: list[tuple] = []
        ready: list[tuple] = []
        phase = [0] * len(taken)

        def wait(source: int) -> None:
            block, weight = taken[source], self.weights[source]
            if block == self.blocks[source]:
                return
            gone, left = self._phase(phase, source, block)
            release, share = gone + block * left // weight, weight / left
            gone, left = self._phase(phase, source, block + 1)
            heappush(waiting, (release, gone - (-(block + 1) * left // weight), source, share))

        for source in range(len(taken)):
            wait(source)
        first = sum(taken)
        for slot in range(first, min(first + slots, sum(self.blocks))):
            while waiting and waiting[0][0] <= slot:
                release, deadline, source, share = heappop(waiting)
                heappush(ready, (deadline, source, release, share))
            deadline, source, release, share = heappop(ready)
            yield source, taken[source], share, release, slot, deadline
            taken[source] += 1
            wait(source)

    def _phase(self, phase: list[int], source: int, block: int) -> tuple[int, int]:
        """Blocks gone and weight left when ``source`` has had ``block`` blocks; moves its phase on."""
        while True:
            count, weight, gone, left = self.phases[phase[source]]
            if block * weight <= count * self.weights[source]:
                return gone, left
            phase[source] += 1

    def stretches(self, slots: int) -> list[list[int]]:
        """The blocks taken at the start of every stretch of so many slots."""
        taken, starts = [0] * len(self.blocks), []
        for first in range(0, sum(self.blocks), slots):
            starts.append(taken.copy())
            if first + slots < sum(self.blocks):
                deque(self.turns(taken, slots), maxlen=0)
        return starts


def _places(spark: SparkSession, sources: list[str | None], schedule: Schedule) -> DataFrame:
    """The slot of every block."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for taken in batch.column("taken").to_pylist():
                source, *others = zip(*schedule.turns(taken, slots))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([sources[i] for i in source], pa.string()), *map(pa.array, others)],
                    ["plan_source", "plan_block", "weight", "release", "slot", "deadline"])

    slots = STRETCH_SLOTS
    starts = spark.createDataFrame([(taken,) for taken in schedule.stretches(slots)], "taken array<long>")
    return starts.mapInArrow(place, _PLACES)


def mixed(documents: DataFrame, weights: dict[str | None, float] | None = None,
          block_rows: int = BLOCK_ROWS, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The place of every document in the mix: sort by ``slot``, then ``offset``.

    Gives ``doc_id``, ``source``, ``weight`` (its share among the sources left at its release), ``block``,
    ``release``, ``slot``, ``deadline`` and ``offset`` in the block. ``weights`` names a positive weight for
    every source that occurs, None for documents without one; by default weights are tempered sizes.
    No document is left out or repeated. Other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"))
    sizes = {row["source"]: row["count"] for row in rows.groupBy("source").count().collect()}
    weights = weights or {source: size ** TEMPERATURE for source, size in sizes.items()}
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"no weight for {sorted(map(str, missing))}")
    sources = sorted(sizes, key=lambda source: (source is not None, source or ""))
    schedule = Schedule([weights[source] for source in sources],
                        [-(-sizes[source] // block_rows) for source in sources])
    placed = numbered(rows, "source", "doc_id", [], "row").select(
        "doc_id", "source", F.floor(F.col("row") / block_rows).alias("block"),
        (F.col("row") % block_rows).cast("int").alias("offset"))
    # Spark takes the places for as small as the stretches they come from, and would broadcast them.
    places = _places(documents.sparkSession, sources, schedule).hint("merge")
    return (placed.join(places, F.col("source").eqNullSafe(F.col("plan_source"))
                        & (F.col("block") == F.col("plan_block")))
            .select("doc_id", "source", "weight", "block", "release", "slot", "deadline", "offset"))


def document_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by tempered size."""
    return mixed(read_table(spark, data_dir, "documents"))
