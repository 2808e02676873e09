"""Earliest-deadline-first (EDF) scheduling, computed in parallel over spans of slots.

Streams of equal weight share release times and deadlines, so they run round-robin as one `cohort`.
Integer weights that sum to n form fewer than sqrt(2 n) cohorts, regardless of the stream count.

The backlog before a slot (blocks released minus slots elapsed) has a closed form. It can contain
only the latest block of each stream, and it bounds how many blocks can stay pending across that
slot. Within these constraints, the pending blocks are those with the lowest priority. This gives
the initial state of each span, exactly as if all earlier slots had been scheduled sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.llm.rows import ceil_div, floor_div
from rowguard.session import get_shuffle_partitions


class PfairSchedule:
    """EDF schedule for `cohorts`, each given as (weight, member count, maximum block count).

    The weight, stored in the `turns` column, is the number of slots each member gets per period.
    """

    def __init__(
        self, cohorts: Sequence[tuple[int, int, int]], span: int = 1024
    ) -> None:
        self.period = sum(weight * n_members for weight, n_members, _ in cohorts)
        last_deadline = max(
            -(-n_blocks * self.period // weight) for weight, _, n_blocks in cohorts
        )
        self._slots = min(self.period, last_deadline + 1)
        self._span = span
        self._turns, self._members, _ = (
            F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
            for values in zip(*cohorts)
        )
        max_product = (last_deadline + span + 1) * max(cohorts)[0] + 3 * self.period
        self._product_type = "bigint" if max_product < 2**63 else "decimal(38, 0)"

    def release(self, block: Column, weight: Column) -> Column:
        """Return the earliest slot in which a block can be scheduled."""
        return floor_div(block.cast(self._product_type) * self.period, weight)

    def deadline(self, block: Column, weight: Column) -> Column:
        """Return a block's deadline slot (exclusive)."""
        return ceil_div((block + 1).cast(self._product_type) * self.period, weight)

    def phases(self, spark: SparkSession) -> DataFrame:
        """Return the slot (`phase`) for each cohort weight (`turns`) and `turn`, up to one period.

        In a cohort of m members, block j of member i gets turn j * m + i. Deadline ties are broken
        by cohort index.
        """
        n_partitions = min(-(-self._slots // self._span), get_shuffle_partitions(spark))
        starts = spark.range(0, self._slots, self._span, n_partitions).toDF("start")
        by_start = (
            self._latest_blocks(starts)
            .repartition(n_partitions, "start")
            .groupBy("start")
        )
        spans = by_start.agg(
            F.sort_array(F.collect_list("latest"), asc=False).alias("latest")
        )
        order = self._fill_span(F.col("start"), self._served(F.col("latest")))
        slots = spans.select("start", F.posexplode(order).alias("place", "taken"))
        weight = self._turns[F.col("taken.cohort")].alias("turns")
        return slots.select(
            weight, "taken.turn", (F.col("start") + F.col("place")).alias("phase")
        )

    def _released_before(self, slot: Column, weight: Column) -> Column:
        return ceil_div(slot.cast(self._product_type) * weight, self.period)

    def _backlog(self, slot: Column) -> Column:
        released = F.zip_with(
            self._turns,
            self._members,
            lambda weight, n: n * self._released_before(slot, weight),
        )
        return F.aggregate(released, -slot, lambda acc, count: acc + count)

    def _latest_blocks(self, starts: DataFrame) -> DataFrame:
        """Return each cohort's `latest` block released before each `start`.

        `room` is the minimum backlog since that block's release.
        """
        start = F.col("start")
        weight = F.col("turns")
        block = F.col("block")
        span = self._span
        lookback = F.sequence(start - span + 1, start)
        backlogs = F.transform(
            lookback, lambda slot: self._backlog(F.greatest(slot, F.lit(0)))
        )
        release_offset = F.greatest(F.col("release") - start + span, F.lit(0)).cast(
            "int"
        )
        blocks = (
            starts.withColumn("backlogs", backlogs)
            .select("*", F.posexplode(self._turns).alias("cohort", "turns"))
            .withColumn("block", self._released_before(start, weight) - 1)
            .withColumn("release", self.release(block, weight))
            .withColumn(
                "least", F.array_min(F.slice("backlogs", release_offset + 1, span))
            )
        )
        capacity = F.min("least").over(
            Window.partitionBy("cohort", "block").orderBy("start")
        )
        deadline = self.deadline(block, weight).alias("deadline")
        latest = F.struct(deadline, "cohort", "block", "release", "room").alias(
            "latest"
        )
        return blocks.withColumn("room", capacity).select("start", latest)

    def _served(self, latest_blocks: Column) -> Column:
        """Return the turns served per cohort, given `latest_blocks` in ascending priority order."""

        def allocate_backlog(state: Column, current: Column) -> Column:
            n_members = self._members[current["cohort"]]

            def when_released_since(other: Column, value: Column) -> Column:
                return F.when(other["release"] >= current["release"], value)

            def update_state(n_pending: Column) -> Column:
                def reduce_capacity(other: Column, capacity: Column) -> Column:
                    return when_released_since(other, capacity - n_pending).otherwise(
                        capacity
                    )

                count = ((current["block"] + 1) * n_members - n_pending).alias("count")
                served = F.struct(current["cohort"].alias("cohort"), count)
                return F.struct(
                    F.zip_with(latest_blocks, state["rooms"], reduce_capacity).alias(
                        "rooms"
                    ),
                    F.array_append(state["served"], served).alias("served"),
                )

            capacity = F.array_min(
                F.zip_with(latest_blocks, state["rooms"], when_released_since)
            )
            return F.transform(F.array(F.least(n_members, capacity)), update_state)[0]

        initial = F.struct(
            latest_blocks["room"].alias("rooms"),
            F.array().cast("array<struct<cohort: int, count: bigint>>").alias("served"),
        )
        return F.sort_array(
            F.aggregate(latest_blocks, initial, allocate_backlog)["served"]
        )["count"]

    def _fill_span(self, start: Column, served_counts: Column) -> Column:
        """Return the `cohort` and `turn` assigned to each slot of a span."""

        def schedule_slot(state: Column, slot: Column) -> Column:
            def priority_key(turn: Column, cohort: Column) -> Column:
                block = floor_div(turn, self._members[cohort])
                weight = self._turns[cohort]
                sort_key = F.struct(
                    self.deadline(block, weight), cohort.alias("cohort")
                )
                return F.when(self.release(block, weight) <= slot, sort_key)

            def assign_slot(cohort: Column) -> Column:
                counts = F.transform(
                    state["served"], lambda n, index: n + (index == cohort).cast("int")
                )
                assignment = F.struct(
                    cohort.alias("cohort"), state["served"][cohort].alias("turn")
                )
                order = F.array_append(state["order"], assignment)
                return F.struct(counts.alias("served"), order.alias("order"))

            next_cohort = F.array_min(F.transform(state["served"], priority_key))[
                "cohort"
            ]
            return F.transform(F.array(next_cohort), assign_slot)[0]

        initial = F.struct(
            served_counts.alias("served"),
            F.array().cast("array<struct<cohort: int, turn: bigint>>").alias("order"),
        )
        slots = F.sequence(start, F.least(start + self._span, F.lit(self._slots)) - 1)
        return F.aggregate(slots, initial, schedule_slot)["order"]
