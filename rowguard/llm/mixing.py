"""Mixing sources to target weights by Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

The documents of each source are shuffled, laid end to end and cut into blocks of equal size. Block
j of a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Each slot goes to the released block with the earliest deadline. After any t slots, every source has
then had w * t blocks, give or take less than one.

The schedule repeats once every source has had its whole number of turns. One period of it is
therefore all that is worked out, and every block finds its slot by arithmetic. Only built-in
functions are used, and text is shuffled only to write the blocks themselves out.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.pfair import PfairSchedule
from rowguard.llm.rows import ceil_div, floor_div, with_offsets
from rowguard.operators.joins import hot_key_join
from rowguard.sources.scratch import materialize

# Weights by source. The key None stands for one pool of all sources not named, and of null.
Weights = Mapping[str | None, float]

BLOCK_SIZE = 4096

# The keys of streams begin with these, so that the pool differs from every name and sorts last.
_NAMED, _POOL = "+", "-"

# Shares of this many slots are finer than a float tells apart, and slots still fit in 64 bits.
_MAX_PERIOD = 10**18


def _simplify_ratio(ratio: Fraction) -> Fraction:
    """The plain fraction, such as 1/3 for 0.1 / 0.3, if it differs only by the error of floats."""
    plain = ratio.limit_denominator(10**9)
    return plain if math.isclose(plain, ratio, rel_tol=1e-15) else ratio


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """The smallest whole numbers in the weights' proportions, to the precision of floats."""
    largest = Fraction(float(max(weights)))
    ratios = [_simplify_ratio(Fraction(float(weight)) / largest) for weight in weights]
    unit = math.lcm(*(ratio.denominator for ratio in ratios))
    unit = min(unit, int(_MAX_PERIOD / math.fsum(ratios)))
    return [max(1, round(ratio * unit)) for ratio in ratios]


def _with_weighted_turns(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add `turns` in proportion to `weights`, and leave out the streams that have none."""
    given = {
        _POOL if name is None else _NAMED + name: w for name, w in weights.items() if w
    }
    streams = [
        row.stream for row in sizes.filter(F.col("stream").isin(list(given))).collect()
    ]
    turns = (
        _to_integer_weights([given[stream] for stream in streams]) if streams else []
    )
    by_stream = F.map_from_arrays(
        F.lit(streams).cast("array<string>"), F.lit(turns).cast("array<bigint>")
    )
    return sizes.withColumn(
        "turns", F.try_element_at(by_stream, F.col("stream"))
    ).dropna()


def _with_tempered_turns(sizes: DataFrame) -> DataFrame:
    """Add `turns`: a stream's blocks, or their geometric mean with the average if this is less.

    They are whole blocks, so one period takes all of every stream that is not above the average.
    """
    blocks = F.col("blocks")
    average = sizes.agg(F.avg("blocks")).first()[0] or 0
    tempered = F.round(F.sqrt(blocks * average)).cast("bigint")
    return sizes.withColumn("turns", F.least(blocks, tempered))


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _stream_key(weights: Weights | None) -> Column:
    """A key that is never null for a row's source, or for the pool if `weights` do not name it."""
    source = F.col("source").cast("string")
    if weights is not None:
        source = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
    return F.coalesce(F.concat(F.lit(_NAMED), source), F.lit(_POOL)).alias("stream")


def _measure_documents(
    docs: DataFrame, size: Column | None, seed: int, *carried: str
) -> DataFrame:
    size = F.greatest(
        (F.length("text") + 1 if size is None else size).cast("bigint"), F.lit(1)
    )
    source = F.col("source").cast("string")
    measured = docs.select("doc_id", source, size, _shuffle_key(seed), *carried)
    return materialize(
        measured.toDF("doc_id", "source", "size", "shuffle_key", *carried)
    )


class _Schedule:
    """The slots of measured documents. Each source with weight and documents is a `stream`."""

    def __init__(
        self, measured: DataFrame, weights: Weights | None, block_size: int
    ) -> None:
        if block_size < 1 or not all(
            0 <= w < math.inf for w in (weights or {}).values()
        ):
            raise InvalidSettingError(
                "weights must be finite and not negative, and blocks not empty"
            )
        documents = measured.select("*", _stream_key(weights))
        blocks = ceil_div(F.sum("size"), block_size).alias("blocks")
        sizes = materialize(documents.groupBy("stream").agg(blocks))
        streams = (
            _with_tempered_turns(sizes)
            if weights is None
            else _with_weighted_turns(sizes, weights)
        )
        by_turns = streams.groupBy("turns").agg(
            F.count("*"), F.max("blocks"), F.min("stream")
        )
        by_first_name = sorted(by_turns.collect(), key=lambda row: row[3])
        self._pfair = PfairSchedule([row[:3] for row in by_first_name] or [(1, 1, 0)])

        cohort = Window.partitionBy("turns")
        member = (F.row_number().over(cohort.orderBy("stream")) - 1).alias("member")
        members = F.count("*").over(cohort).alias("members")
        self._streams = materialize(streams.select("*", member, members))
        self._documents = hot_key_join(documents, self._streams, "stream", "left")
        self._phases = materialize(self._pfair.phases(measured.sparkSession))
        self._block_size = block_size

    def pieces(self) -> DataFrame:
        """Each piece of a document in a block, with that block's place in the schedule."""
        size = F.col("size")
        offset = F.col("offset")
        block = F.col("block")
        width = self._block_size
        turns = F.col("turns")
        period = self._pfair.period
        spanned = F.sequence(
            floor_div(offset, width), floor_div(offset + size - 1, width)
        )
        return self._with_slots(
            self._placed().withColumn("block", F.explode(spanned))
        ).select(
            "doc_id",
            "source",
            F.greatest(block * width - offset, F.lit(0)).alias("piece_start"),
            F.least((block + 1) * width - offset, size).alias("piece_end"),
            (turns / period).alias("weight"),
            "block",
            self._pfair.release(block, turns).alias("release"),
            self._pfair.deadline(block, turns).alias("deadline"),
            "slot",
            (F.col("slot") < self._first_empty_slot()).alias("in_mix"),
            "stream",
            "shuffle_key",
        )

    def unscheduled(self) -> DataFrame:
        """The documents of sources without weight, each as one piece."""
        return self._documents.filter(F.col("turns").isNull()).select(
            "doc_id",
            "source",
            F.lit(0).alias("piece_start"),
            F.col("size").alias("piece_end"),
            F.lit(0.0).alias("weight"),
            F.lit(False).alias("in_mix"),
        )

    def blocks(self, separator: str) -> DataFrame:
        """The text of each block, from documents that were measured in characters."""
        width, offset = self._block_size, F.col("offset")
        ended = F.concat_ws("", "text", F.lit(separator))
        room = (width - offset % width).cast("int")
        # One pattern cuts a text in linear time, where each substring would scan it from its start.
        rest = F.regexp_extract_all(
            F.substr(ended, room + 1), F.lit(f"(?s).{{1,{width}}}+"), 0
        )
        cuts = F.posexplode(F.array_prepend(rest, F.left(ended, room))).alias(
            "number", "piece"
        )
        stream = ["stream", "turns", "member", "members"]
        pieces = self._placed().select(*stream, "offset", "doc_id", "source", cuts)
        block = (floor_div(offset, width) + F.col("number")).alias("block")
        in_order = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "source", "piece"))
        )
        return self._with_slots(
            pieces.groupBy(*stream, block).agg(in_order.alias("own"))
        ).select(
            "slot",
            (F.col("slot") < self._first_empty_slot()).alias("in_mix"),
            F.col("own.doc_id").alias("doc_ids"),
            F.col("own.source").alias("sources"),
            F.array_join("own.piece", "").alias("text"),
        )

    def _placed(self) -> DataFrame:
        weighted = self._documents.dropna(subset="turns")
        return with_offsets(
            weighted, "stream", F.col("size"), ["doc_id", "source", "size"]
        )

    def _with_slots(self, blocks: DataFrame) -> DataFrame:
        block, turns = F.col("block"), F.col("turns")
        slot = floor_div(block, turns) * self._pfair.period + F.col("phase")
        blocks = blocks.withColumn(
            "turn", block % turns * F.col("members") + F.col("member")
        )
        return blocks.join(self._phases, ["turns", "turn"]).withColumn("slot", slot)

    def _first_empty_slot(self) -> int:
        lacking = self._streams.withColumnRenamed("blocks", "block")
        return self._with_slots(lacking).agg(F.min("slot")).first()[0] or 0


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Interleave `docs` (`doc_id`, `text`, `source`) so that every prefix has the target weights.

    `size` measures a document in the unit of `block_size`: by default its characters and one for a
    separator, but it may be a token count, or 1 to mix by documents. Without `weights`, sources
    larger than average are tempered by a square root, to a whole number of blocks, and all others
    are in the mix in full. Every source has a weight of its own then, however small or many.
    Given weights hold to the precision of floats. Work grows with the slots of one period, empty
    ones too, so a weight far below a source's share of the corpus is slow.

    Returns a row for each piece of a document in a block: `doc_id`, `source`, `piece_start`,
    `piece_end`, the `weight` in effect, and the source's `block` with its `release`, `deadline` and
    `slot`. `in_mix` is true until the first slot for which a source has nothing left. No document
    is lost: the other sources go on at their own rates after that.

    Null sources count as one, or belong to the pool of given weights. Sources of no weight get no
    slot, and weights of sources without documents are ignored. Null and empty texts have size 1,
    and long ones span blocks. Repeated rows follow each other, and ids may be null. Equal deadlines
    go by source name, with sources of equal weight following the first of them. Other columns are
    ignored, and an empty table gives no rows.
    """
    schedule = _Schedule(_measure_documents(docs, size, seed), weights, block_size)
    pieces = schedule.pieces().drop("stream", "shuffle_key")
    return pieces.unionByName(schedule.unscheduled(), allowMissingColumns=True)


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """The whole rows, with all columns, that begin within the mix of `schedule_sources`.

    They are a prefix of each source's shuffled order, so one comparison per row selects them.
    Repeated rows stay or go together.
    """
    schedule = _Schedule(_measure_documents(docs, size, seed), weights, block_size)
    mixed = schedule.pieces().filter("in_mix")
    last_keys = materialize(
        mixed.groupBy("stream").agg(F.max("shuffle_key").alias("last_key"))
    )
    keyed = docs.select(
        F.struct("*").alias("row"),
        _stream_key(weights),
        _shuffle_key(seed).alias("shuffle_key"),
    )
    joined = hot_key_join(keyed, last_keys, "stream", "inner")
    return joined.filter(F.col("shuffle_key") <= F.col("last_key")).select("row.*")


def interleave_blocks(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    block_size: int = BLOCK_SIZE,
    separator: str = "\n",
    seed: int = 0,
) -> DataFrame:
    """The blocks of `schedule_sources` with their text, to be read in the order of their slots.

    Returns `slot`, `in_mix`, `text`, and the `doc_ids` and `sources` of its pieces. The character
    `separator` ends each document. Every block but a source's last has `block_size` characters.
    Sources of no weight have no blocks, and other odd rows fare as in `schedule_sources`.
    """
    if len(separator) != 1:
        raise InvalidSettingError("the separator must be one character")
    return _Schedule(
        _measure_documents(docs, None, seed, "text"), weights, block_size
    ).blocks(separator)
