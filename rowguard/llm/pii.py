"""Pseudonymise personal data (PII) across a corpus with collision-free surrogates.

A surrogate is derived only from the key and the entity, so tasks can rewrite texts independently
and every mention of an entity gets the same surrogate. Before rewriting, the initial surrogates of
all distinct entities are checked for collisions with each other and with every real value. Only
the few that must be regenerated are joined back to the documents that mention them.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowguard.llm.arrays import decode_texts, map_slices, search_texts, iter_slices
from rowguard.llm.entities import PREFILTER_PATTERN, Mention, mentions_in
from rowguard.llm.rows import join_decisions, row_key
from rowguard.llm.surrogates import SurrogateGenerator, match_format
from rowguard.operators.joins import hot_key_join
from rowguard.sources.scratch import materialize

_ENTITY_COLUMNS = ["kind", "value"]
_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

# Search in large slices because the prefilter regex is recompiled for each slice.
_SEARCH_BATCH_BYTES = 2**22


def _extract_entities(texts: pa.Array) -> pa.Array:
    mentions = search_texts(texts, PREFILTER_PATTERN, mentions_in)
    return pa.array(
        [sorted({mention[2:] for mention in row}) for row in mentions], _ENTITIES_TYPE
    )


def _generate_surrogates(
    kinds: pa.Array, values: pa.Array, surrogates: SurrogateGenerator, attempt: int
) -> pa.Array:
    generate = partial(surrogates.draw, attempt=attempt)
    return pa.array(
        list(map(generate, kinds.to_pylist(), values.to_pylist())), pa.string()
    )


def assign_surrogates(entities: DataFrame, surrogates: SurrogateGenerator) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `value`), with the `attempt` that produced it.

    Surrogates are unique within a kind and never equal a real value of that kind. On a collision,
    the entity with the smallest value keeps the surrogate and the others are retried.
    """
    pending = materialize(entities.select(*_ENTITY_COLUMNS).distinct())
    reserved = pending.toDF("kind", "surrogate")
    assignments = []
    while not assignments or not pending.isEmpty():
        generate = partial(
            _generate_surrogates, surrogates=surrogates, attempt=len(assignments)
        )
        generate_udf = F.arrow_udf(
            lambda kinds, values, fn=generate: fn(kinds, values), "string"
        )
        candidates = pending.withColumn("surrogate", generate_udf(*_ENTITY_COLUMNS))
        available = candidates.join(reserved, reserved.columns, "left_anti")
        accepted = materialize(
            available.groupBy(*reserved.columns).agg(F.min("value").alias("value"))
        )
        assignments.append(accepted.withColumn("attempt", F.lit(len(assignments))))
        reserved = reserved.union(accepted.select(*reserved.columns))
        pending = materialize(pending.join(accepted, _ENTITY_COLUMNS, "left_anti"))
    return reduce(DataFrame.union, assignments).select(
        *_ENTITY_COLUMNS, "surrogate", "attempt"
    )


def _rewrite_text(
    text: str,
    mentions: list[Mention],
    overrides: list[dict],
    surrogates: SurrogateGenerator,
) -> dict:
    surrogate_map = {(row["kind"], row["value"]): row["surrogate"] for row in overrides}
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, value in mentions:
        if (kind, value) not in surrogate_map:
            surrogate_map[kind, value] = surrogates.draw(kind, value)
        replacement = match_format(text[start:end], kind, surrogate_map[kind, value])
        parts += [text[read_pos:start], replacement]
        read_pos, write_pos = end, write_pos + start - read_pos + len(replacement)
        spans.append((kind, write_pos - len(replacement), write_pos))
    return {"text": "".join([*parts, text[read_pos:]]), "spans": spans}


def _rewrite_texts(
    texts: pa.Array, overrides: pa.Array, surrogates: SurrogateGenerator
) -> pa.Array:
    """Return each rewritten text with its spans, or null if the text has no PII mentions."""
    chunks = []
    for batch in iter_slices(texts, _SEARCH_BATCH_BYTES):
        mentions = search_texts(texts[batch], PREFILTER_PATTERN, mentions_in)
        rows = zip(decode_texts(texts[batch]), mentions, overrides[batch].to_pylist())
        rewritten = [
            (
                _rewrite_text(text, row_mentions, row_overrides or [], surrogates)
                if row_mentions
                else None
            )
            for text, row_mentions, row_overrides in rows
        ]
        chunks.append(pa.array(rewritten, _REWRITE_RESULT_TYPE))
    return pa.concat_arrays(chunks)


def _group_redrawn_surrogates(
    docs: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    extract_udf = F.arrow_udf(
        lambda texts: map_slices(texts, _extract_entities, _SEARCH_BATCH_BYTES),
        from_arrow_type(_ENTITIES_TYPE),
    )
    entities = docs.select(row_key().alias("row_key"), F.inline(extract_udf("text")))
    # Given names are mapped by a permutation, so they cannot collide.
    entities = materialize(entities.where(F.col("kind") != "given_name"))
    overrides = materialize(
        assign_surrogates(entities, surrogates).where(F.col("attempt") > 0)
    )
    affected_rows = hot_key_join(entities, overrides, _ENTITY_COLUMNS, "inner").groupBy(
        "row_key"
    )
    return materialize(
        affected_rows.agg(
            F.collect_set(F.struct(*_ENTITY_COLUMNS, "surrogate")).alias("redrawn")
        )
    )


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace names, emails, phones, cards, accounts, social security numbers and IP addresses.

    Each entity maps to one surrogate across all documents, regardless of spacing or case, and
    distinct entities get distinct surrogates. Format, valid check digits, script and gender are
    preserved. Names are detected only after a title or a common given name, and only in cased
    scripts. Protect both the `key` and the checkpoint directory: anyone with the key can test
    guessed values, and checkpoints will contain raw PII.

    Returns all rows and columns with the rewritten `text`, plus `n_replaced` and `replaced`
    (`kind`, and `start` and `end` as code point offsets into the new text). Existing columns with
    those names are overwritten.

    Null, empty and PII-free texts are unchanged, and duplicate rows are rewritten identically.
    `doc_id` may be null or duplicated, and empty input returns no rows.
    """
    surrogates = SurrogateGenerator(key)
    rewrite_udf = F.arrow_udf(
        lambda texts, overrides: _rewrite_texts(texts, overrides, surrogates),
        from_arrow_type(_REWRITE_RESULT_TYPE),
    )
    spans = F.coalesce("new.spans", F.array().cast(from_arrow_type(_SPANS_TYPE)))
    row = (
        F.col("row")
        .withField("text", F.coalesce("new.text", "row.text"))
        .withField("n_replaced", F.size(spans).cast("bigint"))
        .withField("replaced", spans)
    )
    joined = join_decisions(docs, _group_redrawn_surrogates(docs, surrogates))
    rewritten = joined.withColumn("new", rewrite_udf("row.text", "redrawn"))
    return rewritten.select(row.alias("row")).select("row.*")
