"""Replace personal data (PII) and credentials with keyed surrogates, consistently across a corpus.

Every mention of an entity gets the same surrogate. Surrogates are unique per entity and never
collide with a real entity value in the corpus. Both constraints are enforced in Spark across all
distinct entities.

Only documents with a mention are shuffled. These documents and their entities are written to the
checkpoint directory, so it needs the same protection as the input.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.llm.blocks import Block, apply_block_udf
from wattyard.llm.documents import text_bytes, with_lookup
from wattyard.llm.entities import find_mentions
from wattyard.llm.names import GIVEN_NAMES
from wattyard.llm.surrogates import propose_surrogate, match_format
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize

ATTEMPTS_PER_PASS = 4

_MENTIONS_SCHEMA = (
    "mentions array<struct<start int, end int, kind string, value string, sort string>>"
)
_PROPOSAL_SCHEMA = "kind string, value string, attempt bigint, surrogate string"


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text``, and add ``n_entities`` and the sorted distinct ``entity_kinds``.

    The kinds are card, email, iban, ipv4, ipv6, mac, name, phone, secret and ssn. ``given_names``
    maps lower-case names to female or male. Null texts and texts with no mentions are unchanged.
    No row is dropped or truncated, and ids may be null or duplicated. Empty input yields empty
    output. Existing columns with the added names are overwritten, and all others pass through.
    """
    if not key:
        raise ValueError("surrogates need a key")

    def detect_mentions(block: Block) -> Sequence:
        return [
            [find_mentions(_decode_utf8(text), given_names) for text in block.texts()]
        ]

    detection_col, row_id_col, edits_col = (
        unique_column_name(docs, name) for name in ("_found", "_row", "_edits")
    )
    mentions = F.col(detection_col)["mentions"]
    annotated_docs = docs.withColumn(
        detection_col, apply_block_udf(detect_mentions, _MENTIONS_SCHEMA)
    ).withColumns(
        {
            "n_entities": F.size(mentions).cast("bigint"),
            "entity_kinds": F.sort_array(F.array_distinct(mentions["kind"])),
        }
    )
    pii_docs = annotated_docs.filter("n_entities > 0").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pii_docs = materialize(pii_docs)
    mention_rows = pii_docs.select(F.col(row_id_col).alias("key"), F.inline(mentions))
    edit = F.struct("start", "end", "kind", "surrogate")
    edits_by_row = (
        join_lookup(
            mention_rows, assign_surrogates(mention_rows, key), ["kind", "value"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(edit)).alias(edits_col))
    )
    text = F.arrow_udf(_rewrite_texts, "binary")(text_bytes(), edits_col).cast("string")
    rewritten_docs = (
        with_lookup(pii_docs, F.col(row_id_col), edits_by_row)
        .withColumn("text", text)
        .drop(row_id_col, edits_col)
    )
    return (
        annotated_docs.filter("n_entities = 0")
        .union(rewritten_docs)
        .drop(detection_col)
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``kind`` and ``value``.

    Each pass generates a few candidates per unassigned entity and discards those that match a real
    value or an assigned surrogate. If several entities get the same candidate, ties are broken by
    earliest attempt and then by smallest value.
    """
    subtype = F.mode("sort", deterministic=True).alias("sort")
    pending = materialize(mentions.groupBy("kind", "value").agg(subtype))
    reserved = pending.selectExpr("kind", "value AS surrogate")
    assignments = []
    for first_attempt in count(0, ATTEMPTS_PER_PASS):
        attempts = range(first_attempt, first_attempt + ATTEMPTS_PER_PASS)
        accepted = materialize(
            pending.mapInArrow(
                partial(_generate_proposals, key, attempts), _PROPOSAL_SCHEMA
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "value")).alias("winner"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "winner.value")
            .agg(F.min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _generate_proposals(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = list(
            zip(*batch.select(["kind", "value", "sort"]).to_pydict().values())
        )
        for attempt in attempts:
            surrogates = pa.array(
                [propose_surrogate(key, *entity, attempt) for entity in entities]
            )
            columns = [
                batch["kind"],
                batch["value"],
                pa.repeat(attempt, len(batch)),
                surrogates,
            ]
            yield pa.record_batch(columns, ["kind", "value", "attempt", "surrogate"])


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def apply_edits(raw_text: pa.Scalar, text_edits: pa.Scalar) -> bytes:
        text = _decode_utf8(raw_text.as_py())
        parts = []
        offset = 0
        for start, end, kind, surrogate in map(dict.values, text_edits.as_py()):
            parts += [
                text[offset:start],
                match_format(text[start:end], kind, surrogate),
            ]
            offset = end
        return "".join([*parts, text[offset:]]).encode(errors="surrogateescape")

    return pa.array(map(apply_edits, texts, edits), pa.binary())


def _decode_utf8(text: bytes) -> str:
    """Decode UTF-8, preserving invalid bytes as characters that no pattern matches."""
    return text.decode(errors="surrogateescape")
