"""Checksums of conversations parsed from the formatted output, to reconcile with the source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattyard.llm.chat import (
    INSTRUCT_TEMPLATE,
    Template,
    extract_loss_text,
    parse_turns,
)

_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, violation string"""
_ROWS_PER_BATCH = 10_000


def audit_conversations(
    assembled: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one audit row per conversation from :func:`wattyard.llm.chat.assemble_conversations`.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the text included in the loss. Partial digests cannot be merged, so the
    parts of a long conversation are hashed sequentially, without holding them all in memory.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _compute_digests(*group) for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    parsed = assembled.select(
        "conv_id",
        "part",
        "violation",
        F.length("text").alias("chars"),
        parse_turns(F.col("text"), template).alias("turns"),
        extract_loss_text(F.col("segments"), template).alias("learned"),
    )
    sorted_parts = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(audit_partition, schema)


def _compute_digests(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = dict(
        conv_id=conv_id, n_turns=0, loss_chars=0, formatted_chars=0, violation=None
    )
    for part in parts:
        turns_hash.update(
            "".join(map("{role}\n{text}\n".format_map, part["turns"])).encode()
        )
        loss_hash.update(part["learned"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["learned"])
        row["formatted_chars"] += part["chars"]
        row["violation"] = row["violation"] or part["violation"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
