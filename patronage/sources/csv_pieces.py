"""Read large CSV files in record-aligned chunks, with support for multiline quoted fields.

Spark's text reader splits files into line-aligned byte ranges, which tasks then split into chunks.
Whether a chunk starts inside a quoted field cannot be determined locally, so each chunk is
summarized for both cases. A sequential pass over each file's summaries resolves the quote state.
Leading bytes that continue a record are then moved to the chunk where that record starts.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize

PIECE_BYTES = 448 * 1024

FILE_FIELDS = ("file_id", "file_name", "received_at")
FILE_SCHEMA = "file_id bigint, file_name string, received_at timestamp"

# Matches zero or more complete fields followed by an unterminated quoted field.
_ENDS_QUOTED = r'^(?:(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?,)*"(?:[^"]|"")*$'

# Each array is indexed by the chunk's initial quote state: outside quotes, then inside quotes.
_CHUNK_SCHEMA = (
    f"{FILE_SCHEMA}, place bigint, csv_bytes binary,"
    " ends_quoted array<boolean>, records array<bigint>, first_end array<bigint>"
)


def chunk_records(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return record-aligned chunks as ``csv_bytes``, with file metadata and ``first_record``.

    ``lines`` must come directly from the text reader, with the file metadata columns, the byte
    range's ``range_start``, and the binary ``line`` without its line feed.
    """
    chunks = materialize(
        lines.mapInArrow(
            lambda batches: _split_into_chunks(batches, chunk_bytes), _CHUNK_SCHEMA
        )
    )
    schema = "file_id bigint, place bigint, head_bytes int, head_joins bigint, first_record bigint"
    boundaries = materialize(
        chunks.drop("csv_bytes")
        .groupBy("file_id")
        .applyInArrow(_propagate_parser_state, schema)
    )
    head = F.struct(
        F.col("head_joins").alias("first_record"),
        F.substr("csv_bytes", F.lit(1), "head_bytes").alias("content"),
    )
    tail = F.struct(
        "first_record", F.substr("csv_bytes", F.col("head_bytes") + 1).alias("content")
    )
    resolved_chunks = chunks.join(
        broadcast_if_small(boundaries, boundaries.count()), ["file_id", "place"]
    )
    fragments = resolved_chunks.select(
        *FILE_FIELDS, "place", F.inline(F.array(head, tail))
    )
    sorted_contents = F.sort_array(F.collect_list(F.struct("place", "content")))[
        "content"
    ]
    merged_content = F.aggregate(
        sorted_contents, F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    non_empty_df = fragments.filter(F.length("content") > 0)
    return non_empty_df.groupBy(*FILE_FIELDS, "first_record").agg(
        merged_content.alias("csv_bytes")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield summarized chunks, where ``place`` is the range start plus the offset in that range."""
    current_range, offset = None, 0
    for batch in batches:
        line_ends = np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1)
        keys = np.array(
            [batch["file_id"], batch["range_start"], line_ends // chunk_bytes]
        )
        split_indices = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            range_key = keys[:2, start].tolist()
            if range_key != current_range:
                current_range, offset = range_key, range_key[1]
            lines = batch["line"][start:end]
            content = b"\n".join([*lines.to_numpy(zero_copy_only=False), b""])
            values = {"place": offset, "csv_bytes": content, **_summarize_chunk(lines)}
            file_metadata = {
                name: batch[name][start : start + 1] for name in FILE_FIELDS
            }
            yield pa.record_batch(
                file_metadata | {name: [value] for name, value in values.items()}
            )
            offset += len(content)


def _summarize_chunk(lines: pa.Array) -> dict[str, list]:
    """Compute the final quote state, record count and first record's end per initial state."""
    quote_prefixed = pc.binary_replace_slice(lines, 0, 0, b'"')
    masks = (
        pc.match_substring_regex(text, _ENDS_QUOTED) for text in (lines, quote_prefixed)
    )
    transitions = np.column_stack(
        [mask.to_numpy(zero_copy_only=False) for mask in masks]
    ).tolist()
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
    summary = {"ends_quoted": [], "records": [], "first_end": []}
    for starts_quoted in (False, True):
        _, *in_quotes = accumulate(
            transitions,
            lambda state, transition: transition[state],
            initial=starts_quoted,
        )
        summary["ends_quoted"].append(in_quotes[-1])
        summary["records"].append(in_quotes.count(False))
        summary["first_end"].append(
            line_ends[-1 if all(in_quotes) else in_quotes.index(False)]
        )
    return summary


def _propagate_parser_state(pieces: pa.Table) -> pa.Table:
    """Propagate the quote state and record count through one file's chunk summaries."""
    boundaries = []
    in_quotes = False
    record_count = 0
    open_chunk_first_record = 0
    for chunk in (
        pieces.drop_columns(["file_name", "received_at"]).sort_by("place").to_pylist()
    ):
        boundaries.append(
            {
                "file_id": chunk["file_id"],
                "place": chunk["place"],
                "head_bytes": np.int32(chunk["first_end"][True] if in_quotes else 0),
                "head_joins": open_chunk_first_record,
                "first_record": record_count + in_quotes,
            }
        )
        if not in_quotes or chunk["records"][True]:
            open_chunk_first_record = record_count + in_quotes
        in_quotes, record_count = (
            chunk["ends_quoted"][in_quotes],
            record_count + chunk["records"][in_quotes],
        )
    return pa.Table.from_pylist(boundaries)
