"""Render conversations as training text with a loss mask, and parse that text for auditing."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbledger.llm.arrays import Batches
from curbledger.llm.chat_grammar import ChatTemplate, Turn
from curbledger.llm.corpus import null_to_empty
from curbledger.llm.words import slice_text_batches
from curbledger.shipping import register_pickle_by_value

SECTION_TURNS = 64
PIECE_CHARS = 1 << 20

_ROWS_PER_BATCH = 64
_LAST_SECTION = 2**63 - 1


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Render turns as rows of ``conv_id``, ``section``, ``piece``, ``text`` and ``loss_spans``.

    Concatenating a conversation's ``text`` in section and piece order gives its transcript. Most
    conversations fit in one row. Long ones are partitioned into sections of ``section_turns`` turn
    numbers to spread them across tasks, and each section is split at a turn boundary once a piece
    reaches ``piece_chars``. ``loss_spans`` holds the ``start`` and ``end`` offsets in ``text`` of
    the escaped content of each ``loss_role`` turn.

    Turns are sorted by ``turn``, ``role`` and ``text``, with null turn numbers last. A null role or
    text becomes an empty string, duplicate rows are kept as repeated turns, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """

    def render_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for piece, turns in enumerate(_pieces(section_rows, piece_chars)):
                text, parsed = template.render(turns)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role == loss_role
                ]
                row_key = {"conv_id": conv_id, "section": section, "piece": piece}
                yield row_key | {"text": text, "loss_spans": spans}

    id_columns = (col(name).cast("long") for name in ("conv_id", "turn"))
    df = turns_df.select(*id_columns, null_to_empty("role"), null_to_empty("text"))
    section = coalesce(expr(f"turn div {section_turns}"), lit(_LAST_SECTION))
    df = df.withColumn("section", section).repartition("conv_id", "section")
    return _map_rows(
        df.sortWithinPartitions("conv_id", "section", "turn", "role", "text"),
        render_partition,
        "conv_id long, section long, piece int, text string,"
        " loss_spans array<struct<start: int, end: int>>",
    )


def audit_transcripts(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows into per-conversation counts and checksums for source reconciliation.

    ``turns_sha256`` hashes role, newline, content, newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in the loss spans. Hashing is
    order-dependent, so a single task streams each conversation, one piece at a time.
    """

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            digests = {
                "turns_sha256": hashlib.sha256(),
                "loss_sha256": hashlib.sha256(),
            }
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for text, spans in map(itemgetter("text", "loss_spans"), pieces):
                counts["formatted_chars"] += len(text)
                for (role, content), _, _ in template.parse(text):
                    counts["n_turns"] += 1
                    digests["turns_sha256"].update(f"{role}\n{content}\n".encode())
                for span in spans:
                    content = template.unescape(text[span["start"] : span["end"]])
                    counts["loss_chars"] += len(content)
                    digests["loss_sha256"].update(content.encode())
            yield {"conv_id": conv_id} | counts | {
                n: d.hexdigest() for n, d in digests.items()
            }

    return _map_rows(
        formatted_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "piece"
        ),
        audit_partition,
        "conv_id long, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _pieces(rows: Iterable[dict], max_chars: int) -> Iterator[list[Turn]]:
    turns, num_chars = [], 0
    for row in rows:
        turns.append(Turn(row["role"], row["text"]))
        num_chars += 1 + len(row["role"]) + len(row["text"])
        if num_chars >= max_chars:
            yield turns
            turns, num_chars = [], 0
    if turns:
        yield turns


def _map_rows(df: DataFrame, partition_fn: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``partition_fn`` to each partition's row iterator, streaming in Arrow batches."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Batches) -> Batches:
        output_rows = partition_fn(
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)
