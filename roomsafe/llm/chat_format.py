"""Chat formatting by incremental rendering, for templates that are only known as functions.

A conversation is rendered turn by turn.  What each further turn adds to the output is that turn's span; a
template that changes what it wrote before is detected, because the shorter output is then no longer a prefix.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn], bool], str]

CONTROLS, LINE_END = "\\#<", "\n"
_CODES = {"\\": "\\\\", "#": "\\h", "<": "\\l", "\n": "\\n"}
_PLAIN = {code: text for text, code in _CODES.items()}


def escape(text: str, characters: str = CONTROLS) -> str:
    """Text in which no control string of ``marked_turns`` can occur; ``unescape`` gives the text back."""
    return text.translate({ord(c): _CODES[c] for c in characters})


def unescape(text: str) -> str:
    return re.sub(r"\\[\\hln]", lambda m: _PLAIN[m[0]], text)


def marked_turns(turns: list[Turn], prompt: bool = False) -> str:
    """``### role`` on a line, the text, and ``</turn>`` for each turn; with ``prompt``, the opening of an assistant turn follows."""
    opened = "### assistant\n" if prompt else ""
    return "".join(f"### {escape(role, CONTROLS + LINE_END)}\n{escape(text)}</turn>\n" for role, text in turns) + opened


def read_marked_turns(output: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    found = re.findall(r"### ([^\n]*)\n([^<]*)</turn>\n", output)
    return [(unescape(role), unescape(text)) for role, text in found]


def render_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The whole output and each turn's span in it, or no spans if the template rewrites earlier turns."""
    output, spans, steady = template([], False), [], True
    for n in range(1, len(turns) + 1):
        longer = template(turns[:n], False)
        steady = steady and longer.startswith(output)
        spans.append((len(output), len(longer)))
        output = longer
    return output, spans if steady else None


def text_span(turns: list[Turn], n: int, span: tuple[int, int], output: str, template: Template) -> tuple[int, int]:
    """Where the text of assistant turn ``n`` stands: after the opening, before what the template adds to an empty text."""
    opened = len(template(turns[:n], True))
    empty = len(template([*turns[:n], (turns[n][0], "")], False))
    return opened, span[1] - (empty - opened)


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, spans, loss_spans, rewrites_history.

    ``rows`` has conv_id, turn, role and text; turns are put in order of turn, then role and text, with nulls
    first.  Null roles and texts read as empty.  Rows with a null conv_id make up one conversation, repeated rows
    are repeated turns.  spans and loss_spans (the texts of assistant turns) are offsets in code points; they are
    null if the template rewrites history, which no mask can follow.  A conversation must fit into one row.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation, given in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                turns = [(t["role"] or "", t["text"] or "") for t in given]
                output, spans = render_spans(turns, template)
                loss = spans and [text_span(turns, n, spans[n], output, template) for n, (role, _) in enumerate(turns) if role == "assistant"]
                pair = lambda s: None if s is None else [{"first": a, "last": b} for a, b in s]
                out.append({"conv_id": conversation, "n_turns": len(turns), "formatted": output, "spans": pair(spans),
                            "loss_spans": pair(loss), "rewrites_history": spans is None})
            yield pa.RecordBatch.from_pylist(out, SCHEMA)

    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(formatted, "conv_id long, n_turns long, formatted string, spans array<struct<first:long,last:long>>, "
                                         "loss_spans array<struct<first:long,last:long>>, rewrites_history boolean")


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("spans", _SPANS), ("loss_spans", _SPANS), ("rewrites_history", pa.bool_())])


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """Digests of turns and loss texts read back from the output of ``marked_turns``.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars, loss_sha256 (all texts
    under the loss mask, unescaped and joined) and formatted_chars.  Where a template rewrote history there is no loss
    mask, and loss_chars and loss_sha256 are null.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for conversation, output, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
                turns = read_marked_turns(output)
                loss = None if spans is None else "".join(unescape(output[s["first"] : s["last"]]) for s in spans)
                row = (conversation, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8")).hexdigest(),
                       *((None, None) if loss is None else (len(loss), sha256(loss.encode("utf-8")).hexdigest())), len(output))
                for column, value in zip(columns, row):
                    column.append(value)
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))], names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
