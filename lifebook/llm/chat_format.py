"""Format conversations for training with any template, and mark what the model should learn.

A template is a function from a list of (role, text) turns to a string; nothing is known about it.
So each conversation is rendered turn by turn, and consecutive outputs are compared: what a turn
adds is its span.  If an output doesn't begin with the one before it, the template rewrites history;
such a conversation is flagged and has no spans.  To find a turn's text in its span, the prefix is
rendered once more with a probe in the text's place.

Turns are ordered by `turn`, NULL first, then by role and text.  A NULL text is an empty one, a NULL
role an empty role.  A conversation is one row of the result, whatever the length of its turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
# A private-use character that stands for a turn's text while its place is looked for.
PROBE = "\ue000"


def escape(text: str) -> str:
    """Text without any `|`, so that it can't hold one of the template's marks; `unescape` undoes it."""
    return text.replace("\\", "\\\\").replace("|", "\\p")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], text)


def marked_turns(turns: Turns) -> str:
    """The standard template: each turn between `<|role|>` and `<|end|>`."""
    return "".join(f"<|{escape(role)}|>\n{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns back from the standard template's output."""
    parts = (part[2:].split("|>\n", 1) for part in formatted.split("<|end|>\n")[:-1])
    return [(unescape(role), unescape(text)) for role, text in parts]


def locate(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation and each turn's (start, end, text start, text end) in it.

    The spans are None if the template changes earlier output when a turn is added.
    """
    before, spans = template([]), []
    for k in range(1, len(turns) + 1):
        now = template(turns[:k])
        probed = template([*turns[:k - 1], (turns[k - 1][0], PROBE)])
        at = probed.find(PROBE, len(before))
        if not now.startswith(before) or not probed.startswith(before) or at < 0:
            return template(turns), None
        end = len(now) - (len(probed) - at - len(PROBE))
        spans.append((len(before), len(now), at, end))
        before = now
    return before, spans


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = marked_turns,
                         learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conv_id: formatted, rewrites, turn_spans and loss_spans.

    Spans are pairs of positions in `formatted`.  `loss_spans` cover the texts of the roles in `learn`.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for conv_id, own in zip(f["conv_id"], f["_turns"]):
                said = [(t["role"], t["text"]) for t in own]
                text, spans = locate(said, template)
                loss = None if spans is None else [[a, b] for (role, _), (_, _, a, b) in zip(said, spans) if role in learn]
                rows.append((conv_id, text, spans is None, spans and [[a, b] for a, b, _, _ in spans], loss))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "rewrites", "turn_spans", "loss_spans"])

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(run, f"conv_id {kind}, formatted string, rewrites boolean, "
                                    "turn_spans array<array<long>>, loss_spans array<array<long>>")


def summarise(formatted: DataFrame) -> DataFrame:
    """Check figures read back from conversations in the standard template.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after either), loss_chars
    and loss_sha256 (all text under the loss spans, joined), formatted_chars.
    """
    from hashlib import sha256

    def digest(text: str) -> str:
        return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for conv_id, text, spans in zip(f["conv_id"], f["formatted"], f["loss_spans"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
