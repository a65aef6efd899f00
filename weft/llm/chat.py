"""Chat formatting: conversations rendered as one text each, which a parser turns back into the same turns.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. A turn is rendered as it is if it holds no
control string and the parser recovers it; otherwise its control strings are escaped with a backslash, which the parser
takes out again. In a role that needs it, line breaks and percent signs are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that this template or other common ones give a meaning to, without their first character.
_CONTROL = r"\|\w+\|>|/?s>|/?INST\]|</?SYS>>"
_MARKED = rf"([<\[])(\\*)({_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*)({_CONTROL})"
_TURN = "(?s)^" + r"<\|im_start\|>([^\n]*)\n(.*)$"


def escape(text: Column) -> Column:
    """One more backslash inside every control string."""
    return F.regexp_replace(text, _MARKED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """One backslash less inside every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with ``role``, ``text`` and ``raw``, the text as it stands there."""
    parts = F.split(formatted, r"<\|im_end\|>")

    def turn(part: Column) -> Column:
        raw = F.regexp_extract(part, _TURN, 2)
        role = F.replace(F.replace(F.regexp_extract(part, _TURN, 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(raw).alias("text"), raw.alias("raw"))

    return F.transform(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def _safe_turn(turn: Column) -> Column:
    """A rendered turn that parses to exactly that turn: verbatim if that does and holds no control string, else escaped."""
    verbatim = _render_turn(turn["role"], turn["text"])
    back = F.transform(parse_turns(verbatim), lambda t: F.struct(t["role"], t["text"]))
    same = back == F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    role = F.replace(F.replace(escape(turn["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    plain = ~F.concat_ws("\n", turn["role"], turn["text"]).rlike(_MARKED)
    return F.when(same & plain, verbatim).otherwise(_render_turn(role, escape(turn["text"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Turns are ordered by ``turn``, then role and text. Null roles and texts count as empty; repeated rows are turns
    of their own; rows with a null id form one conversation. ``loss_spans`` marks the texts of assistant turns, as
    character positions in ``formatted`` (end exclusive). Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("rendered", _safe_turn(F.struct("role", "text")))
    own = F.struct("turn", "role", "text", "rendered")
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(own)).alias("turns"))
    whole = whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def mark(seen: Column, turn: Column) -> Column:
        start = seen["at"] + len(OPEN) + F.length(turn["header"]) + 1
        end = start + F.length(turn["raw"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((end + len(CLOSE)).alias("at"), spans.alias("spans"))

    parts = F.split("formatted", r"<\|im_end\|>")
    headers = F.transform(parts, lambda p: F.regexp_extract(p, _TURN, 1))
    placed = F.zip_with(
        parse_turns(F.col("formatted")),
        F.slice(headers, F.lit(1), F.size(headers) - 1),
        lambda t, h: F.struct(t["role"].alias("role"), t["raw"].alias("raw"), h.alias("header")),
    )
    return whole.withColumn("loss_spans", F.aggregate(placed, nothing, mark, lambda seen: seen["spans"]))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read from their text and loss spans alone.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break for every turn),
    ``loss_chars`` and ``loss_sha256`` (the text under the loss spans, unescaped), ``formatted_chars``.
    """
    turns = parse_turns(F.col("formatted"))
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    texts = formatted.select(
        "conv_id",
        "formatted",
        F.size(turns).cast("long").alias("n_turns"),
        F.array_join(said, "").alias("said"),
        F.array_join(learned, "").alias("learned"),
    )
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
