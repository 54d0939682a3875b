"""Format conversations as training text that can be read back exactly.

Grammar, without blanks between the parts:

    user turn        [INST] text [/INST]
    assistant turn   <s> text </s>
    any other turn   [ROLE] role [TEXT] text [/ROLE]

The parser cuts at the three closing marks and accepts a turn only if no other mark
is left in it. A turn is first rendered as it is. If parsing that does not give the
same role and text, its content is escaped: each mark in it gets a backslash behind
its first character, in addition to those that already stand there. The parser takes
one off again, so any text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK = r"(</?s>|\[/?INST\]|\[/?ROLE\]|\[TEXT\])"
_CLOSE = r"</s>|\[/INST\]|\[/ROLE\]"
_ESCAPABLE = r"([<\[])(\\*)(/?s>|/?INST\]|/?ROLE\]|TEXT\])"
_PIECE = 4096  # characters
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|/?ROLE\]|TEXT\])"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return (F.when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
            .when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[ROLE]"), role, F.lit("[TEXT]"), text, F.lit("[/ROLE]"))))


def _parse_turn(turn: Column) -> Column:
    """(role, text) of one turn without its closing mark; null if it breaks the grammar."""
    named = F.substring_index(turn, "[TEXT]", 1)
    role = (F.when(turn.startswith("[INST]"), F.lit("user")).when(turn.startswith("<s>"), F.lit("assistant"))
            .when(turn.startswith("[ROLE]") & turn.contains("[TEXT]"), named.substr(F.lit(7), F.length(named))))
    skip = (F.when(turn.startswith("[INST]"), 6).when(turn.startswith("<s>"), 3)
            .otherwise(F.length(named) + 6))
    text = turn.substr(skip + 1, F.length(turn))
    return F.when(role.isNotNull() & ~role.rlike(_MARK) & ~text.rlike(_MARK),
                  F.struct(_unescape(role).alias("role"), _unescape(text).alias("text")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    turns = F.split(formatted, _CLOSE)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), _parse_turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation, from one row for each turn.

    Returns the conversation's id, ``formatted`` and ``loss_spans``: (start, length) in
    characters, from 0, of each assistant text, escapes included. Turns stand in the
    order of ``turn``, nulls first; turns with the same number are ordered by role
    and text, and repeated rows stay. A null role or text is empty. Turns without a
    conversation id form one conversation. A conversation is one value of the result, so
    one task must be able to hold it; turns are rendered and checked before they meet.
    """
    source = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    back = parse(plain)
    same = (F.size(back) == 1) & back[0]["role"].eqNullSafe(F.col("role")) & back[0]["text"].eqNullSafe(F.col("text"))
    rendered = source.select("conversation", "turn", "role", F.when(F.coalesce(same, F.lit(False)), plain).otherwise(
        _render(F.when(F.col("role").isin("user", "assistant"), F.col("role")).otherwise(_escape(F.col("role"))),
                _escape(F.col("text")))).alias("rendered"))
    before = (Window.partitionBy("conversation").orderBy("turn", "role", "rendered")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = rendered.select("conversation", "rendered",
                             F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)).alias("start"))
    trained = F.transform(F.filter("turns", lambda t: t["rendered"].startswith("<s>")), lambda t: F.struct(
        (t["start"] + 3).alias("start"), (F.length(t["rendered"]) - 7).cast("long").alias("length")))
    return (placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("start", "rendered"))).alias("turns"))
            .select(F.col("conversation").alias(conversation), F.array_join("turns.rendered", "").alias("formatted"),
                    trained.alias("loss_spans")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """What a model is trained to write: the text in each of ``spans``, without escapes, nothing between.

    Spans are cut out of pieces of the text, because Spark counts characters from the start of a string.
    """
    def cut(pieces: Column, span: Column) -> Column:
        start, length = span["start"].cast("int"), span["length"].cast("int")
        skip = start % _PIECE
        near = F.slice(pieces, ((start - skip) / _PIECE).cast("int") + 1, ((skip + length) / _PIECE).cast("int") + 1)
        return _unescape(F.array_join(near, "").substr(skip + 1, length))

    # an array of one element, so that the text is cut into pieces once and not for each span
    whole = F.array(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)))
    return F.transform(whole, lambda pieces: F.array_join(F.transform(spans, lambda span: cut(pieces, span)), ""))[0]
