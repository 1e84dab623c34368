"""Chat conversations as one training text with a loss mask.

A message is a list of typed parts: text, image, audio or document. Text is escaped so that it can
hold no control string; every other part becomes a placeholder, with its reference and its number of
model tokens recorded in order. The template is reversible: ``turns_of`` reads the turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Model tokens for one unit of a part: an image patch, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    r"""Put a backslash into ``<|``, and one more where there are some, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def text_parts(text: Column) -> Column:
    """Plain text as a message of one text part; null as an empty text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).cast("bigint").alias("units")))


def _turn_text(parts: Column) -> Column:
    """All text parts, escaped together, with a placeholder for each other part.

    Two parts can't make up a control string between them. Until the texts are escaped, placeholders begin with a
    character that is coded where the texts themselves hold it.
    """
    mark, kinds = "\0", [*TOKENS_PER_UNIT, "other"]

    def coded(part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        return F.when(kind == "text", F.replace(F.coalesce(part["text"], F.lit("")), F.lit(mark), F.lit(mark + "text;"))).otherwise(
            F.concat(F.lit(mark), F.when(kind.isin(kinds), kind).otherwise("other"), F.lit(";")))

    text = escape(F.array_join(F.transform(parts, coded), ""))
    for kind in kinds:
        text = F.replace(text, F.lit(f"{mark}{kind};"), F.lit(f"<|{kind}|>"))
    return F.replace(text, F.lit(mark + "text;"), F.lit(mark))


def _attachments(parts: Column) -> Column:
    def entry(part: Column) -> Column:
        rate = F.coalesce(*[F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()], F.lit(0))
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                        (rate * F.coalesce(part["units"], F.lit(0))).cast("bigint").alias("tokens"))

    return F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"), entry)


def format_chat(messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conv_id: segments, formatted, attachments, attachment_tokens.

    ``messages`` has conv_id, turn, role and parts (array of type, text, ref, units); other columns
    are ignored. ``segments`` are the pieces of ``formatted`` in order; ``loss`` is true for the
    texts that the model learns to write. Turns are ordered by turn, then role and text; repeated
    rows are repeated turns. A null role, text or list of parts counts as empty, a part without a
    type as text. Rows without a conv_id form one conversation. Unknown kinds of part share one
    placeholder, of zero tokens.
    """
    parts = F.filter(F.coalesce("parts", F.array()), lambda p: p.isNotNull())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    _turn_text(parts).alias("text"),
                    _attachments(parts).alias("attachments"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def framed(t: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(t["text"], t["role"].isin(*loss_roles)),
                       segment(F.lit(END), F.lit(False)))

    chats = chats.select("conv_id", F.flatten(F.transform("turns", framed)).alias("segments"),
                         F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))
    return chats.select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "attachments",
        F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("attachment_tokens"))


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, placeholders left in the text."""
    frames = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    pattern = r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$"
    return F.transform(frames, lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, pattern, 1)).alias("role"),
        unescape(F.regexp_extract(t, pattern, 2)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text) and sum up what the result holds.

    Turns and learned text are read back from the formatted output: conv_id, n_turns, turns_sha256
    (role and text, a line break after each), loss_chars, loss_sha256, formatted_chars.
    """
    chats = format_chat(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = chats.select("conv_id", turns_of(F.col("formatted")).alias("turns"),
                        learned_text(F.col("segments")).alias("learned"),
                        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
