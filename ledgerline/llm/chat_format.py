"""Chat formatting of typed content parts, turn by turn.

A turn is a role and a list of content parts: text, image, audio or document. A visitor turns
each part into text: words are escaped, and anything else becomes an ordered placeholder whose
reference and expanded token count are kept beside the text.

A formatted conversation is the concatenation of its turns in order, each

    <|start|>role<|message|>content<|end|>

Turns are formatted row by row, so a conversation may have any length. ``<|`` never comes from
a text: control strings inside texts get a backslash after their first character, and strings
that already look escaped get one more, so reading back restores every text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import let

#: What begins or is a control string, in this template or in other common ones.
_CONTROL = r"(\||/?s>|/?INST\])"
LOSS_ROLE = "assistant"
#: units are an image's tiles, a recording's seconds or a document's pages.
PART = "struct<type:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


class PartVisitor:
    """Renders one content part. Subclass it to change a rendering or to count tokens otherwise."""

    tokens_per_unit = {"image": 256, "audio": 25, "document": 800}

    def visit(self, part: Column) -> Column:
        """Text of a part: a placeholder for known attachments, else its escaped text."""
        return F.when(part["type"].isin(*self.tokens_per_unit), self.attachment(part)).otherwise(self.text(part))

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def attachment(self, part: Column) -> Column:
        return F.concat(F.lit("<|"), part["type"], F.lit("|>"))

    def tokens(self, part: Column) -> Column:
        """Tokens that a placeholder stands for, at least one."""
        rate = F.lit(0)
        for kind, n in self.tokens_per_unit.items():
            rate = F.when(part["type"] == kind, n).otherwise(rate)
        return F.greatest(F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate), F.lit(1)).cast("long")


def text_part(text: Column) -> Column:
    """Content of a turn that is plain text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("double").alias("units")))


def _render(content: Column, visitor: PartVisitor) -> Column:
    """Text of all parts. The texts between two attachments are rendered as one part."""
    places = F.filter(F.sequence(F.lit(0), F.size(content)), lambda i: (i > 0) & F.get(content, i - 1)["type"].isin(*visitor.tokens_per_unit))
    ends = F.concat(places, F.array(F.size(content) + 1))

    def stretch(end: Column, index: Column) -> Column:
        start = F.when(index > 0, F.get(ends, index - 1)).otherwise(0)
        texts = F.transform(F.slice(content, start + 1, end - start - 1), lambda p: F.coalesce(p["text"], F.lit("")))
        text = visitor.visit(text_part(F.array_join(texts, ""))[0])
        return F.concat(text, F.when(end <= F.size(content), visitor.visit(F.get(content, end - 1))).otherwise(""))
    return F.array_join(F.transform(ends, stretch), "")


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, attachments and the loss mask.

    ``turns`` has conv_id, turn, role and content (an array of parts). attachments holds type,
    ref and tokens in the order of their placeholders. loss_start and loss_end bound the part
    of formatted that is trained on, in code points: an assistant's content; both are null for
    other roles. Null roles, contents and texts are empty. Other columns are ignored."""
    visitor = visitor or PartVisitor()
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>"))
    attached = F.filter(content, lambda p: p["type"].isin(*visitor.tokens_per_unit))
    head = F.concat(F.lit("<|start|>"), escape(F.coalesce("role", F.lit(""))), F.lit("<|message|>"))
    rows = turns.select("conv_id", "turn", "role", head.alias("head"), _render(content, visitor).alias("body"),
                        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), visitor.tokens(p).alias("tokens"))).alias("attachments"))
    learned = F.col("role") == LOSS_ROLE
    return rows.select("conv_id", "turn", F.concat("head", "body", F.lit("<|end|>")).alias("formatted"), "attachments",
                       F.when(learned, F.char_length("head")).alias("loss_start"),
                       F.when(learned, F.char_length("head") + F.char_length("body")).alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, learned (the text under the loss mask, else null) and
    formatted_chars, read back from formatted turns. Placeholders stay in the texts."""
    pieces = F.split("formatted", r"<\|(?:start|message|end)\|>")
    masked = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conv_id", "turn", let(pieces, lambda p: F.struct(unescape(p[1]).alias("role"), unescape(p[2]).alias("text"))).alias("p"),
                            unescape(masked).alias("learned"), F.char_length("formatted").cast("long").alias("formatted_chars")
                            ).select("conv_id", "turn", "p.role", "p.text", "learned", "formatted_chars")


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up conversations as their turns stream by; none is held as a whole."""
    names = [x.split()[0] for x in _DIGESTS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    now, done = None, []

    def closed():
        return (now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5])
    for batch in batches:
        for conv, role, text, learned, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "formatted_chars")), strict=True):
            if now is None or now[0] != conv:
                if now:
                    done.append(closed())
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(learned or "")
            now[4].update((learned or "").encode())
            now[5] += chars
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names=names)
        done = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(closed(), kinds, strict=True)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: number of turns, digests of its turns and of the text under the loss
    mask, and sizes, all read back from formatted turns. Turns with equal numbers are taken in
    the order of their roles and texts."""
    order = ["conv_id", "turn", "role", "text"]
    return (read_turns(formatted).withColumn("conv_id", F.col("conv_id").cast("long"))
            .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_digest, _DIGESTS))
