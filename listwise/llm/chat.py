"""Conversations as training texts, with the parts that a model is to write marked.

The format comes from a template, see ``templates``. Its control strings may also occur
in what people write. There they get a backslash behind their first character, or one
more if they have some already, so that nobody can end a turn from within, and reading
a text back gives exactly what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.templates import compiled

# What marks turns in INSTRUCT.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[/TURN]"]

INSTRUCT = """<s>{% for turn in turns %}\
{% if turn.role == "user" %}[INST] {{ turn.text | escape }} [/INST]\
{% elif turn.role == "assistant" %} {% generation %}{{ turn.text | escape }}{% endgeneration %}</s>\
{% else %}[ROLE]{{ turn.role | escape }}[/ROLE]{{ turn.text | escape }}[/TURN]\
{% endif %}{% endfor %}"""

_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]| (.*?)</s>|\[ROLE\](.*?)\[/ROLE\](.*?)\[/TURN\]", re.DOTALL)
_PLAIN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROLS))


def escape(text: str) -> str:
    """``text`` without control strings; no two texts become the same."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def turns_of(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a text in the INSTRUCT format."""
    turns, at = [], len("<s>")
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        user, assistant, role, other = found.groups()
        turns.append(("user", unescape(user)) if user is not None else ("assistant", unescape(assistant)) if assistant is not None
                     else (unescape(role), unescape(other)))
        at = found.end()
    return turns


def formatted(conversations: DataFrame, template: str = INSTRUCT) -> DataFrame:
    """(conv_id, text, generated) of every conversation in ``conversations(conv_id, turn, role, text)``.

    ``generated`` holds the (start, end) characters of what the model is to write. Turns come in the order of
    ``turn``, null first, and rows of the same turn by role and text. A null role or text counts as empty, and
    rows without a conversation make one of their own, with a null id. The result holds a conversation in one
    text, so that is also what a task needs room for.
    """
    @F.arrow_udf("struct<text: string, generated: array<struct<start: int, end: int>>>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        write = compiled(template, {"escape": escape})
        kind = pa.struct({"text": pa.string(), "generated": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})
        for batch in batches:
            out = [write({"turns": turns}) for turns in batch.to_pylist()]
            yield pa.array([{"text": o.text, "generated": [{"start": a, "end": b} for a, b in o.generated]} for o in out], kind)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", render(F.transform("turns", lambda t: F.struct(t["role"], t["text"]))).alias("out")).select("conv_id", "out.*")


def read_back(texts: DataFrame) -> DataFrame:
    """What INSTRUCT texts hold, read from them alone: turns, and the marked text, with digests of both."""
    kind = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}

    @F.arrow_udf(f"struct<{', '.join(f'{c}: {t}' for c, t in kind.items())}>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, spans in batches:
            rows = []
            for text, marked in zip(batch.to_pylist(), spans.to_pylist()):
                turns = turns_of(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in marked)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pa.StructArray.from_arrays(
                [pa.array(column, pa.int64() if t == "long" else pa.string()) for column, t in zip(zip(*rows) if rows else [[]] * 5, kind.values())],
                list(kind))

    return texts.select("conv_id", read("text", "generated").alias("out")).select("conv_id", "out.*")
