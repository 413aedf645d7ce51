"""Chat logs as training text.

A chat service logs events: a message begins, more of it is streamed, a user edits
an earlier turn, an answer is generated anew. ``format_chats`` folds the log of each
conversation into its final messages and renders these with a template, together
with the spans that a model should learn. ``read_turns`` reads the messages back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1000
"""A conversation is divided between tasks after each so many turns."""
LONGEST = 1 << 22
"""Characters of text after which a new row begins; a single longer message still stays whole."""
LEARNED = "assistant"
"""The role whose texts are learned."""

RENDERED = "conv_id long, block long, part int, whole boolean, text string, learned array<struct<start: int, end: int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
ARROW_RENDERED = pa.schema(
    [("conv_id", pa.int64()), ("block", pa.int64()), ("part", pa.int32()), ("whole", pa.bool_()), ("text", pa.string())]
    + [("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)
ARROW_DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


class Template:
    """Marks around each message, and the control strings that a message must not be able to imitate.

    A control string inside a message gets a backslash after its first character, and
    one more if it already has some, so that escaping can be undone. The first characters of
    control strings may not occur further inside them.
    """

    def __init__(self, begin: str = "<|im_start|>", end: str = "<|im_end|>", others: Iterable[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")):
        self.begin, self.end = begin, end
        controls = sorted({begin, end, *others})
        firsts, rests = {control[0] for control in controls}, "|".join(re.escape(control[1:]) for control in controls)
        if any(firsts & set(control[1:]) for control in controls):
            raise ValueError(f"control strings overlap: {controls}")
        first = "[" + "".join(map(re.escape, sorted(firsts))) + "]"
        self.plain = re.compile(rf"({first})(?=\\*(?:{rests}))")
        self.escaped = re.compile(rf"({first})\\(?=\\*(?:{rests}))")
        self.turn = re.compile(re.escape(begin) + r"([^\n]*)\n(.*?)" + re.escape(end) + "\n", re.DOTALL)

    def escape(self, text: str) -> str:
        return self.plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """A message between its marks, and where its text begins and ends."""
        opening = f"{self.begin}{self.escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = self.escape(text)
        return f"{opening}{body}{self.end}\n", len(opening), len(opening) + len(body)

    def read_turns(self, text: str) -> Iterator[tuple[str, str]]:
        """The role and text of each rendered message."""
        for role, body in self.turn.findall(text):
            yield self.unescape(role).replace("%0A", "\n").replace("%25", "%"), self.unescape(body)


def message_events(messages: DataFrame) -> DataFrame:
    """Finished messages (``conv_id``, ``turn``, ``role``, ``text``) as a log in which each row begins a message."""
    return messages.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def with_marks(events: DataFrame) -> DataFrame:
    """The log dealt into blocks of turns, with rows that tell each block what it can't see itself.

    An edit or a new generation discards what was said before it, in its own turn and
    in all later ones. So what survives in a turn is no older than the last such
    event of the turns up to it. Marks carry the sequence number of this event: to the
    beginning of its own turn, and to that of every later block.
    """
    turn, seq = (F.coalesce(F.col(name).cast("long"), F.lit(-1)).alias(name) for name in ("turn", "seq"))
    block = F.floor(F.col("turn") / BLOCK).alias("block")
    log = events.select("conv_id", turn, seq, "kind", "role", "text").select("*", block, F.lit(1).alias("place"))
    restart = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = log.groupBy("conv_id", "block").agg(F.max(restart).alias("seq"))
    carried = blocks.select("conv_id", "block", F.max("seq").over(earlier).alias("seq"), F.count("*").over(Window.partitionBy("conv_id")).alias("blocks"))
    carried = carried.where("blocks > 1").select("conv_id", "block", "seq", F.lit("carried").alias("kind"), F.lit(0).alias("place"))
    restarts = log.where(restart.isNotNull()).groupBy("conv_id", "block", "turn").agg(F.max("seq").alias("seq"))
    restarts = restarts.select("*", F.lit("restart").alias("kind"), F.lit(0).alias("place"))
    return log.unionByName(carried, allowMissingColumns=True).unionByName(restarts, allowMissingColumns=True)


def final_messages(rows: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Fold the ordered rows (``turn``, ``seq``, ``kind``, ``role``, ``text``) of one block into roles and texts."""
    since, open_turn, role, texts = None, None, "", None
    for turn, seq, kind, said_by, text in rows:
        if kind in ("carried", "restart"):
            since = seq if since is None or seq is not None and seq > since else since
            continue
        if since is not None and seq < since:
            continue
        if texts is not None and (turn != open_turn or kind not in ("delta", "edit", "regenerate")):
            yield role, "".join(texts)
            texts = None
        if kind == "delta" and texts is not None:
            texts.append(text or "")
        else:
            open_turn, role, texts = turn, said_by or "", [text or ""]
    if texts is not None:
        yield role, "".join(texts)


def ordered_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1024).columns), strict=True)


def rendered_rows(rows: Iterable[tuple], template: Template) -> Iterator[dict]:
    """Render the ordered log of many conversations; each row of a result has at most about ``LONGEST`` characters."""
    for (conv_id, block), log in groupby(rows, itemgetter(0, 1)):
        first = next(log)
        done = {"conv_id": conv_id, "block": block, "part": 0, "whole": first[4] != "carried"}
        pieces, learned, held = [], [], 0
        for role, text in final_messages(row[2:] for row in chain([first], log)):
            piece, start, end = template.render(role, text)
            if pieces and held + len(piece) > LONGEST:
                done["whole"] = False
                yield {**done, "text": "".join(pieces), "learned": learned}
                pieces, learned, held = [], [], 0
                done["part"] += 1
            if role == LEARNED:
                learned.append({"start": held + start, "end": held + end})
            pieces.append(piece)
            held += len(piece)
        if pieces:
            yield {**done, "text": "".join(pieces), "learned": learned}


def in_batches(rows: Iterable[dict], schema: pa.Schema, size: Callable[[dict], int], most: int = LONGEST) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``most`` in ``size``."""
    batch, held = [], 0
    for row in rows:
        batch.append(row)
        held += size(row)
        if held >= most:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, held = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def format_chats(events: DataFrame, template: Template | None = None) -> DataFrame:
    """The final messages of each conversation as training text.

    ``events`` has ``conv_id``, ``turn`` (place of the message), ``seq`` (order of the
    log), ``kind``, ``role`` and ``text``; further columns are ignored. Kinds are
    ``delta`` (adds to the turn's last message), ``edit`` and ``regenerate`` (replace
    the turn and discard what later turns held so far) and anything else, null included:
    begins a message. An edit, a new generation and a delta without a message before it bring their role.

    Most conversations give one row, with ``whole`` true. Long ones give several, in
    the order of ``block`` and ``part``. ``learned`` has the places in ``text`` of what
    the assistant said. Null texts and roles count as empty, a null ``turn`` or ``seq``
    as -1, and rows that agree in both are ordered by role and text. Repeated
    rows each count. An empty log gives no rows.
    """
    template = template or Template()

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(rendered_rows(ordered_rows(batches), template), ARROW_RENDERED, lambda row: 100 + len(row["text"]))

    dealt = with_marks(events).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "place", "seq", "role", "text")
    return dealt.select("conv_id", "block", "turn", "seq", "kind", "role", "text").mapInArrow(render, RENDERED)


def conversation_digests(rendered: DataFrame, template: Template | None = None) -> DataFrame:
    """What each conversation says when it is read back from its training text.

    ``turns_sha256`` covers each message's role and text, both followed by a newline;
    ``loss_chars`` and ``loss_sha256`` cover what is learned, with escapes undone. Only
    conversations of several rows are brought together for it.
    """
    template = template or Template()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, parts in groupby(ordered_rows(batches), itemgetter(0)):
                turns, learned, n_turns, n_learned, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, text, spans in parts:
                    for role, said in template.read_turns(text):
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    said = [template.unescape(text[span["start"] : span["end"]]) for span in spans]
                    learned.update("".join(said).encode())
                    n_learned += sum(map(len, said))
                    n_chars += len(text)
                yield dict(zip(ARROW_DIGESTS.names, (conv_id, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars), strict=True))

        return in_batches(rows(), ARROW_DIGESTS, lambda row: 1, 10_000)

    columns = ["conv_id", "text", "learned"]
    whole = rendered.where("whole").select(*columns)
    divided = rendered.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "block", "part").select(*columns)
    return whole.mapInArrow(digest, DIGESTS).unionByName(divided.mapInArrow(digest, DIGESTS))
