"""Format conversations as token sequences with a loss mask, and read them back.

A turn becomes ``<|start|>role<|message|>text<|end|>``. The three markers are
ids of their own that no text can produce: role and text are encoded apart and
the ids are put between them. The mask follows from where the segments begin
and end. A control string inside a role or text gets a backslash behind its
first character, so the text form of the output can be parsed as well.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.token_counts import _byte_characters

VOCABULARY_FILE = "byte_bpe_50k.json"
# Tokens after which a conversation goes on in another row.
ROW_TOKENS = 1 << 20
# Texts encoded at a time.
CHUNK = 512


@dataclass(frozen=True)
class Template:
    """How turns are marked and which roles the model learns to write.

    ``other_controls`` are control strings of other common templates; they are
    escaped too, so that a text cannot pretend to be a turn anywhere.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.message, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        return (*self.markers, *self.other_controls)

    def _places(self, slashes: str) -> re.Pattern:
        """The backslashes behind the first character of each control string."""
        by_first: dict[str, list[str]] = {}
        for control in self.controls:
            by_first.setdefault(control[0], []).append(re.escape(control[1:]))
        return re.compile("|".join(f"(?<={re.escape(first)}){slashes}(?={'|'.join(rests)})"
                                   for first, rests in by_first.items()))

    def escaping(self) -> tuple[re.Pattern, re.Pattern]:
        """Patterns of the places that get a backslash more, and of those that lose one."""
        starts = {c[0] for c in self.controls}
        if any(set(c[1:]) & (starts | {"\\"}) for c in self.controls):
            raise ValueError("first characters of control strings may stand nowhere else in them, and no backslash")
        return self._places(r"\\*"), self._places(r"\\+")


class Codec:
    """Encodes and decodes segments; ids from ``first_marker`` on are the template's markers."""

    def __init__(self, vocabulary: str, template: Template):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)
        byte = {c: b for b, c in enumerate(_byte_characters())}
        special = {t["id"]: t["content"].encode("utf-8") for t in model["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special} | special
        self.first_marker = max(tokens) + 1
        self.pieces = [tokens.get(i, b"") for i in range(self.first_marker)] + [m.encode("utf-8") for m in template.markers]
        self.more, self.fewer = template.escaping()
        self.suspect = re.compile("[" + re.escape("".join({c[0] for c in template.controls})) + "]")
        self.roles: dict[str, np.ndarray] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        escaped = [self.more.sub(lambda m: m[0] + "\\", t) if self.suspect.search(t) else t for t in texts]
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(escaped, add_special_tokens=False)]

    def role(self, name: str) -> np.ndarray:
        if name not in self.roles:
            if len(self.roles) > 10_000:
                self.roles = {}
            self.roles[name] = self.encode([name])[0]
        return self.roles[name]

    def formatted(self, ids: np.ndarray) -> str:
        """The text form of tokens, escapes and markers included."""
        return b"".join([self.pieces[i] for i in ids.tolist()]).decode("utf-8")

    def decode(self, ids: np.ndarray) -> str:
        return self.fewer.sub(lambda m: m[0][1:], self.formatted(ids))


@lru_cache(maxsize=4)
def _codec(vocabulary: str, template: Template) -> Codec:
    return Codec(vocabulary, template)


def assemble(turns: list[tuple[np.ndarray, np.ndarray, bool]], first_marker: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of turns (role ids, text ids, whether the text is learned)."""
    start, message, end = (np.array([first_marker + k], np.int32) for k in range(3))
    segments = [s for role, text, _ in turns for s in (start, role, message, text, end)]
    edges = np.cumsum([0, *[len(s) for s in segments]])
    learned = np.flatnonzero([learn for _, _, learn in turns])
    steps = np.zeros(edges[-1] + 1, np.int32)
    np.add.at(steps, edges[5 * learned + 3], 1)
    np.add.at(steps, edges[5 * learned + 4], -1)
    return np.concatenate(segments), np.cumsum(steps)[:-1] > 0


def format_conversations(turns: DataFrame, vocabulary: str, template: Template = Template(),
                         row_tokens: int = ROW_TOKENS) -> DataFrame:
    """conv_id, piece, whole, n_turns, ids (tokens) and loss (their mask) of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``vocabulary`` is the path of a byte-level BPE file that every machine can
    read. Turns go by ``turn`` (null first), equal ones by role and text, and
    repeated rows stay repeated. A null role or text is empty.

    Turns are dealt out in ranges, so the work of a very long conversation is
    shared. One that crosses a range's border or has over ``row_tokens`` tokens
    takes several rows, in the order of ``piece``; ``whole`` marks rows that are
    sure to hold all of theirs. An empty table gives no rows.
    """
    order = ["conv_id", "turn", "role", "text"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order).select("conv_id", "role", "text")
    names = ["conv_id", "piece", "whole", "n_turns", "ids", "loss"]

    def formatted(batches):
        codec = _codec(vocabulary, template)
        number = TaskContext.get().partitionId() << 33
        held: list[tuple[np.ndarray, np.ndarray, bool]] = []
        current, size, cut = None, 0, True  # the range's first conversation may have begun before it
        out: list[tuple] = []

        def close(whole: bool) -> None:
            nonlocal held, size, number
            out.append((current, number, whole, len(held), *assemble(held, codec.first_marker)))
            held, size, number = [], 0, number + 1

        def ready() -> pa.RecordBatch:
            nonlocal out
            ends = np.cumsum([0, *[len(r[4]) for r in out]]).astype(np.int32)
            flat = [pa.array(np.concatenate([r[k] for r in out])) for k in (4, 5)]
            batch = pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], id_type), *[pa.array([r[k] for r in out]) for k in (1, 2, 3)],
                 *[pa.ListArray.from_arrays(ends, values) for values in flat]], names)
            out = []
            return batch

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for begin in range(0, batch.num_rows, CHUNK):
                part = batch.slice(begin, CHUNK).to_pydict()
                for conv, role, text in zip(part["conv_id"], part["role"], codec.encode(part["text"]), strict=True):
                    if held and conv != current:
                        close(not cut)
                        cut = False
                    elif size >= row_tokens:
                        cut = True
                        close(False)
                    current = conv
                    held.append((codec.role(role), text, role in template.learned_roles))
                    size += len(text)
                if out:
                    yield ready()
        if held:
            close(False)
            yield ready()

    return rows.mapInArrow(formatted, f"conv_id {kind}, piece long, whole boolean, n_turns long, ids array<int>, "
                                      "loss array<boolean>")


def read_conversations(formatted: DataFrame, vocabulary: str, template: Template = Template()) -> DataFrame:
    """conv_id, piece, whole, roles, texts, learned and formatted_chars of every row of formatted conversations.

    ``roles`` and ``texts`` are the turns as they were, ``learned`` the texts
    under the loss mask, one for each run of it, and ``formatted_chars`` counts
    the characters of the text form.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    texts = ["roles", "texts", "learned"]

    def parsed(batches):
        codec = _codec(vocabulary, template)
        for batch in batches:
            for row in range(batch.num_rows):  # one at a time: a row may hold a million tokens
                ids = batch.column("ids")[row].values.to_numpy(zero_copy_only=False)
                loss = batch.column("loss")[row].values.to_numpy(zero_copy_only=False)
                starts, messages, ends = (np.flatnonzero(ids == codec.first_marker + k) for k in range(3))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
                found = [[codec.decode(ids[a + 1:b]) for a, b in zip(starts, messages, strict=True)],
                         [codec.decode(ids[a + 1:b]) for a, b in zip(messages, ends, strict=True)],
                         [codec.decode(ids[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True)]]
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [*[one.column(c) for c in ("conv_id", "piece", "whole")],
                     *[pa.array([f], pa.list_(pa.string())) for f in found], pa.array([len(codec.formatted(ids))])],
                    ["conv_id", "piece", "whole", *texts, "formatted_chars"])

    rows = formatted.select("conv_id", "piece", "whole", "ids", "loss")
    return rows.mapInArrow(parsed, f"conv_id {kind}, piece long, whole boolean, "
                           + ", ".join(f"{t} array<string>" for t in texts) + ", formatted_chars long")
