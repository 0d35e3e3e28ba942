"""Chat formatting: recovers who said what in a plain transcript and renders its turns in one form.

A hidden Markov model reads the lines of a transcript.  Its states are the
roles, each at the first line of a turn or at a later one; it sees which
speaker marker a line starts with ("User:", "Q:", "### Assistant"), and the
shape of the line.  All its probabilities are counted from transcripts with
known turns.  The most likely states (Viterbi) say where turns begin and whose
they are, also where a marker is missing, unknown or quoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.runtime import durable

ROLES = ("system", "user", "assistant")
# Words that often name a speaker; what each says about the role is learned.
SPEAKERS = ("system", "instructions", "context", "user", "human", "customer", "question", "q", "me", "you",
            "assistant", "ai", "bot", "agent", "model", "answer", "a")
SHAPES = 16
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TURNS = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))


class LineReader:
    """Splits transcripts into lines and gives each its marker and shape."""

    def __init__(self):
        self.marker = regex.compile(r"[\s#*>\[<(]*(\p{L}[\p{L}\p{N}]{0,19})(?:[\])>*]*\s*:[*]*|[\])>])\s*")
        self.heading = regex.compile(r"\s*#+\s*(\p{L}+)\s*$")
        self.speakers = {s: k for k, s in enumerate(SPEAKERS, 2)}

    def read(self, text: str) -> list[tuple[str, str, int, int]]:
        """For each line: the line, what follows its marker, the marker (0: none, 1: an unknown name) and the shape."""
        out, after_blank = [], True
        for line in text.split("\n"):
            found = self.marker.match(line) or self.heading.match(line)
            marker = self.speakers.get(found[1].lower(), 1) if found else 0
            shape = after_blank + 2 * line.rstrip().endswith("?") + 4 * (len(line) < 40) + 8 * (not line.strip())
            out.append((line, line[found.end():] if found else line, marker, shape))
            after_blank = not line.strip()
        return out


def count_labelled(labelled: DataFrame, turns_col: str = "turns") -> dict[str, np.ndarray]:
    """Log probabilities of the model, counted over all labelled transcripts.

    `turns_col` holds each transcript's turns in order: `role`, and `text` as it
    stands in the transcript, marker included.  Turns with another role or
    without text are skipped.  States 0 to 2 begin a turn of each role, states
    3 to 5 go on with it.  Every count starts at a half, so nothing is impossible.
    """
    shapes = {"start": (3,), "step": (6, 6), "marker": (6, len(SPEAKERS) + 2), "shape": (6, SHAPES)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = LineReader(), {k: np.zeros(s, np.int64) for k, s in shapes.items()}
        for batch in batches:
            for turns in batch.column(0).to_pylist():
                turns = [t for t in turns or [] if t and t["role"] in ROLES and t["text"]]
                states = [ROLES.index(t["role"]) + 3 * (i > 0) for t in turns for i in range(t["text"].count("\n") + 1)]
                for i, (_, _, marker, shape) in enumerate(reader.read("\n".join(t["text"] for t in turns)) if turns else []):
                    seen["marker"][states[i], marker] += 1
                    seen["shape"][states[i], shape] += 1
                    if i:
                        seen["step"][states[i - 1], states[i]] += 1
                    else:
                        seen["start"][states[i]] += 1
        flat = [(k, i, int(n)) for k, table in seen.items() for i, n in enumerate(table.ravel()) if n]
        yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in flat], t) for j, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         ["name", "cell", "n"])

    counts = {k: np.full(s, 0.5) for k, s in shapes.items()}
    for r in labelled.select(turns_col).mapInArrow(count, "name string, cell long, n long").groupBy("name", "cell").agg(F.sum("n").alias("n")).collect():
        counts[r["name"]].ravel()[r.cell] += r.n
    for state in range(6):  # a later line belongs to the turn before it
        counts["step"][state, [s for s in (3, 4, 5) if s % 3 != state % 3]] = 0
    with np.errstate(divide="ignore"):
        return {k: np.log(c / c.sum(axis=-1, keepdims=True)) for k, c in counts.items()}


def likeliest_states(model: dict[str, np.ndarray], markers: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely states for the lines of one transcript."""
    seen = model["marker"][:, markers] + model["shape"][:, shapes]
    best = np.append(model["start"], [-np.inf] * 3) + seen[:, 0]
    came = np.zeros((len(markers), 6), np.int8)
    for i in range(1, len(markers)):
        options = best[:, None] + model["step"]
        came[i] = options.argmax(axis=0)
        best = options.max(axis=0) + seen[:, i]
    states = np.empty(len(markers), np.int8)
    states[-1] = best.argmax()
    for i in range(len(markers) - 1, 0, -1):
        states[i - 1] = came[i, states[i]]
    return states


def format_transcripts(df: DataFrame, model: dict[str, np.ndarray], text_col: str = "text", turns_col: str = "turns",
                       chat_col: str = "chat") -> DataFrame:
    """Add the turns of each transcript (role and text, markers removed) and their canonical rendering.

    A null or blank transcript has no turns and renders as the empty text.
    Turns without any text are left out.  The strings that delimit turns are
    taken out of the texts, so that nobody can forge a turn.  All other columns
    stay; columns of the new names are replaced.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (turns_col, chat_col)]
    packed = df.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").alias("text"))
    tables = df.sparkSession.sparkContext.broadcast(model)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found, chats = [], []
            for text in batch.column(1).to_pylist():
                text = (text or "").replace(TURN_START, "").replace(TURN_END, "")
                turns: list[dict] = []
                if text.strip():
                    lines = reader.read(text)
                    states = likeliest_states(tables.value, np.array([x[2] for x in lines]), np.array([x[3] for x in lines]))
                    for (line, said, _, _), state in zip(lines, states.tolist()):
                        if state < 3:
                            turns.append({"role": ROLES[state], "text": said})
                        else:
                            turns[-1]["text"] += "\n" + line
                    turns = [t | {"text": t["text"].strip()} for t in turns if t["text"].strip()]
                found.append(turns)
                chats.append("".join(f"{TURN_START}{t['role']}\n{t['text']}{TURN_END}\n" for t in turns))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(chats, pa.string())], ["rest", "turns", "chat"])

    kinds = packed.select("rest").schema.add("turns", TURNS).add("chat", "string")
    return packed.mapInArrow(parse, kinds).select("rest.*", F.col("turns").alias(turns_col), F.col("chat").alias(chat_col))


def learn_and_format(transcripts: DataFrame, turns_col: str = "known_turns", text_col: str = "text") -> DataFrame:
    """Format all transcripts with a model counted from those whose turns are known (not null)."""
    transcripts = durable(transcripts)
    model = count_labelled(transcripts.where(F.col(turns_col).isNotNull()), turns_col)
    return format_transcripts(transcripts.drop(turns_col), model, text_col)
