"""Pack documents into fixed-length token sequences with a controlled source mixture.

Each source is a queue of token-bearing documents. Windows of several sequences
are filled by deficit round-robin: in every window a source is due its target
share, is served whole tokens, and carries what it is still owed to the next
window. When documents may be cut, the tokens a source has been served after any
number of windows are a rounded-down product of two totals, so the deficits at
any point follow from running sums. Every partition can thus place its own
documents exactly, with no task that walks through all windows in turn.

Steps: tokenize once and store the ids beside each document's place in its
partition's part of the queue; sum up the parts; cut and place the documents.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.work import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 100_000  # characters encoded at once
BREAK = re.compile(r"(?<=\S)(?= \S)")  # no token reaches across such a place
END_OF_TEXT = "<|endoftext|>"  # written out in a text, it is one token: the one after the last rank


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; a very long one is encoded in pieces cut where no token can span."""
    pieces, at = [], 0
    while len(text) - at > CHUNK and (cut := BREAK.search(text, at + CHUNK)):
        pieces.append(encoding.encode_to_numpy(text[at : cut.start()], allowed_special="all"))
        at = cut.start()
    pieces.append(encoding.encode_to_numpy(text[at:] if at else text, allowed_special="all"))
    return np.concatenate(pieces) if len(pieces) > 1 else pieces[0]


def tokenize(docs: DataFrame, text_column: str, queue_column: str, ranks_file: str, end_token: int) -> DataFrame:
    """``docs`` less the text, with ids, n_tokens, part and the queue's tokens before the row in this part."""
    docs.sparkSession.sparkContext.addFile(ranks_file)
    file_name = ranks_file.rsplit("/", 1)[-1]
    rest = [c for c in docs.columns if c != text_column]
    schema = docs.select(*rest).schema.add("_ids", "binary").add("_n", "long").add("_part", "integer").add("_start", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, served = load_encoding(SparkFiles.get(file_name)), TaskContext.get().partitionId(), {}
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids, sizes, starts = [], [], []
                for text, queue in zip(batch.column(text_column), batch.column(queue_column).to_pylist(), strict=True):
                    tokens = np.append(encode(encoding, text.as_py() or ""), end_token).astype("<u2" if encoding.n_vocab <= 65536 else "<u4")
                    ids.append(tokens.tobytes())
                    sizes.append(len(tokens))
                    starts.append(served.get(queue, 0))
                    served[queue] = starts[-1] + len(tokens)
                new = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64())]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *new], names=[*rest, "_ids", "_n", "_part", "_start"])

    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class Phase:
    """A stretch of the output in which the same queues are served, in unchanging shares.

    begins: its first place in the output; size: its tokens; before and through:
    tokens of the phase that earlier queues, and they and this one, supply.
    """

    begins: int
    size: int
    before: int
    through: int

    def served(self, place: int) -> int:
        """Tokens of this queue among the first ``place`` of the phase."""
        return self.through * place // self.size - self.before * place // self.size


def schedule(totals: Mapping, weights: Mapping | None = None) -> dict:
    """Each queue's phases. Shares follow ``weights`` until a queue runs dry, then the others' weights.

    Without weights every queue is due its share of all tokens, and all end together.
    """
    order = sorted(totals, key=lambda q: (q is None, str(q)))
    due = {q: (weights or totals).get(q, 0) for q in order}
    left, phases, begins = dict(totals), {q: [] for q in order}, 0
    while any(left.values()):
        active = [q for q in order if left[q] and due[q]] or [q for q in order if left[q]]
        share = {q: due[q] or 1 for q in active}
        first = min(active, key=lambda q: left[q] / share[q])
        supply = {q: left[q] if q == first else min(left[q], int(left[first] * share[q] / share[first])) for q in active}
        if weights is None:
            supply = dict(left)
        size, before = sum(supply.values()), 0
        for q in order:
            n = supply.get(q, 0)
            if n:
                phases[q].append(Phase(begins, size, before, before + n))
            before += n
            left[q] -= n
        begins += size
    return phases


def place(phases: list[Phase], start: int, size: int, window: int, sequence: int) -> Iterator[tuple[int, int, int]]:
    """(start in the run, length, place in the output) of a run of tokens at ``start`` of its queue."""
    done, first = 0, 0
    for phase in phases:
        own = phase.through - phase.before
        while done < size and start + done < first + own:
            at = start + done - first
            w = at * phase.size // (own * window)
            while phase.served(min(w * window, phase.size)) > at:
                w -= 1
            while phase.served(min((w + 1) * window, phase.size)) <= at:
                w += 1
            low, high = w * window, min((w + 1) * window, phase.size)
            earlier = phase.before * high // phase.size - phase.before * low // phase.size
            to = phase.begins + low + earlier + at - phase.served(low)
            room = min(size - done, phase.served(high) - at)
            while room:
                n = min(room, sequence - to % sequence)
                yield done, n, to
                done, to, room = done + n, to + n, room - n
        first += own


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    text_column: str = "text",
    queue_column: str = "source",
    weights: Mapping | None = None,
    sequence_tokens: int = 2048,
    window_sequences: int = 32,
    end_token: int = 1,
) -> DataFrame:
    """One row per piece of a document: the columns of ``docs`` less the text, and

    start and length (token span in the document), ids (the piece's tokens as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset (place
    in the sequence) and window_id. Columns of these names are replaced.

    Every document ends with ``end_token``; a NULL or empty text is that token
    alone. Every token is in exactly one piece, and only the last sequence can
    be short. Every window of ``window_sequences`` sequences holds each source in
    its target share to the token. ``weights`` maps sources to shares; by default
    a source is due its share of all tokens. A NULL source is a queue of its own.
    One number per source reaches the Spark driver.
    """
    made = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long", "window_id": "long"}
    kept = [c for c in docs.columns if c not in made or c in (text_column, queue_column)]
    docs = docs.select(*kept).withColumn("_queue", F.col(queue_column).cast("string"))
    tokens = stored(tokenize(docs, text_column, "_queue", ranks_file, end_token), "tokens")
    parts = tokens.groupBy("_queue", "_part").agg(F.sum("_n").alias("n"))
    earlier = Window.partitionBy("_queue").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("_base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "queue-parts")
    totals = {r["_queue"]: r["n"] for r in parts.groupBy("_queue").agg(F.sum("n").alias("n")).collect()}
    phases = schedule(totals, weights)
    window = window_sequences * sequence_tokens
    based = tokens.join(
        parts.select(F.col("_queue").alias("_q"), F.col("_part").alias("_p"), "_base"),
        F.col("_queue").eqNullSafe(F.col("_q")) & (F.col("_part") == F.col("_p")),
    ).drop("_q", "_p")
    rest = [c for c in kept if c != text_column and c not in made]
    schema = tokens.select(*rest).schema
    for name, kind in made.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, rows, cut = whole.slice(at, 512), [], []
                columns = [batch.column(c).to_pylist() for c in ("_ids", "_n", "_queue", "_start", "_base")]
                for row, (ids, n, queue, start, base) in enumerate(zip(*columns, strict=True)):
                    tokens = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4")
                    for begin, size, to in place(phases[queue], base + start, n, window, sequence_tokens):
                        rows.append(row)
                        cut.append((begin, size, tokens[begin : begin + size].tobytes(), n, to // sequence_tokens, to % sequence_tokens, to // window))
                taken = pa.RecordBatch.from_arrays([batch.column(c) for c in rest], names=rest).take(pa.array(rows, pa.int64())) if rest else None
                new = [pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(made, zip(*cut, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([*(taken.columns if taken else []), *new], names=[*rest, *made])

    return based.mapInArrow(run, schema)
