"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair model of the ``sentencepiece`` library is turned into a
deterministic transducer over UTF-8 bytes. A state holds what later characters
can still change: the characters that may begin a longer piece and how the text
up to each of them is divided. Each transition is annotated with the tokens it
adds to the count; the number is negative where a character lets earlier tokens
merge. Transitions are compiled when a text first needs them.

Texts are cut into chunks of a fixed number of bytes, and all chunks of a slice
run in step as arrays. What a chunk does depends on the state before it only up
to its first reset, a place where no piece can reach across; from there on its
end state and count are fixed. Such chunk maps compose: the chunks' open heads
are run from the end states of the chunks before them, again in step. A chunk
without a reset waits for the one before it, so a long text without spaces is
read one chunk after another.

A null text is empty and has no tokens. Rows are counted one by one, whatever
their doc_id; other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from newsflow.llm.corpus import read_table
from newsflow.llm.textbatch import text_slices
from newsflow.llm.tokens import default_path

CONTEXT_TOKENS = 4096
CHUNK_BYTES = 256
SLICE_BYTES = 1 << 20
MOST_STATES = 120_000
FEW_LANES = 24
FEW_PIECES = 40
SPACE = "▁"

Division = tuple[str, tuple]  # open characters; for each place among them (last piece, count), or None


class Transducer:
    """Counts tokens as the sentencepiece model at ``path`` would give them."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())
        rules, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
                or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError("only byte-pair models with byte fallback and no text normalisation can be compiled")
        self.starts_with_space = rules.add_dummy_prefix
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("pieces may hold spaces only at their start")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.longer: dict[str, list[str]] = defaultdict(list)
        for p in self.scores:
            for n in range(1, len(p)):
                self.longer[p[:n]].append(p)
        self.openings = set(self.longer)
        self.edges: dict[str, tuple] = {}
        self.likes: dict[tuple[str, str], str | None] = {}
        self.first_like: dict[tuple, str] = {}
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict = {}
        self.states: list = []
        self.next = np.full((4096, 256), -1, dtype=np.int32)
        self.adds = np.zeros((4096, 256), dtype=np.int16)
        fresh = self._number(("", ((None, 0),)))
        after_space, self.first_adds = self._read(fresh, 0x20)
        self.start = after_space if self.starts_with_space else fresh
        self.after_space = after_space

    def _number(self, state) -> int:
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states)
            self.states.append(state)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.adds = np.concatenate([self.adds, np.zeros_like(self.adds)])
        return number

    def _read(self, number: int, byte: int) -> tuple[int, int]:
        """Compile the transition of a state on one byte."""
        state = self.states[number]
        base, seen = state if isinstance(state[0], int) else (number, b"")
        seen += bytes([byte])
        length = 1 if seen[0] < 0x80 else 2 if seen[0] < 0xE0 else 3 if seen[0] < 0xF0 else 4
        if len(seen) < length:
            target, adds = self._number((base, seen)), 0
        else:
            division, adds = self._extend(self.states[base], seen.decode(), length)
            target = self._number(division)
        self.next[number, byte], self.adds[number, byte] = target, adds
        return target, adds

    def _extend(self, state: Division, char: str, n_bytes: int) -> tuple[Division, int]:
        char = SPACE if char == " " else char
        if char not in self.scores:  # falls back to its bytes
            return ("", ((None, 0),)), n_bytes
        opened, places = state
        text = opened + char
        for k, place in enumerate(places):
            piece = text[k:]
            if place is not None and piece in self.scores and (place[0] is None or self._side_by_side(place[0], piece)):
                adds = place[1] + 1
                break
        else:
            raise ValueError(f"no division of {text!r}")
        places = (*places, (piece, adds))
        k = next(k for k in range(len(text) + 1) if text[k:] in self.openings or k == len(text))
        return (text[k:], tuple(
            (self._like(p[0], text[k + i:]), p[1] - adds)
            if p is not None and (not text[k + i:] or text[k + i:] in self.openings) else None
            for i, p in enumerate(places[k:]))), adds

    def _like(self, piece: str | None, opened: str) -> str | None:
        """A piece that all pieces still possible after it treat as they treat ``piece``.

        None stands for one that can precede them all. Where few pieces go on from
        the characters ``opened``, each is tried next to ``piece``; otherwise
        two pieces are alike if a merge can reach into the same ends of both.
        """
        if piece is None:
            return None
        known = self.likes.get((piece, opened), self)
        if known is not self:
            return known
        longer = self.longer.get(opened, ()) if opened else ()
        if 0 < len(longer) <= FEW_PIECES:
            against = tuple(p for p in longer if not self._side_by_side(piece, p))
        else:
            against = tuple(e for e in self._edges(piece)[1] if e[0] + opened[:1] in self.openings
                            or opened and e[0] + opened[:1] in self.scores)
        like = self.first_like.setdefault((against, opened), piece) if against else None
        self.likes[piece, opened] = like
        return like

    def _edges(self, piece: str) -> tuple[list[str], list[tuple[str, float | None]]]:
        """The first and the last part of ``piece`` at each point of its merging.

        Each last part comes with the score of the merge that ends it.
        """
        if piece not in self.edges:
            parts = list(piece)
            first, last = [parts[0]], []
            while (merge := self._best_merge(parts)) is not None:
                at, score = merge
                if at == len(parts) - 2:
                    last.append((parts[-1], score))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append(parts[0])
            self.edges[piece] = first, [*last, (parts[-1], None)]
        return self.edges[piece]

    def _best_merge(self, parts: list[str]) -> tuple[int, float] | None:
        """The next merge of the model: the best-scored pair, the leftmost of equals."""
        best = None
        for at, (a, b) in enumerate(zip(parts, parts[1:])):
            score = self.scores.get(a + b)
            if score is not None and (best is None or score > best[1]):
                best = at, score
        return best

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends in just these two."""
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        if not any(a + b in self.scores for a, _ in ends for b in starts):
            return True  # no merge can reach across
        known = self.pairs.get((left, right))
        if known is None:
            parts = list(left + right)
            while (merge := self._best_merge(parts)) is not None:
                at = merge[0]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.pairs[left, right] = parts == [left, right]
        return known

    def _run(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End state and count of each stretch of ``data``, all run in step."""
        states, counts = states.astype(np.int64), np.zeros(len(begins), dtype=np.int64)
        if len(begins) <= FEW_LANES:
            for i, (a, b) in enumerate(zip(begins.tolist(), ends.tolist())):
                state, count = int(states[i]), 0
                for byte in data[a:b].tobytes():
                    target = self.next.item(state, byte)
                    if target < 0:
                        target, _ = self._read(state, byte)
                    count += self.adds.item(state, byte)
                    state = target
                states[i], counts[i] = state, count
            return states, counts
        order = np.argsort(begins - ends, kind="stable")
        lengths = (ends - begins)[order]
        at, now, count = begins[order], states[order], counts[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, n in enumerate(running.tolist()):
            here, byte = now[:n], data[at[:n] + step]
            target = self.next[here, byte]
            if (target < 0).any():
                for key in np.unique((here * 256 + byte)[target < 0]).tolist():
                    self._read(key >> 8, key & 255)
                target = self.next[here, byte]
            count[:n] += self.adds[here, byte]
            now[:n] = target
        states[order], counts[order] = now, count
        return states, counts

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of each text of a column."""
        sizes, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(column, SLICE_BYTES):
            sizes.append(np.diff(offsets))
            totals.append(self._count_slice(data, offsets))
        return np.concatenate(sizes), np.concatenate(totals)

    def _count_slice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(self.states) > MOST_STATES:
            self._clear()
        lengths = np.diff(offsets)
        n_chunks = -(-lengths // CHUNK_BYTES)
        row = np.repeat(np.arange(len(lengths)), n_chunks)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
        begins = offsets[row] + place * CHUNK_BYTES
        ends = np.minimum(begins + CHUNK_BYTES, offsets[row + 1])

        # A space after another character resets the transducer. The last byte
        # of the model's own space character does not count as another one.
        reset = data == 0x20
        reset[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
        reset = np.append(np.flatnonzero(reset), len(data))
        tail = np.minimum(reset[np.searchsorted(reset, begins + 1)] + 1, ends + 1)
        first = place == 0
        fixed = first | (tail <= ends)
        tail = np.where(first, begins, np.minimum(tail, ends))
        entry = np.where(first, self.start, self.after_space)

        # Chunk maps: an open head, then an end state and count that are fixed.
        state, count = np.full(len(row), -1), np.zeros(len(row), dtype=np.int64)
        state[fixed], count[fixed] = self._run(data, tail[fixed], ends[fixed], entry[fixed])
        count[first] += self.first_adds if self.starts_with_space else 0
        count[fixed & ~first] += 1  # the space before the tail
        # Compose each map with the one before, in step wherever that one's end is known.
        open_heads = np.flatnonzero(~first)
        while len(open_heads):
            ready = state[open_heads - 1] >= 0
            now = open_heads[ready]
            stop = np.where(fixed[now], tail[now] - 1, ends[now])
            reached, more = self._run(data, begins[now], stop, state[now - 1])
            state[now] = np.where(fixed[now], state[now], reached)
            count[now] += more
            open_heads = open_heads[~ready]
        return np.bincount(row, weights=count, minlength=len(lengths)).astype(np.int64)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The worker's transducer for ``path``, kept between tasks."""
    return Transducer(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of ``docs`` (doc_id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(model_path)
        for batch in batches:
            n_bytes, n_tokens = counter.count(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, folder, "documents"), model_path or default_path("piece_bpe_32k.model"))
