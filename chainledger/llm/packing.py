"""Best-fit packing of tokenised documents into training sequences.

``tokenised_pieces`` encodes whole documents and cuts those longer than a
sequence. ``pack`` places the pieces: each goes to the fullest open sequence it
fits in, then a local search moves pieces, or exchanges one or two of them for
one, between underfull sequences whenever that raises the sum of squared fill.
This fills the fuller sequences and empties others. A task packs its partition
as a stream and keeps a bounded number of sequences open, so memory does not
grow with the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table
from chainledger.llm.tokens import encoder, read_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2  # id that closes each document
BLOCK_PIECES = 10_000  # pieces placed at a time
OPEN_SEQUENCES = 2_000  # underfull sequences carried to the next block


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids``, little-endian unsigned 32-bit.

    A null text is an empty one: a single piece that holds only ``end_id``. Of a
    longer document all pieces but the first are full. Repeated rows are packed
    as often as they come; other columns of ``docs`` are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                    first = len(tokens) % capacity or capacity
                    cuts = [0, *range(first, len(tokens) + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(number)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.record_batch([
                    part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                ], names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, free: list[int], capacity: int) -> np.ndarray:
    """A sequence for each piece, longest first; ``free`` is the room of open sequences and gets the new ones."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    for sequence, room in enumerate(free):
        by_room[room].append(sequence)
        rooms |= 1 << room
    placed = np.empty(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(free)
            free.append(capacity)
        placed[piece] = sequence
        left = free[sequence] = room - length
        by_room[left].append(sequence)
        rooms |= 1 << left
    return placed


def exchange(lengths: np.ndarray, placed: np.ndarray, free: list[int], capacity: int) -> None:
    """Local search over the underfull sequences; changes ``placed`` and ``free`` in place.

    The emptiest sequence first gives one or two of its pieces to a fuller one,
    for one piece or none in return, as long as this raises the squared fill.
    """
    room = np.array(free)
    under = np.flatnonzero((room > 0) & (room < capacity))
    if len(under) < 2:
        return
    number = np.full(len(room), -1)
    number[under] = np.arange(len(under))
    pieces = np.flatnonzero(number[placed] >= 0)
    fill = capacity - room[under]
    # What a sequence can give back: one of its pieces, or nothing.
    owner = np.concatenate((number[placed[pieces]], np.arange(len(under))))
    back = np.concatenate((lengths[pieces], np.zeros(len(under), np.int64)))
    for giver in np.argsort(fill, kind="stable").tolist():
        while fill[giver]:
            own = np.flatnonzero(owner[:len(pieces)] == giver)
            distinct = own[np.unique(back[own], return_index=True)[1]].tolist()
            offers = [(i,) for i in distinct] + list(combinations(own.tolist() if len(own) < 9 else distinct, 2))
            best, chosen = 0, None
            limit = capacity - fill[owner]
            limit[owner == giver] = 0
            ahead = fill[owner] - fill[giver]
            for offer in offers:
                net = sum(int(back[i]) for i in offer) - back
                gain = np.where((net > 0) & (net <= limit), net * (ahead + net), 0)
                at = int(gain.argmax())
                if gain[at] > best:
                    best, chosen = int(gain[at]), (offer, at, int(net[at]))
            if chosen is None:
                break
            offer, at, net = chosen
            taker = int(owner[at])
            if at < len(pieces):
                owner[at] = giver
            owner[list(offer)] = taker
            fill[taker] += net
            fill[giver] -= net
    placed[pieces] = under[owner[:len(pieces)]]
    for sequence, tokens in zip(under.tolist(), fill.tolist()):
        free[sequence] = capacity - tokens


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``; all columns are carried along.

    Pieces are dealt out by ``keys``, so that no document or source fills one
    task, and sorted, so that a task run again after a lost executor packs alike.
    """
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        first_id = (context.partitionId() if context else 0) << 40
        count = 0

        def numbered(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal count
            rows = rows.sort_values("__sequence", kind="stable")
            codes, labels = pd.factorize(rows["__sequence"])
            before = rows["length"].cumsum() - rows["length"]
            rows["sequence_id"] = first_id + count + codes
            rows["offset"] = before - before.groupby(codes).transform("min")
            count += len(labels)
            return rows.drop(columns="__sequence")

        def blocks() -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), BLOCK_PIECES):
                    yield frame.iloc[at:at + BLOCK_PIECES]

        held = None
        for block in blocks():
            free: list[int] = []
            if held is not None:
                fills = held.groupby("__sequence")["length"].sum()
                free = (capacity - fills).tolist()
                held["__sequence"] = np.searchsorted(fills.index.to_numpy(), held["__sequence"].to_numpy())
            placed = best_fit(block["length"].to_numpy(), free, capacity)
            rows = pd.concat([held, block.assign(__sequence=placed)], ignore_index=True)
            placed = rows["__sequence"].to_numpy().copy()
            exchange(rows["length"].to_numpy(), placed, free, capacity)
            rows["__sequence"] = placed
            room = np.array(free)
            kept = np.zeros(len(room), bool)
            kept[np.argsort(-room, kind="stable")[:OPEN_SEQUENCES]] = True
            kept &= room > 0
            is_open = kept[placed]
            held = rows[is_open].copy()
            if not is_open.all():
                yield numbered(rows[~is_open])
        if held is not None and len(held):
            yield numbered(held)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = tokenised_pieces(read_table(spark, root, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
