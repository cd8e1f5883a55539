"""Write tokenized texts as fixed-stride binary shards in a keyed random order.

Texts are packed into sequences of one length. A Feistel permutation with a
key gives every sequence its slot in training order; walking along its cycles
keeps slots below the number of sequences, so no table of the order exists
anywhere. Each shard holds a range of slots, one record after another, and a
reader can start or resume at any slot by its offset.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import blocks
from feedyard.llm.rank_bpe import text_encoder

LENGTH = 2048  # tokens of a sequence
SHARD_RECORDS = 16384  # sequences of a shard: 64 MiB with 16-bit tokens

INDEX = "slot bigint, shard int, offset bigint, sequence bigint, n_tokens int, doc_ids array<bigint>"


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Slots of the given indexes under a keyed permutation of range(size)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(rounds, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= np.uint64(size)).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def write_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], key: int,
                         length: int = LENGTH, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Tokenize all texts and write them as shards in ``folder``; returns one row for each sequence.

    Texts follow each other in the order of their rows, each with an end token
    (the first free id); the last sequence of a partition is filled up with
    end tokens. A null text adds nothing, an empty one its end token. ``docs``
    must give the same rows in the same order each time, as a table read does;
    a partition that has changed between counting and writing stops the job.
    The folder is one that all executors reach; a shard appears complete, and
    writing it again after a lost executor gives the same bytes.
    """
    end = max(ranks.values(), default=-1) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("text is not null")
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encode, n = text_encoder(vocabulary.value), 0
        for _, texts in blocks(batches):
            n += sum(len(encode(t.decode("utf-8"))) + 1 for t in texts)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "n": pa.array([n], pa.int64())})

    counts = {r["part"]: r["n"] for r in rows.mapInArrow(count, "part int, n bigint").collect()}  # a row a partition
    first, total = {}, 0
    for part in sorted(counts):
        first[part] = total
        total += -(-counts[part] // length)

    def pack(batches):
        part = TaskContext.get().partitionId()
        encode, sequence, n = text_encoder(vocabulary.value), first.get(part, 0), 0
        waiting, ids, held = [], [], 0  # texts of the sequence that is not full yet: tokens, documents, length

        def records(last: bool) -> pa.RecordBatch:
            nonlocal waiting, ids, held, sequence
            tokens = np.concatenate(waiting) if waiting else np.empty(0, kind)
            full = -(-len(tokens) // length) if last else len(tokens) // length
            ends = np.cumsum([len(w) for w in waiting])
            filled = np.full(full * length, end, kind)
            filled[:min(len(tokens), full * length)] = tokens[:full * length]
            starts = np.arange(full) * length
            stops = np.minimum(starts + length, len(tokens))
            a, b = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, stops - 1, "right")
            slots = permuted(np.arange(sequence, sequence + full), total, key)
            data = filled.tobytes()
            stride = length * kind.itemsize
            made = pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array((slots // shard_records).astype(np.int32)),
                pa.array(slots % shard_records * stride), pa.array(np.arange(sequence, sequence + full)),
                pa.array((stops - starts).astype(np.int32)),
                pa.array([ids[x:y + 1] for x, y in zip(a, b)], pa.list_(pa.int64())),
                pa.array([data[k:k + stride] for k in range(0, len(data), stride)], pa.binary())],
                names=["slot", "shard", "offset", "sequence", "n_tokens", "doc_ids", "record"])
            sequence += full
            used = min(full * length, len(tokens))
            left = int(np.searchsorted(ends, used, "right"))
            bounds = [used, *ends[left:]]
            waiting, ids = [tokens[x:y] for x, y in zip(bounds[:-1], bounds[1:])], ids[left:]
            held = len(tokens) - used
            return made

        for batch, texts in blocks(batches):
            for doc_id, t in zip(batch.column("doc_id").to_pylist(), texts):
                found = encode(t.decode("utf-8"))
                found.append(end)
                tokens = np.array(found, kind)
                waiting.append(tokens)
                ids.append(doc_id)
                held += len(tokens)
                n += len(tokens)
            if held >= length:
                yield records(last=False)
        if n != counts.get(part, 0):
            raise RuntimeError(f"partition {part} had {counts.get(part, 0)} tokens when counted and has {n} now")
        if held:
            yield records(last=True)

    def write(batches):
        target, place = pyarrow.fs.FileSystem.from_uri(folder)
        out = name = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                name = f"{place}/shard-{batch.column('shard')[0].as_py():06d}.bin"
                target.create_dir(place, recursive=True)
                partial = f"{name}.{TaskContext.get().taskAttemptId()}.partial"
                out = target.open_output_stream(partial)
            for record in batch.column("record"):
                out.write(record.as_buffer())
            yield batch.select(["slot", "shard", "offset", "sequence", "n_tokens", "doc_ids"])
        if out:
            out.close()
            target.move(partial, name)

    shards = max(1, -(-total // shard_records))
    return rows.mapInArrow(pack, f"{INDEX}, record binary").repartitionById(shards, F.col("shard")) \
        .sortWithinPartitions("slot").mapInArrow(write, INDEX)


def read_sequences(folder: str, slot: int, count: int, kind: str = "<u2", length: int = LENGTH,
                   shard_records: int = SHARD_RECORDS) -> np.ndarray:
    """``count`` sequences from ``slot`` on, in training order, without reading anything before them."""
    source, place = pyarrow.fs.FileSystem.from_uri(folder)
    stride, found = length * np.dtype(kind).itemsize, []
    while count > 0:
        shard, at = divmod(slot, shard_records)
        take = min(count, shard_records - at)
        name = f"{place}/shard-{shard:06d}.bin"
        if source.get_file_info(name).type == pyarrow.fs.FileType.NotFound:  # behind the last shard
            break
        with source.open_input_file(name) as file:
            file.seek(at * stride)
            data = file.read(take * stride)
        if not data:
            break
        found.append(np.frombuffer(data, kind).reshape(-1, length))
        slot, count = slot + take, count - take
    return np.concatenate(found) if found else np.empty((0, length), kind)
