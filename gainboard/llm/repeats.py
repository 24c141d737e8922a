"""Removing passages that repeat across documents, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Strings are not compared one by one: each is
filed under its anchor, the least hash among the shorter strings inside it,
which equal strings share. Neighbouring strings mostly have one anchor, so a
text falls into overlapping fragments, one per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gainboard.llm import hashing
from gainboard.llm.components import whole_groups
from gainboard.llm.storage import keep, ship_package

ANCHOR = 24
# Bytes of text whose fragments are compared in one task.
BUCKET_BYTES = 4 << 20
# Bytes of text whose fragments are held and packed together.
PACK_BYTES = 8 << 20
# A span travels as one number, start * SPAN + size.
SPAN = 1 << 16
_PLACE = np.uint64((1 << 28) - 1)
# Part of the anchor's hash will do: more strings may share it, but each is compared as a whole.
COLUMNS = {"anchor": np.uint32, "fragment": np.uint64, "doc": np.int64, "start": np.uint32, "size": np.uint16}
# What is still needed of a settled fragment.
SPANS = ("doc", "start", "size")


def _pack(values: np.ndarray) -> bytes:
    """Values as bytes, all first bytes before all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in packed]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, width), np.uint8), *parts])).view(kind).ravel()


def byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes."""
    sums = hashing.prefix_sums(data)
    starts = np.arange(max(len(data) - length + 1, 0))
    return hashing.span_hashes(sums, starts, starts + length)


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The fragments of a chunk of texts: ``row``, ``start`` in the chunk, ``size``, and hashes of anchor and content.

    A fragment spans all neighbouring strings with one anchor, so it has from
    ``length`` to ``2 * length - ANCHOR`` bytes.
    """
    grams = byte_hashes(data, ANCHOR)
    width = length - ANCHOR + 1
    # The least hash with its place, over ever wider spans; of equal ones the first counts.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    starts = np.arange(len(least))
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[row + 1]
    starts, row, anchor = starts[inside], row[inside], (least[inside] & _PLACE).astype(np.int64)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("row", "start", "size", "anchor", "fragment")}
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + length
    return {"row": row[first], "start": begin, "size": end - begin, "anchor": grams[anchor[first]],
            "fragment": hashing.span_hashes(hashing.prefix_sums(data), begin, end)}


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted keys."""
    return np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))


def _settle(parts: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Which fragments also occur whole in a document with a smaller id; with the fragments in sorted order."""
    order = np.lexsort((parts["doc"], parts["fragment"], parts["anchor"]))
    parts = {name: values[order] for name, values in parts.items()}
    if not len(order):
        return np.zeros(0, bool), parts
    new = _groups(parts["anchor"], parts["fragment"])
    return parts["doc"] > parts["doc"][np.flatnonzero(new)][np.cumsum(new) - 1], parts


def _packed(found: list[dict[str, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Fragments packed by bucket.

    Those settled among themselves need not meet any others. They are dealt by
    document, so that a passage common to many documents fills no bucket.
    """
    settled, parts = _settle({c: np.concatenate([f[c] for f in found]) for c in COLUMNS})
    bucket = np.where(settled, parts["doc"] % buckets, (parts["anchor"] % np.uint64(buckets)).astype(np.int64))
    order = np.lexsort((parts["start"], parts["doc"], settled, bucket))
    bucket, settled = bucket[order], settled[order]
    cuts = np.flatnonzero(_groups(bucket, settled)) if len(order) else order
    ends = np.append(cuts[1:], len(order))
    packed = [pa.array([b"" if settled[a] and c not in SPANS else _pack(parts[c][order[a:b]]) for a, b in zip(cuts, ends)],
                       pa.binary()) for c in COLUMNS]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts]), pa.array(settled[cuts]), *packed], ["bucket", "settled", *COLUMNS])


def _file(length: int, buckets: int):
    """The fragments of all texts, packed for every ``PACK_BYTES`` of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, held = batch.column("doc_id").to_numpy(), [], 0
            for first, data, offsets in hashing.text_chunks(batch.column("text")):
                part = fragments(data, offsets, length)
                row = part.pop("row")
                part |= {"start": part["start"] - offsets[row], "doc": ids[first + row]}
                found.append({c: part[c].astype(kind) for c, kind in COLUMNS.items()})
                held += len(data)
                if held >= PACK_BYTES:
                    yield _packed(found, buckets)
                    found, held = [], 0
            if found:
                yield _packed(found, buckets)
    return run


def _settle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled fragments, and open ones: those that share an anchor with different fragments of other documents."""
    for table, ends in whole_groups(batches, ["bucket"]):
        for a, b in zip(np.unique(np.append(0, ends[:-1])), np.unique(ends)):
            rows = table.slice(a, b - a)
            known = rows.column("settled").to_numpy()

            def unpacked(wanted: np.ndarray) -> dict[str, np.ndarray]:
                chosen = rows.filter(pa.array(wanted))
                return {c: _unpack(chosen.column(c).to_pylist(), kind) for c, kind in COLUMNS.items()}

            done, (settled, parts) = unpacked(known), _settle(unpacked(~known))
            anchors = np.cumsum(_groups(parts["anchor"])) - 1 if len(settled) else np.zeros(0, np.int64)
            docs = parts["doc"]
            low, high = np.full(len(docs), np.iinfo(np.int64).max), np.full(len(docs), np.iinfo(np.int64).min)
            np.minimum.at(low, anchors[~settled], docs[~settled])
            np.maximum.at(high, anchors[~settled], docs[~settled])
            still_open = ~settled & (low[anchors] < high[anchors])
            out = {c: np.concatenate([done[c], parts[c][settled], parts[c][still_open]]) for c in SPANS}
            yield pa.RecordBatch.from_arrays([
                pa.array(out["doc"]), pa.array(out["start"].astype(np.int64)), pa.array(out["size"].astype(np.int64)),
                pa.array(np.append(np.zeros(len(done["doc"]) + settled.sum(), np.int64),
                                   parts["anchor"][still_open].astype(np.int64))),
                pa.array(np.arange(len(out["doc"])) >= len(done["doc"]) + settled.sum())],
                ["doc_id", "start", "size", "anchor", "open"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open fragments."""
    for batch in batches:
        out = {"anchor": [], "doc_id": [], "start": [], "bytes": []}
        for doc, text, parts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("parts")):
            data = text.as_buffer().to_pybytes()
            for part in parts.as_py():
                for name, value in (("anchor", part["anchor"]), ("doc_id", doc), ("start", part["start"]),
                                    ("bytes", data[part["start"]:part["start"] + part["size"]])):
                    out[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(out["anchor"], pa.int64()), pa.array(out["doc_id"], pa.int64()),
                                          pa.array(out["start"], pa.int64()), pa.array(out["bytes"], pa.binary())], list(out))


def _match_strings(length: int):
    """Strings of fragments with one anchor that also occur in a document with a smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["anchor"]):
            sizes = np.array([len(x.as_buffer()) for x in table.column("bytes")])
            data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
            begin = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            row = np.repeat(np.arange(len(sizes)), counts)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            strings = byte_hashes(data, length)[begin[row] + inner]
            docs, starts = table.column("doc_id").to_numpy()[row], table.column("start").to_numpy()[row] + inner
            order = np.lexsort((docs, strings))
            strings, docs, starts = strings[order], docs[order], starts[order]
            new = _groups(strings)
            repeated = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
            docs, starts = docs[repeated], starts[repeated]
            order = np.lexsort((starts, docs))
            docs, starts = docs[order], starts[order]
            if not len(docs):
                continue
            # Neighbouring strings make one span.
            cuts = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)))
            last = np.append(cuts[1:], len(docs)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(docs[cuts]), pa.array(starts[cuts]),
                                              pa.array(starts[last] + length - starts[cuts])], ["doc_id", "start", "size"])
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the marked spans, as bytes, with how much was removed."""
    for batch in batches:
        kept, removed, spans, lengths = [], [], [], []
        for text, parts in zip(batch.column("text"), batch.column("parts")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            marks = np.zeros(len(data) + 1, np.int64)
            if parts.is_valid:
                starts, sizes = np.divmod(parts.values.to_numpy(), SPAN)
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + sizes, -1)
            gone = np.cumsum(marks)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            lengths.append(len(data))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Texts without what they repeat of documents with smaller ids.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    ``n_removed``, ``n_spans`` (longest removed runs) and ``kept`` (the other
    bytes; a cut may split a character). Each byte goes that is covered by a
    string of ``length`` bytes that also starts in a document with a smaller
    id, as the texts came in. A NULL text is empty. Rows without an id are
    neither searched nor cut. Other columns are ignored.

    Fragments that a smaller document has whole are settled by their hash.
    Only the others that share an anchor are cut out and compared string by
    string, which are mostly the ends of repeated passages.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = texts.filter("doc_id is not null")
    filed = known.mapInArrow(_file(length, total // BUCKET_BYTES + 1),
                             "bucket long, settled boolean, " + ", ".join(f"{c} binary" for c in COLUMNS))
    found = keep(filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _settle_buckets, "doc_id long, start long, size long, anchor long, open boolean"), "repeats-fragments")

    def by_document(rows: DataFrame, part: Column) -> DataFrame:
        return rows.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(part).alias("parts"))

    asked = by_document(found.filter("open"), F.struct("start", "size", "anchor"))
    cut = known.join(asked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "parts").mapInArrow(
        _cut_out, "anchor long, doc_id long, start long, bytes binary")
    ends = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match_strings(length), "doc_id long, start long, size long")
    marks = by_document(found.filter("not open").select("doc_id", "start", "size").union(ends),
                        F.col("start") * SPAN + F.col("size"))
    # The same rows, spread the same way, as for the cutting above: Spark shuffles the texts once for both.
    marked = known.join(marks, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "parts")
    unnamed = texts.filter("doc_id is null").withColumn("parts", F.lit(None).cast(marked.schema["parts"].dataType))
    return marked.union(unnamed).mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
