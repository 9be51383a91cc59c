"""Removal of long byte strings that an earlier document holds, by a family of suffix arrays.

Strings of 50 bytes are dealt to tasks by an anchor: the 16-byte substring in
them with the smallest fingerprint. Neighbouring strings mostly share theirs and
form one segment. First only fingerprints travel: a segment that an earlier
document holds as a whole goes at once. Of equal segments the first alone sends
its text, and only if its anchor has other segments too, so copies cost little
however many there are. A task reads these texts in document order, batch by
batch. Each batch gets a suffix array, ordered by the fingerprints of the
suffixes' first 50 bytes as only their equality counts; it is merge-scanned
against the arrays of earlier batches and joins them, and arrays of similar size
are merged, so that their number stays logarithmic.

NULL texts have no bytes. A NULL id counts as larger than every other. Rows that
share an id never remove each other's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import BYTE_VALUES, Sequence, inner_windows, mix, text_blocks
from meteoflow.llm.shared_names import seen_again

MATCH_BYTES = 50
ANCHOR_BYTES = 16
LAST_ID = (1 << 63) - 1
PLACE_BITS = 24
#: Anchors only choose what is compared, so 48 of their 64 bits will do and travel lighter.
SPARE_BITS = np.uint64(16)


def _smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def segments(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, end) of runs of neighbouring strings with one anchor; ``end`` is the last start + 1."""
    found = []
    stride = (1 << PLACE_BITS) - width
    inner = inner_windows(offsets, width, len(data))
    for low in range(0, len(inner), stride):
        part = data[low : low + stride + width - 1]
        names = Sequence(BYTE_VALUES[part]).windows(ANCHOR_BYTES)
        places = np.uint64((1 << PLACE_BITS) - 1)
        ranked = (names & ~places) | np.arange(len(names), dtype=np.uint64)
        anchor = (_smallest_in(ranked, width - ANCHOR_BYTES + 1) & places).astype(np.int64)
        valid = inner[low : low + len(anchor)]
        change = np.ones(len(anchor) + 1, dtype=bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
        bounds = np.flatnonzero(change)
        starts, ends = bounds[:-1], bounds[1:]
        good = valid[starts]
        found.append((names[anchor[starts[good]]] >> SPARE_BITS, starts[good] + low, ends[good] + low))
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with each text compressed by itself, as whole texts make up much of what is exchanged."""
    packer = zstandard.ZstdCompressor()
    for batch in batches:
        for part, data, offsets in text_blocks([batch]):
            raw = data.tobytes()
            texts = [packer.compress(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(texts, pa.binary()))


def unpacked_texts(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``packed_texts`` with their bytes, about ``size`` bytes or one text at a time."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts, held, first = [], 0, 0
        for row, text in enumerate(batch.column("text")):
            texts.append(unpacker.decompress(text.as_py()))
            held += len(texts[-1])
            if held >= size or row == len(batch) - 1:
                yield batch.slice(first, len(texts)).set_column(at, "text", pa.array(texts, pa.binary()))
                texts, held, first = [], 0, row + 1


def sort_segments(rows: DataFrame) -> DataFrame:
    """(doc, copied, compared) from rows (anchor, content, doc): what becomes of each document's segments.

    ``copied`` lists contents that a smaller doc has too, ``compared`` those that
    begin with this doc while their anchor has other contents. Rows are read in
    order, so an anchor of any frequency takes no memory: only the row that began
    the last content waits for the next batch.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(rows: np.ndarray, copied: bool) -> pa.RecordBatch:
            flags = pa.array(np.full(rows.shape[1], copied))
            return pa.RecordBatch.from_arrays([pa.array(rows[2]), pa.array(rows[1]), flags], ["doc", "content", "copied"])

        held, held_rivalled = np.zeros((3, 0), dtype=np.int64), False
        for batch in batches:
            if not len(batch):
                continue
            table = np.stack([batch.column(name).to_numpy() for name in ("anchor", "content", "doc")])
            table = np.concatenate([held, table], axis=1)
            opens = np.append(True, (table[:2, 1:] != table[:2, :-1]).any(axis=0))
            firsts = table[:, opens]
            yield listed(table[:, table[2] > firsts[2][np.cumsum(opens) - 1]], True)
            alike = firsts[0, 1:] == firsts[0, :-1]
            rivalled = np.append(alike, False) | np.append(False, alike)
            rivalled[0] |= held_rivalled
            yield listed(firsts[:, :-1][:, rivalled[:-1]], False)
            held, held_rivalled = firsts[:, -1:], bool(rivalled[-1])
        if held_rivalled:
            yield listed(held, False)

    dealt = rows.repartition("anchor").sortWithinPartitions("anchor", "content", "doc")
    return (
        dealt.mapInArrow(decide, "doc long, content long, copied boolean")
        .groupBy("doc")
        .agg(
            F.collect_list(F.when(F.col("copied"), F.col("content"))).alias("copied"),
            F.collect_list(F.when(~F.col("copied"), F.col("content"))).alias("compared"),
        )
    )


class SuffixFamily:
    """Suffix arrays of earlier batches; each entry has the first document it was seen in."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def first_documents(self, names: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The first document of every suffix in a batch given in document order; adds the batch."""
        own, at, inverse = np.unique(names, return_index=True, return_inverse=True)
        first = docs[at]
        new = np.ones(len(own), dtype=bool)
        for known, known_docs in self.levels:
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = known[place] == own
            first[hit] = known_docs[place[hit]]
            new &= ~hit
        if new.any():
            self._add(own[new], first[new])
        return first[inverse]

    def _add(self, names: np.ndarray, docs: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(names):
            known, known_docs = self.levels.pop()
            names, docs = np.concatenate([known, names]), np.concatenate([known_docs, docs])
            order = np.argsort(names, kind="stable")
            names, docs = names[order], docs[order]
        self.levels.append((names, docs))


def remove_earlier_strings(docs: DataFrame, width: int = MATCH_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): one row per input row.

    Removes every byte covered by a string of ``width`` bytes that also starts
    in a document with a smaller id.
    """
    if width <= ANCHOR_BYTES:
        raise ValueError(f"strings must be longer than {ANCHOR_BYTES} bytes")
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(LAST_ID)).alias("doc"),
        F.hash(text).alias("version"),  # tells texts apart that share an id
        text.alias("text"),
    )
    # "not null" spares one of the two joins a filter, so that both share one exchange.
    packed = texts.mapInArrow(packed_texts, "doc_id long, doc long not null, version int, text binary")

    def find(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        anchors, starts, ends = segments(data, offsets, width)
        contents = Sequence(BYTE_VALUES[data]).parts(starts, ends + width - 1)
        return anchors, contents, starts, ends, np.searchsorted(offsets, starts, side="right") - 1

    def name_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            anchors, contents, _, _, owner = find(data, offsets)
            _, once = np.unique(mix(contents) + owner.astype(np.uint64), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[once].view(np.int64)),
                    pa.array(contents[once].view(np.int64)),
                    batch.column("doc").take(pa.array(owner[once])),
                ],
                ["anchor", "content", "doc"],
            )

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(unpacked_texts(batches)):
            anchors, contents, starts, ends, owner = find(data, offsets)

            def chosen(column: str) -> np.ndarray:
                names = pa.record_batch([batch.column(column)], ["names"])
                return np.flatnonzero(seen_again(contents, owner, names, within=False))

            def rows(names: np.ndarray, at: np.ndarray, places: pa.Array, texts: pa.Array) -> pa.RecordBatch:
                texts_of = pa.array(owner[at])
                return pa.RecordBatch.from_arrays(
                    [
                        pa.array(names.view(np.int64)),
                        batch.column("doc").take(texts_of),
                        batch.column("version").take(texts_of),
                        places,
                        texts,
                    ],
                    ["anchor", "doc", "version", "places", "segment"],
                )

            raw = data.tobytes()
            # A segment that its text repeats travels once, with all its places.
            at = chosen("compared")
            at = at[np.lexsort((contents[at], owner[at]))]
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (contents[at][1:] != contents[at][:-1]) | (owner[at][1:] != owner[at][:-1])
            bounds = np.append(np.flatnonzero(opens), len(at)).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(bounds), pa.array(starts[at] - offsets[owner[at]]))
            at = at[opens]
            texts = [raw[a : b + width - 1] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield rows(anchors[at], at, places, pa.array(texts, pa.binary()))

            # Neighbouring copied segments leave as one run: its start and end, no text, dealt evenly.
            at = chosen("copied")
            if len(at):
                opens = np.append(True, starts[at][1:] != ends[at][:-1])
                stops = ends[at][np.append(opens[1:], True)] + width - 1
                at = at[opens]
                edges = np.stack([starts[at], stops], axis=1) - offsets[owner[at]][:, None]
                places = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * 2), pa.array(edges.ravel()))
                yield rows(mix(contents[at] + starts[at].astype(np.uint64)), at, places, pa.nulls(len(at), pa.binary()))

    def merge_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily()
        for batch, data, offsets in text_blocks(batches, "segment", 1 << 22):
            runs = batch.filter(pc.is_null(batch.column("segment")))
            edges = runs.column("places").flatten().to_numpy().reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [runs.column("doc"), runs.column("version"), pa.array(edges[:, 0]), pa.array(edges[:, 1])],
                ["doc", "version", "start", "end"],
            )
            names = Sequence(BYTE_VALUES[data]).windows(width)
            at = np.flatnonzero(inner_windows(offsets, width, len(data)))
            owner = np.searchsorted(offsets, at, side="right") - 1
            docs = batch.column("doc").to_numpy()[owner]
            earlier = family.first_documents(names[at], docs) < docs
            at, owner = at[earlier], owner[earlier]
            if not len(at):
                continue
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
            closes = np.append(opens[1:], True)
            begin, length = (at - offsets[owner])[opens], at[closes] - at[opens] + width
            owner = owner[opens]
            # Each match lies at every place of its segment.
            places = batch.column("places")
            counts = places.value_lengths().to_numpy().astype(np.int64)
            times = counts[owner]
            match = np.repeat(np.arange(len(owner)), times)
            nth = np.arange(len(match)) - np.repeat(np.cumsum(times) - times, times)
            start = places.flatten().to_numpy()[(np.cumsum(counts) - counts)[owner[match]] + nth] + begin[match]
            rows = pa.array(owner[match])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(rows),
                    batch.column("version").take(rows),
                    pa.array(start),
                    pa.array(start + length[match]),
                ],
                ["doc", "version", "start", "end"],
            )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(unpacked_texts(batches)):
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            spans = batch.column("spans")
            owner = np.repeat(np.arange(len(batch)), spans.value_lengths().fill_null(0).to_numpy())
            version, start, end = (column.to_numpy() for column in spans.flatten().flatten())
            own = version == batch.column("version").to_numpy()[owner]
            np.add.at(edges, (start + offsets[owner])[own], 1)
            np.add.at(edges, (end + offsets[owner])[own], -1)
            covered = np.cumsum(edges[:-1]) > 0
            opens = covered.copy()
            opens[1:] &= ~covered[:-1]
            inner_starts = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner_starts] = covered[inner_starts]
            kept = np.concatenate([[0], np.cumsum(~covered)])[offsets]
            rest = data[~covered].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(offsets) - np.diff(kept)),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets])),
                    pa.array([rest[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())], pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    named = texts.select("doc", "text").mapInArrow(name_segments, "anchor long, content long, doc long")
    spans = (
        packed.join(sort_segments(named), "doc")
        .mapInArrow(cut_segments, "anchor long, doc long, version int, places array<long>, segment binary")
        .repartition("anchor")
        .sortWithinPartitions("doc")
        .mapInArrow(merge_scan, "doc long, version int, start long, end long")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))
    )
    return packed.join(spans, "doc", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of earlier ones are gone, as counts and a digest."""
    return remove_earlier_strings(read_corpus(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
