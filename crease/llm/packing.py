"""Best-fit packing of documents into sequences of fixed length, with conflicts.

Two pieces conflict when they come from the same source or from the same
group of copies; a sequence never holds two that conflict.  Pieces are packed
longest first.  The open bins are ordered by the room they have left and
carry a bitmap of their sources and copy groups; the search starts at the
least sufficient room and moves on to the next larger one until it meets a
bin without a conflict, which is the tightest one possible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import simhash
from crease.llm.common import per_text, staged
from crease.session import materialize


def pack(lengths: list[int], conflicts: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, slot) for each piece; ``conflicts`` holds each piece's bitmap, and bins' bitmaps never overlap it."""
    places, rooms = [(0, 0)] * len(lengths), []  # rooms: (room left, bin), ascending
    taken: list[int] = []
    slots: list[int] = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length, mask = lengths[piece], conflicts[piece]
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and taken[rooms[at][1]] & mask:
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(taken)
            taken.append(0)
            slots.append(0)
        places[piece] = (chosen, slots[chosen])
        taken[chosen] |= mask
        slots[chosen] += 1
        if room > length:
            insort(rooms, (room - length, chosen))
    return places


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once; others, and nulls, cannot conflict."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    names = {code: 1 << place for place, code in enumerate(sorted(set(codes) - {-1}))}
    return [names.get(code, 0) for code in codes]


def _pack_shard(capacity: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sources, copies = _bits(shard["source"]), _bits(shard["copies"])
        shift = max(map(int.bit_length, sources), default=0)
        places = pack(shard["length"].tolist(), [s | c << shift for s, c in zip(sources, copies)], capacity)
        shard["bin"], shard["slot"] = [p[0] for p in places], [p[1] for p in places]
        return shard[["shard", "doc_id", "piece", "start", "length", "source", "bin", "slot"]]
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, length: str = "length", source: str = "source",
                   copies: str = "copies", digest: str = "digest", shard_rows: int = 4000) -> DataFrame:
    """Place every document in sequences of ``capacity`` units; one row per piece.

    ``docs`` has doc_id, the ``length`` of the document in any unit (words,
    tokens or bytes), its ``source``, ``copies``, an id shared by copies and
    near copies of one text, and ``digest``, a number that tells texts with
    one doc_id apart.  A document longer than a sequence is cut: its full pieces fill
    a sequence each and the rest is packed.  Result: ``sequence`` (unique
    name), ``slot`` in it, doc_id, ``piece``, and the ``start`` and ``length``
    of the piece in the document.

    Rows are dealt by a hash to shards of about ``shard_rows`` documents that
    are packed on their own, so a source or a group of copies that makes up a
    third of the corpus is spread over all of them.  Documents of length 0 or
    null take no room and are left out.  A null source or copy group conflicts
    with nothing; a repeated row is the same document and is packed once.
    """
    units = docs.select("doc_id", F.col(length).cast("long").alias("total"), F.col(source).alias("source"),
                        F.col(copies).alias("copies"), F.col(digest).alias("digest")).where(F.col("total") > 0)
    units = staged(units.distinct(), "packing-units")
    shards = max(1, -(-units.count() // shard_rows))
    pieces = units.select(
        "doc_id", "source", "copies", "digest", "total",
        F.posexplode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(capacity).cast("long"))).alias("piece", "start"),
    ).withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(capacity)).cast("long"))
    columns = ["doc_id", "piece", "start", "length", "source"]
    full = pieces.where(F.col("length") == capacity).select(
        F.concat_ws("-", F.lit("full"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.col("piece"),
                    F.hex(F.xxhash64("digest", "total"))).alias("sequence"), F.lit(0).alias("slot"), *columns)
    shard = F.pmod(F.xxhash64("doc_id", "digest", "total"), F.lit(shards)).alias("shard")
    types = dict(docs.dtypes)
    packed = (
        pieces.where(F.col("length") < capacity).select(shard, *columns, "copies")
        .groupBy("shard").applyInPandas(
            _pack_shard(capacity), f"shard long, doc_id {types['doc_id']}, piece int, start long, length long, "
                                   f"source {types[source]}, bin long, slot int")
        .select(F.concat_ws("-", "shard", "bin").alias("sequence"), "slot", *columns)
    )
    return packed.unionByName(full)


def _measure(text: bytes) -> tuple[int, int, int]:
    words = text.lower().split()
    return len(words), xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63), simhash.fingerprint(text)


def packing_input(docs: DataFrame) -> DataFrame:
    """doc_id, source, the length in words, a digest of the words and a copy group, which near duplicates share.

    Groups are formed over digests, so documents without an id belong to them too.
    """
    measured = per_text(_measure, "length long, digest long, fingerprint long")("text")
    marked = materialize(docs.select("doc_id", "source", measured.alias("m")).select("doc_id", "source", "m.*"))
    return simhash.with_component(marked, "digest").select(
        "doc_id", "source", "length", "digest", F.col("component_id").alias("copies"))
