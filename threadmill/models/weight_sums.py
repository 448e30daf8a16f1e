"""Adding up the weights of each text's tokens, for models too large to travel inside a plan.

The weights are a table with one row per ``token``: the ``columns`` of the score that it adds to, and its ``weights``
for them. A text has far more tokens than is worth shuffling one by one, so no token ever becomes a row. Weights
that fit into a task go to the texts, which stay where they are. Larger tables are cut into parts that do fit, and
each part is sent its own tokens, packed and compressed.
"""

import itertools
import math
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators import scaling

# This module's functions travel with their tasks, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These bound what a task works on at once and have no effect on the result.
_TOKENS_AT_ONCE = 1 << 20
_WEIGHTS_AT_ONCE = 1 << 18
_BYTES_PER_TOKEN = _BYTES_PER_WEIGHT = 12


def count_weight_shards(weights: DataFrame) -> int:
    """Into how many parts the weights must be cut for each to fit into a task."""
    size = f"octet_length(token) + {_BYTES_PER_TOKEN} + {_BYTES_PER_WEIGHT} * size(weights)"
    return math.ceil(
        (weights.selectExpr(f"sum({size})").first()[0] or 1)
        / scaling.MAX_BROADCAST_BYTES
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Each item's index in its own list, for lists that are laid end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray, missing: pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values, mask=missing
    )


def _explode_tokens(texts: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """The ``text``, ``place`` and dictionary-coded ``token`` of all tokens, some whole texts at a time."""
    lengths = _list_lengths(texts)
    firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // _TOKENS_AT_ONCE, prepend=-1))
    for first, end in itertools.pairwise([*firsts, len(texts)]):
        own = lengths[first:end]
        tokens = texts[first:end].flatten().dictionary_encode()
        yield pa.record_batch(
            {
                "text": np.repeat(np.arange(first, end), own),
                "place": _positions_in_lists(own),
                "token": tokens,
            }
        )


def _sums(
    weights: pa.RecordBatch,
    portions: Iterator[pa.RecordBatch],
    texts: int,
    start: np.ndarray,
    budgets: np.ndarray,
) -> pa.ListArray:
    """Per text, ``start`` plus the weights within each column's budget; null if none of its tokens has weights."""
    sums = np.tile(start, texts)
    known = np.zeros(texts, bool)
    columns, values = (
        weights[name].flatten().to_numpy() for name in ("columns", "weights")
    )
    # Unknown tokens get an empty row behind the last one.
    sizes = np.append(_list_lengths(weights["columns"]), 0)
    firsts = np.cumsum(sizes) - sizes
    step = _WEIGHTS_AT_ONCE // (sizes.max() + 1) + 1
    for portion in portions:
        rows = (
            pc.index_in(portion["token"].dictionary, value_set=weights["token"])
            .fill_null(len(weights))
            .to_numpy()
        )
        for first in range(0, len(portion), step):
            some = portion.slice(first, step)
            text = some["text"].to_numpy()
            place = some["place"].to_numpy()
            row = rows[some["token"].indices.to_numpy()]
            counts = sizes[row]
            entries = np.repeat(firsts[row], counts) + _positions_in_lists(counts)
            column = columns[entries]
            counted = np.repeat(place, counts) < budgets[column]
            np.add.at(
                sums,
                np.repeat(text * len(start), counts) + column,
                values[entries] * counted,
            )
            known[text[counts > 0]] = True
    return _to_list_array(sums, np.full(texts, len(start)), pa.array(~known))


def build_broadcast_scorer(
    weights: DataFrame, biases: Sequence[int], budgets: Sequence[int]
) -> Callable[[Column], Column]:
    """A function from an array of texts' tokens to an array of their scores, for weights that make one part."""
    shared = weights.sparkSession.sparkContext.broadcast(
        weights.toArrow().combine_chunks()
    )
    start = np.array(biases, np.int64)
    limits = np.array(budgets, np.int64)

    @F.arrow_udf("array<array<bigint>>")
    def weight_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (table,) = shared.value.to_batches() or [
            pa.RecordBatch.from_pylist([], shared.value.schema)
        ]
        for groups in batches:
            texts = groups.flatten()
            sums = _sums(table, _explode_tokens(texts), len(texts), start, limits)
            yield _to_list_array(sums, _list_lengths(groups), groups.is_null())

    return weight_sums


def _route_tokens_to_shards(
    batches: Iterator[pa.RecordBatch], parts: int, budgets: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """For each ``slot``, one copy of one part, the ``keys`` of some texts and a ``parcel`` of their tokens.

    Places are rounded down to the last budget that they have reached, which scores alike and compresses far better.
    """
    marks = np.unique([0, *budgets])
    for batch in batches:
        for portion in _explode_tokens(batch["tokens"]):
            text, tokens = portion["text"].to_numpy(), portion["token"]
            part = np.array(
                [
                    zlib.crc32(token.encode()) % parts
                    for token in tokens.dictionary.to_pylist()
                ],
                np.int32,
            )
            slots = (
                batch["copy"].to_numpy()[text] * parts + part[tokens.indices.to_numpy()]
            )
            places = marks[
                np.searchsorted(marks, portion["place"].to_numpy(), "right") - 1
            ].astype(np.int32)
            order = np.argsort(slots, kind="stable")
            for own in np.split(
                order, np.flatnonzero(np.diff(slots[order], prepend=-1))
            )[1:]:
                owners, numbers = np.unique(text[own], return_inverse=True)
                used, codes = np.unique(
                    tokens.indices.to_numpy()[own], return_inverse=True
                )
                short = codes.astype(np.min_scalar_type(-len(used)))
                coded = pa.DictionaryArray.from_arrays(
                    short, tokens.dictionary.take(used)
                )
                parcel = pa.record_batch(
                    {
                        "text": numbers.astype(np.int32),
                        "place": places[own],
                        "token": coded,
                    }
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    parcel.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as out:
                    out.write_batch(parcel)
                keys = pa.ListArray.from_arrays(
                    [0, len(owners)], batch["key"].take(owners)
                )
                yield pa.record_batch(
                    {
                        "slot": slots[own[:1]],
                        "keys": keys,
                        "parcel": [sink.getvalue().to_pybytes()],
                    }
                )


def _sum_shard_weights(
    batches: Iterator[pa.RecordBatch], budgets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Read the weights of one slot, which come first, and then sum its parcels one by one."""
    held = []
    for batch in batches:
        rows = batch.filter(batch["parcel"].is_null()).select(
            ["token", "columns", "weights"]
        )
        if len(rows) or not held:
            held.append(rows)
        parcels = batch.filter(batch["parcel"].is_valid())
        for keys, parcel in zip(parcels["keys"], parcels["parcel"]):
            if len(held) > 1:
                held = [pa.concat_batches(held)]
            sums = _sums(
                held[0],
                pa.ipc.open_stream(parcel.as_buffer()),
                len(keys),
                np.zeros_like(budgets),
                budgets,
            )
            yield pa.record_batch(
                {
                    "key": keys.values,
                    "slot": pa.repeat(batch["slot"][0], len(keys)),
                    "sums": sums,
                }
            )


def sum_weights_by_join(
    texts: DataFrame, weights: DataFrame, budgets: Sequence[int], parts: int
) -> DataFrame:
    """``sums`` for each binary ``key`` of ``texts`` whose ``tokens`` have weights, of which there may be any number.

    Parts are copied until every core has one. A key's copy follows from the key, so a repeated task deals alike.
    """
    copies = math.ceil(texts.sparkSession.sparkContext.defaultParallelism / parts)
    dealt = texts.selectExpr("key", "tokens", f"pmod(hash(key), {copies}) as copy")
    pack = partial(_route_tokens_to_shards, parts=parts, budgets=budgets)
    parcels = dealt.mapInArrow(pack, "slot int, keys array<binary>, parcel binary")
    slots = F.expr(
        f"explode(sequence(int(crc32(binary(token)) % {parts}), {copies * parts - 1}, {parts}))"
    )
    both = weights.withColumn("slot", slots).unionByName(
        parcels, allowMissingColumns=True
    )
    add_up = partial(_sum_shard_weights, budgets=np.array(budgets, np.int64))
    total = "reduce(slice(by_part, 2, size(by_part)), by_part[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    return (
        both.repartitionById(copies * parts, "slot")
        .sortWithinPartitions(F.isnotnull("parcel"))
        .mapInArrow(add_up, "key binary, slot int, sums array<bigint>")
        .filter("sums is not null")
        .groupBy("key")
        .agg(F.collect_set(F.struct("slot", "sums"))["sums"].alias("by_part"))
        .selectExpr("key", f"{total} as sums")
    )
