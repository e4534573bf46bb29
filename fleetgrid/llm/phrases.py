"""Phrases whose words occur together more often than apart.

Word runs are counted by weighted acyclic automata. Every block of texts builds one
from its sorted runs: its arcs are words, and the weight of an arc tells how often
the run that ends there occurs. Runs with the same first words share their arcs. A
task unites the automata of its blocks, so that it sends each distinct run once and
without repeating its beginning. They are cut by ranges of their first two words,
and one task per range unites the pieces of all others and sums their weights.
Frequent runs leave it as a table, in which a phrase's parts are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm import wordhash as wh
from fleetgrid.llm.tables import total_bytes
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

# Bytes of text in a block, in the automaton that a task sends, and in a range.
BLOCK_BYTES = 1 << 20
SENT_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
CUTS = 4  # an automaton is cut into this many groups of ranges, one after another
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD = ~BREAK & ~np.isin(np.arange(256), list(b" \t"))


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words; of every word occurrence its number, its text, and the phrase-bounding marks before it."""
    raw, offsets = wh.text_bytes(batch.column("text"))
    starts, ends, first = wh.word_spans(raw, offsets, WORD)
    bounds = np.append(0, np.cumsum(ends - starts))
    letters = wh.LOWER[raw[WORD[raw]]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    return words.dictionary, words.indices.to_numpy().astype(np.int64), text, np.cumsum(BREAK[raw])[starts]


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers as planes of equally significant bytes, which compress well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


@dataclass
class Automaton:
    """A tree of arcs. Those of one depth lie together, after all that lead to them."""
    above: np.ndarray       # the arc that leads to each arc, or -1
    symbol: np.ndarray      # its word, as a number in ``symbols``
    weight: np.ndarray
    symbols: pa.Array


def _build(batch: pa.RecordBatch, longest: int) -> Automaton:
    """The automaton of a block. Its paths are a language and up to ``longest`` words; the
    arc of a language weighs as much as it has words."""
    names, word, text, piece = _words(batch)
    langs = batch.column("lang").dictionary_encode()
    symbols = pa.concat_arrays([names, langs.dictionary.cast(pa.large_string())])
    n = max(1, len(symbols))
    step = langs.indices.to_numpy().astype(np.int64)[text] + len(names)
    state = np.zeros(len(word), dtype=np.int64)     # where each occurrence's path has come to
    at = np.arange(len(word))                       # occurrences whose path goes on
    above, symbol, weight, start = [], [], [], 0
    for depth in range(longest + 1):
        if depth:
            at = at[at + depth - 1 < len(word)]
            end = at + depth - 1
            at = at[(text[end] == text[at]) & (piece[end] == piece[at])]
            step = word[at + depth - 1]
        arcs, reached, times = np.unique(state[at] * n + step, return_inverse=True, return_counts=True)
        above.append((arcs // n if depth else np.full(len(arcs), -1)).astype(np.int32))
        symbol.append((arcs % n).astype(np.int32))
        weight.append(times.astype(np.int32))
        state[at] = reached + start
        start += len(arcs)
    return Automaton(*map(np.concatenate, (above, symbol, weight)), symbols)


def _unite(parts: list[Automaton]) -> Automaton:
    """One automaton with the paths of all, in which the weights of equal paths are summed."""
    coded = pa.concat_arrays([p.symbols for p in parts]).dictionary_encode()
    names = coded.indices.to_numpy()
    shifts = np.cumsum([0] + [len(p.above) for p in parts]).tolist()
    above = np.concatenate([np.where(p.above >= 0, p.above.astype(np.int32) + s, np.int32(-1)) for p, s in zip(parts, shifts)])
    symbol = np.concatenate([names[p.symbol + s] for p, s in zip(parts, np.cumsum([0] + [len(p.symbols) for p in parts]))])
    weight = np.concatenate([p.weight for p in parts])
    n = max(1, len(coded.dictionary))
    state = np.full(len(above), -1, dtype=np.int32)
    at, source, start, out = np.flatnonzero(above < 0), None, 0, []
    while len(at):
        paths, reached = np.unique((0 if source is None else source * n) + symbol[at].astype(np.int64), return_inverse=True)
        out.append(((paths // n if source is not None else np.full(len(paths), -1)).astype(np.int32), (paths % n).astype(np.int32),
                    np.bincount(reached, weights=weight[at]).astype(np.int64)))
        state[at] = reached + start
        start += len(paths)
        inside = np.zeros(len(above), dtype=bool)
        inside[at] = True
        at = np.flatnonzero((above >= 0) & inside[above])
        source = state[above[at]].astype(np.int64)
    return Automaton(*[np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else [()] * 3)], coded.dictionary)


def _owners(a: Automaton, bits: int) -> np.ndarray:
    """The range of every arc, which follows from the language and the first two words of its path."""
    raw, offsets = wh.text_bytes(a.symbols)
    hashes = wh.word_hashes(raw, offsets[:-1], offsets[1:])
    path, depth = np.zeros(len(a.above) + 1, dtype=np.uint64), 0
    at = np.flatnonzero(a.above < 0)
    while len(at):
        before = path[a.above[at]]  # the last entry, 0, stands before the first arcs
        path[at] = wh.mix(before * np.uint64(wh.BASE) + hashes[a.symbol[at]]) if depth < 3 else before
        first, last, depth = at[0], at[-1], depth + 1
        at = np.flatnonzero((a.above >= first) & (a.above <= last))
    return (path[:-1] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(a.above), np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) > 0]


def _cut(a: Automaton, bits: int) -> Iterator[pa.RecordBatch]:
    """One row per range with its arcs and those that lead to them, which weigh nothing there."""
    owner = _owners(a, bits).astype(np.int32)
    group = max(1, (1 << bits) // CUTS)
    for first in range(0, 1 << bits, group):
        arcs = np.flatnonzero((owner >= first) & (owner < first + group))
        if len(arcs):
            yield _cut_out(a, owner, arcs, bits > 0)


def _cut_out(a: Automaton, owner: np.ndarray, arcs: np.ndarray, shared: bool) -> pa.RecordBatch:
    """The rows of the ranges that own ``arcs``. ``above`` holds differences, most of which
    are 0 or 1 and compress well. Arcs that lead to others may lie in other ranges if ``shared``."""
    low = (1 << 32) - 1  # a key holds a range above and the number of an arc or word below
    keys = _distinct((owner[arcs].astype(np.int64) << 32) + arcs)
    needed, ways = [keys], keys
    while shared:
        above = a.above[ways & low]
        ways = _distinct((ways & ~low)[above >= 0] + above[above >= 0])
        if len(ways) == 0:
            break
        needed.append(ways)
    keys = _distinct(np.concatenate(needed))
    del needed, ways
    whose, arc = keys >> 32, keys & low
    first = np.flatnonzero(np.diff(whose, prepend=-1))
    cuts = np.append(first, len(keys))
    up = a.above[arc]
    up = np.where(up >= 0, np.searchsorted(keys, (keys & ~low) + up) - np.repeat(first, np.diff(cuts)), -1)
    up[1:] -= up[:-1].copy()
    up[first[1:]] = -1
    named = (keys & ~low) + a.symbol[arc]
    used = _distinct(named)
    name_cuts = np.append(np.searchsorted(used >> 32, whose[first]), len(used))
    which = np.searchsorted(used, named) - np.repeat(name_cuts[:-1], np.diff(cuts))
    del named
    weight = np.where(owner[arc] == whose, a.weight[arc], 0)
    names = pa.ListArray.from_arrays(pa.array(name_cuts.astype(np.int32)), a.symbols.take(pa.array(used & low)).cast(pa.string()))
    arcs = [slice(i, j) for i, j in zip(cuts[:-1], cuts[1:])]
    return pa.record_batch([pa.array(whose[first]), pc.binary_join(names, "\n"),
                            *[pa.array([_planes(v[s]) for s in arcs], pa.binary()) for v in (up, which, weight)]],
                           names=["owner", "symbols", "above", "symbol", "weight"])


def _read(row: dict) -> Automaton:
    names = pc.split_pattern(pa.array([row["symbols"]]), "\n").values
    return Automaton(np.cumsum(_numbers(row["above"])), _numbers(row["symbol"]), _numbers(row["weight"]), names.cast(pa.large_string()))


def _unite_range(group: pa.Table) -> Automaton:
    """Unites the pieces of a range a few at a time, so that equal paths don't pile up."""
    parts, arcs = [], 0
    for batch in group.to_batches(max_chunksize=1):
        parts.append(_read(batch.to_pylist()[0]))
        arcs += len(parts[-1].above)
        if arcs > 2 * len(parts[0].above) + 500_000:
            parts, arcs = [_unite(parts)], 0
    return _unite(parts)


def _frequent(a: Automaton, least: int) -> pa.Table:
    """The runs that occur ``least`` times, and the number of words of each language."""
    arc = np.flatnonzero((a.weight >= least) | ((a.above < 0) & (a.weight > 0)))
    n, runs = a.weight[arc], [[] for _ in arc]
    while (arc >= 0).any():
        on = np.flatnonzero(arc >= 0)
        for i, name in zip(on, a.symbols.take(pa.array(a.symbol[arc[on]])).to_pylist()):
            runs[i].append(name)
        arc = np.where(arc >= 0, a.above[arc], -1)
    return pa.table([pa.array([r[-1] for r in runs], pa.string()), pa.array([" ".join(r[-2::-1]) for r in runs], pa.string()),
                     pa.array([len(r) - 1 for r in runs], pa.int32()), pa.array(n.astype(np.int64))], names=["lang", "phrase", "size", "n"])


def count_runs(docs: DataFrame, longest: int = 3, least: int = 10, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``lang, phrase, size, n``: how often each run of 1 to ``longest`` words occurs, for
    those that occur ``least`` times; a row of size 0 has the number of all words of its language."""
    bits = max(0, int(total_bytes(docs, "text") // range_bytes).bit_length())
    # Languages travel between line breaks, like words, so they must not hold any.
    texts = docs.select(F.url_encode(F.coalesce("lang", F.lit("und"))).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def frequent(group: pa.Table) -> pa.Table:
        found = _frequent(_unite_range(group), least)
        wh.release_memory()
        return found

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in wh.text_blocks(batches, block_bytes=BLOCK_BYTES):
            parts.append(_build(batch, longest))
            size += batch.column("text").nbytes
            if size >= SENT_BYTES:
                whole, parts, size = _unite(parts), [], 0
                yield from _cut(whole, bits)
                del whole
                wh.release_memory()
        if any(len(p.above) for p in parts):
            whole, parts = _unite(parts), []
            yield from _cut(whole, bits)

    return (texts.mapInArrow(wh.releasing(build), "owner long, symbols string, above binary, symbol binary, weight binary")
            .groupBy("owner").applyInArrow(frequent, "lang string, phrase string, size int, n long")
            .withColumn("lang", F.url_decode("lang")))


def _part(words: Column) -> Column:
    """The first words of the phrase, or the last ones for a negative number."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def find_phrases(docs: DataFrame, longest: int = 3, least: int = 10, cover_percent: int = 50, top: int = 2000,
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, for each language.

    Texts are lower-cased (A-Z only) and cut at ``. , ; : ! ?`` and line breaks; words
    lie between spaces and tabs. A phrase that occurs ``a`` times (at least ``least``)
    and is cut into parts that occur ``l`` and ``r`` times scores a million times
    ``a * a / (l * r)``, rounded down; its worst cut counts, ties to the earliest. Phrases
    are left out when a longer one that contains them occurs at least ``cover_percent``
    hundredths as often. One row for each of the ``top`` phrases of a language: ``lang,
    rank, phrase, a, l, r, n, score`` with the language's number of words as ``n``.
    Null texts are empty and a null language is ``und``. Repeated rows count as often as
    they occur. Counts are exact up to 10 ** 15.
    """
    runs = write_table(count_runs(docs, longest, least, range_bytes), new_scratch_path(docs.sparkSession, "word-runs"))

    # A run inside a much longer one is also inside one a single word longer, which occurs no less often.
    shorter = F.col("size") - 1
    longer = (runs.filter("size > 2").select("lang", F.explode(F.array(_part(shorter), _part(-shorter))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    free = (runs.filter("size > 1").join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("n"))))
    cuts = free.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), shorter)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("k")).alias("left"), _part(F.col("k") - F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products can pass 64 bits, not the 38 digits of a decimal.
    a, l, r = (f"cast({c} as decimal(15,0))" for c in "alr")
    score = F.expr(f"(1000000BD * ({a} * {a})) div ({l} * {r})")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    words = runs.filter("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
