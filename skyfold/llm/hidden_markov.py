"""A hidden Markov language model of the whole corpus.

A text is a row of words and an end mark.  Latent states follow one another with
learnt probabilities, and each state has its own word frequencies; they settle on
languages, registers and word classes.  Baum-Welch training runs on all training
documents: each partition adds up expected counts, Spark sums them by word, and
the driver only holds the model, whose size is a parameter.

The model tells the most frequent words apart.  Other words share one symbol, and
within it each has its smoothed frequency, so the probabilities of all texts
still add up to one.  Counts of words that are too many for one machine are
looked up with a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyfold.sources.tables import materialize

END = b""  # no word is empty
SMOOTHING = 0.1
_SEGMENT = 64
_SEGMENTS_AT_ONCE = 4096
_COUNTED_AT_ONCE = 400_000
_SEEDS = 64


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end mark; null has only the end mark."""
    return [*(text or "").encode().lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token`` and ``n`` over all texts, added up within each partition first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def held() -> pa.RecordBatch:
            return pa.record_batch({"token": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield held()
                    counts.clear()
        if counts:
            yield held()

    return docs.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent tokens with their counts; the first ``symbols`` are told apart by the model."""

    ids: dict[bytes, int]
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int

    @property
    def rare_total(self) -> int:
        """Training tokens that share the last symbol."""
        return self.total - int(self.counts[:self.symbols].sum())

    @property
    def rare_distinct(self) -> int:
        return self.distinct - self.symbols


def choose_vocabulary(counts: DataFrame, symbols: int, known: int) -> Vocabulary:
    """The ``known`` most frequent tokens, of which ``symbols`` get an entry in the model."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    # How often a token must occur to be among them, so that only these reach the driver.
    by_count = counts.groupBy("n").agg(F.count("*").alias("types"))
    as_frequent = by_count.withColumn("upto", F.sum("types").over(Window.orderBy(F.desc("n"))))
    least = as_frequent.agg(F.coalesce(F.min(F.when(F.col("upto") <= known, F.col("n"))), F.max("n"))).first()[0]
    top = counts.where(F.col("n") >= (least or 0)).orderBy(F.desc("n"), "token").limit(known).toPandas()
    return Vocabulary({bytes(token): i for i, token in enumerate(top["token"])}, top["n"].to_numpy(np.int64),
                      min(symbols, len(top)), int(total or 0), int(distinct))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as symbols, with the part of its scores that needs no join, and its ``others``: tokens yet to count."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, n_rare long, logs double, rare_logs double, others array<binary>"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        find, logs = v.ids.get, np.log10(v.counts + SMOOTHING)
        for batch in batches:
            rows = []
            for doc_id, held_out, text in zip(*(column for column in batch.columns)):
                own = tokens(text.as_py())
                ids = np.fromiter((find(token, -1) for token in own), np.int64, len(own))
                known = ids[ids >= 0]
                symbols = np.where((ids < 0) | (ids >= v.symbols), v.symbols, ids).astype(np.uint16)
                others = [own[i] for i in np.flatnonzero(ids < 0)]
                rows.append((doc_id.as_py(), held_out.as_py(), symbols.tobytes(), len(own), len(known), int((symbols == v.symbols).sum()),
                             float(logs[known].sum()), float(logs[known[known >= v.symbols]].sum()), others))
            types = [pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            names = [part.split()[0] for part in schema.split(", ")]
            if rows:
                yield pa.record_batch([pa.array(c, of) for c, of in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "held_out", "text").mapInArrow(code, schema)


@dataclass
class Model:
    """Probabilities of the first state, of the next state, of a state anywhere, and of symbols (a row each) by state."""

    first: np.ndarray
    after: np.ndarray
    anywhere: np.ndarray
    symbol: np.ndarray


def _segments(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of up to ``_SEGMENT`` symbols: the rows, their lengths, and which ones begin a text."""
    lengths = np.array([len(t) for t in texts])
    pieces = -(-lengths // _SEGMENT)
    begins = np.zeros(pieces.sum(), bool)
    begins[np.cumsum(pieces) - pieces] = True
    padded = np.zeros((len(begins), _SEGMENT), np.int64)
    row_starts = (np.cumsum(pieces) - pieces) * _SEGMENT
    flat = padded.reshape(-1)
    flat[np.repeat(row_starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = np.concatenate(texts)
    sizes = np.full(len(begins), _SEGMENT)
    sizes[np.cumsum(pieces) - 1] = lengths - (pieces - 1) * _SEGMENT
    return padded, sizes, begins


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected counts of first states, state pairs and (symbol, state) pairs: scaled forward and backward passes."""
    n, steps = symbols.shape
    states = len(model.first)
    inside = np.arange(steps)[None, :] < sizes[:, None]
    seen = np.where(inside.T[:, :, None], model.symbol[symbols.T], 1.0)
    forward, scale = np.empty((steps, n, states)), np.empty((steps, n, 1))
    now = np.where(begins[:, None], model.first, model.anywhere) * seen[0]
    for t in range(steps):
        if t:
            now = (forward[t - 1] @ model.after) * seen[t]
        scale[t] = now.sum(1, keepdims=True)
        forward[t] = now / scale[t]
    pairs = np.zeros((states, states))
    back = np.ones((n, states))
    weight = np.zeros((steps, n, states))
    weight[-1] = forward[-1] * inside[:, -1:]
    for t in range(steps - 1, 0, -1):
        ahead = seen[t] * back / scale[t]
        pairs += (forward[t - 1] * inside[:, t:t + 1]).T @ ahead
        back = np.where(inside[:, t:t + 1], ahead @ model.after.T, 1.0)
        weight[t - 1] = forward[t - 1] * back * inside[:, t - 1:t]
    flat = symbols.T.reshape(-1)
    by_symbol = np.stack([np.bincount(flat, weight[:, :, k].reshape(-1), len(model.symbol)) for k in range(states)], 1)
    return weight[0][begins].sum(0), pairs * model.after, by_symbol


def _sum_by_row(texts: DataFrame, rows: int, states: int, add) -> np.ndarray:
    """Sum a table of ``rows`` by ``states`` numbers over all partitions; ``add`` gives the table of one list of texts.

    Partitions send only rows that aren't zero, and Spark adds them up by row.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((rows, states))
        for batch in batches:
            own = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column(0)]
            if own:
                table += add(own)
        used = np.flatnonzero(table.any(1))
        yield pa.record_batch([pa.array(used, pa.int64()), *[pa.array(table[used, k]) for k in range(states)]],
                              names=["row", *[f"s{k}" for k in range(states)]])

    schema = "row long, " + ", ".join(f"s{k} double" for k in range(states))
    sums = texts.select("symbols").mapInArrow(partial, schema).groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)])
    found = sums.toPandas().to_numpy(float)
    table = np.zeros((rows, states))
    table[found[:, 0].astype(int)] = found[:, 1:]
    return table


def _start(texts: DataFrame, vocabulary: Vocabulary, states: int) -> Model:
    """A first model: each state gathers the words that share documents with one frequent word.

    These words are chosen to share as few documents as possible with each other.
    """
    size, seeds = vocabulary.symbols + 1, min(_SEEDS, vocabulary.symbols)

    def together(own: list[np.ndarray]) -> np.ndarray:
        has = np.stack([np.bincount(t[t < seeds], minlength=seeds) > 0 for t in own]).astype(float)
        return has.T @ has

    shared = _sum_by_row(texts, seeds, seeds, together)
    common = np.diag(shared)
    near = shared / np.sqrt(np.maximum(np.outer(common, common), 1))
    chosen = [int(np.argmin(near.sum(0) - common * (common >= np.median(common))))]
    while len(chosen) < min(states, seeds):
        distance = near[:, chosen].max(1) + (common < common.max() / 50)
        distance[chosen] = np.inf
        chosen.append(int(np.argmin(distance)))

    def gathered(own: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((size, states))
        for t in own:
            has = np.array([np.count_nonzero(t == seed) for seed in chosen] + [0] * (states - len(chosen))) + 0.1
            counted, n = np.unique(t, return_counts=True)
            table[counted] += n[:, None] * (has / has.sum())
        return table

    return _fitted(np.ones(states), np.eye(states) * 20 + 1, _sum_by_row(texts, size, states, gathered))


def _fitted(first: np.ndarray, pairs: np.ndarray, by_symbol: np.ndarray) -> Model:
    """The model of expected counts; each symbol keeps a little of its overall frequency in every state."""
    overall = by_symbol.sum(1, keepdims=True) + SMOOTHING
    held = by_symbol + 100 * overall / overall.sum()
    first, pairs = first + SMOOTHING, pairs + SMOOTHING
    return Model(first / first.sum(), pairs / pairs.sum(1, keepdims=True),
                 held.sum(0) / held.sum(), held / held.sum(0))


def train(texts: DataFrame, vocabulary: Vocabulary, states: int = 8, passes: int = 4) -> Model:
    """Baum-Welch over all ``texts``; each pass sums expected counts across partitions."""
    spark, size = texts.sparkSession, vocabulary.symbols + 1
    model = _start(texts, vocabulary, states)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def counts(own: list[np.ndarray]) -> np.ndarray:
            table = np.zeros((size + states + 1, states))
            symbols, sizes, begins = _segments(own)
            for i in range(0, len(sizes), _SEGMENTS_AT_ONCE):
                part = slice(i, i + _SEGMENTS_AT_ONCE)
                first, pairs, by_symbol = expected_counts(shared.value, symbols[part], sizes[part], begins[part])
                table += np.vstack([by_symbol, pairs, first])
            return table

        table = _sum_by_row(texts, size + states + 1, states, counts)
        model = _fitted(table[-1], table[size:-1], table[:size])
    return model


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of the probability of each text, by the scaled forward recursion over all of its symbols.

    Texts run side by side, longest first, so that those still running are a prefix.
    """
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    flat, starts = np.concatenate(texts).astype(np.int64), (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    logs, now = np.zeros(len(texts)), None
    for t, n in enumerate(running):
        before = model.first if now is None else now[:n] @ model.after
        now = before * model.symbol[flat[starts[:n] + t]]
        scale = now.sum(1)
        logs[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = logs
    return out


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", states: int = 8, passes: int = 4,
                    symbols: int = 16_000, known: int = 200_000) -> DataFrame:
    """Train on nine tenths of ``docs`` and score all of them.

    Held out are documents whose id, as text, has a crc32 that 10 divides.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies
    alone) and ``score`` (this model), both log10 probabilities.  Null and empty
    texts are an end mark alone; documents without an id train; rows that
    repeat are scored one by one; an empty table gives no rows.
    ``symbols`` must be under 65,535.
    """
    spark: SparkSession = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    counts = materialize(spark, count_tokens(rows.where("not held_out")), "token-counts")
    vocabulary = choose_vocabulary(counts, symbols, known)
    coded = materialize(spark, encode(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()), "symbols")
    training = coded.where("not held_out")
    if not vocabulary.total:
        model = Model(np.ones(1), np.ones((1, 1)), np.ones(1), np.ones((1, 1)))
    else:
        model = train(training, vocabulary, states, passes)
    shared = spark.sparkContext.broadcast(model)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                texts = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column("symbols")]
                kept = batch.select([c for c in batch.schema.names if c != "symbols"])
                yield kept.append_column("likelihood", pa.array(log_likelihoods(shared.value, texts)))

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, logs double, rare_logs double"
    names = [part.split()[0] for part in schema.split(", ")]
    scored = coded.select(*names, "symbols").mapInArrow(likelihoods, schema + ", likelihood double")
    # Tokens beyond the shared vocabulary: none of them is frequent, so the join has no hot key.
    others = coded.select("row", F.explode("others").alias("token")).groupBy("token", "row").agg(F.count("*").alias("_times"))
    looked_up = others.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("_times")).otherwise(0)).alias("_known"),
        F.sum(F.col("_times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_logs"))
    all_ = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    rare = float(np.log10(vocabulary.rare_total + SMOOTHING * (vocabulary.rare_distinct + 1)))
    more = F.coalesce("_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * all_).alias("base_score"),
        (F.col("likelihood") + F.col("rare_logs") + more - F.col("n_rare") * rare).alias("score"))
