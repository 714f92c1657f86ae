"""Language-model scores from hierarchical Pitman-Yor restaurants.

Words are the dishes. The customers of a restaurant are the training tokens of one context: those that follow a word
with the same last two letters. There are at most 65,536 contexts, however large the corpus. All share one parent, where
each of their tables is a customer again. Each table of the parent orders the word's spelling, letter by letter, from
restaurants for the two letters before, with parents of their own. So a frequent word is known by its counts, and a
new one by how it is spelled.

Seating is sampled by Gibbs: in every sweep, each dish's customers are seated anew given all others. Only the number
of a dish's tables matters for predictions, and given all else its distribution is known, so it is drawn at once
(Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process"). Predictions are averaged over sweeps.

The corpus is cut into blocks of texts. A word travels once per block and context, with its count, and its score comes
back the same way, packed with the other words of its part of the vocabulary. So no task gathers the occurrences
of a frequent word. What restaurants hold in total has a bounded size and is all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import text as tx
from cellscope.session import job_dir

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The letters are the bytes and one more, which stands before and after each word.
EDGE, LETTERS = 256, 257
# Customers of a dish beyond this many are seated in small parties, by the expected number of new tables.
EXACT = 64

CONTEXTS = 1 << 16
# Text per block, and per part of the vocabulary.
BLOCK_BYTES, PART_BYTES = 1 << 24, 1 << 24

PIECE = (
    "part long, block long, ends binary, letters binary, fan binary, contexts binary, learned binary, "
    "ids array<long>, sizes array<int>, tokens binary"
)
PART = "part long, ends binary, letters binary, words binary, contexts binary, counts binary, blocks array<long>, lengths array<int>, pairs binary"
ANSWER = "part long, block long, counts binary, scores binary"


def _stirling(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: the weight of all ways to seat c customers at t tables."""
    rows = np.zeros((EXACT + 1, EXACT + 1))
    rows[0, 0] = 1
    for c in range(EXACT):
        rows[c + 1, 1:] = rows[c, :-1] + np.maximum(c - discount * np.arange(1, EXACT + 1), 0) * rows[c, 1:]
    with np.errstate(divide="ignore"):
        return np.log(rows)


def _draws(codes: np.ndarray, turn: int) -> np.ndarray:
    """A number between 0 and 1 per dish, the same wherever the dish is met."""
    return (tx.mix(codes + tx.mix(np.array([turn + 1], tx.U))) >> tx.U(11)) / 2.0**53


def seat(
    customers: np.ndarray, base: np.ndarray, others: np.ndarray, discount: float, strength: float, codes: np.ndarray
) -> np.ndarray:
    """Draw the number of tables of each dish, given its restaurant's other tables.

    ``base`` is the logarithm of the dish's probability in the parent, ``others`` the number of tables of other dishes
    in its restaurant, ``codes`` what the draws depend on.
    """
    tables, ways = np.minimum(customers, 1), _stirling(discount)
    few = np.minimum(customers, EXACT)
    order = np.argsort(few, kind="stable")
    cuts = np.searchsorted(few[order], np.arange(2, EXACT + 2))
    for c, low, high in zip(range(2, EXACT + 1), cuts, cuts[1:]):
        for at in range(low, high, 1 << 16):
            dish = order[at : min(at + (1 << 16), high)]
            opened = np.log(strength + discount * (others[dish, None] + np.arange(c)))
            weight = ways[c, 1 : c + 1] + np.cumsum(opened + base[dish, None], axis=1)
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[dish] = 1 + (weight < _draws(codes[dish], c)[:, None] * weight[:, -1:]).sum(axis=1)
    many, seated = np.flatnonzero(customers > EXACT), EXACT
    while len(many):
        party = np.minimum(customers[many] - seated, seated // 32)
        new = (strength + discount * (others[many] + tables[many])) * np.exp(base[many])
        expected = party * new / (new + seated - discount * tables[many])
        tables[many] += np.floor(expected + _draws(codes[many], seated)).astype(np.int64)
        seated += seated // 32
        many = many[customers[many] > seated]
    return tables


def _discount(one: int, two: int) -> float:
    """The discount that suits a restaurant where so many dishes have one customer and so many have two."""
    return min(max(one / max(one + 2 * two, 1), 0.05), 0.95)


@dataclass
class Letters:
    """Logarithms of each letter's probability after each two, over the letters that occur."""

    place: np.ndarray
    logs: np.ndarray

    def spelled(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each word's letters."""
        triples, firsts = triples_of(words, ends)
        a, rest = np.divmod(triples, LETTERS**2)
        b, c = np.divmod(rest, LETTERS)
        logs = self.logs[self.place[a], self.place[b], self.place[c]].astype(float)
        return np.add.reduceat(logs, firsts) if len(firsts) else logs


def triples_of(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of each word with the two before it, as one number, and the first of each word."""
    sizes = np.diff(ends, prepend=0)
    padded = np.full(len(words) + 3 * len(sizes), EDGE, np.int64)
    padded[np.arange(len(words)) + np.repeat(3 * np.arange(len(sizes)) + 2, sizes)] = words
    at = np.arange(len(words) + len(sizes)) + np.repeat(2 * np.arange(len(sizes)), sizes + 1)
    firsts = ends - sizes + np.arange(len(sizes))
    return (padded[at] * LETTERS + padded[at + 1]) * LETTERS + padded[at + 2], firsts


def sample_letters(triples: np.ndarray, customers: np.ndarray, seed: int, sweeps: int = 4, strength: float = 1.0) -> Letters:
    """Sample the letter restaurants and average their predictions over all sweeps but the first."""
    known = np.unique(np.concatenate([[EDGE], triples // LETTERS**2, triples // LETTERS % LETTERS, triples % LETTERS]))
    place, size = np.searchsorted(known, np.arange(LETTERS)), len(known)
    served = np.zeros((size, size, size), np.int64)
    np.add.at(served, (place[triples // LETTERS**2], place[triples // LETTERS % LETTERS], place[triples % LETTERS]), customers)
    tables = [np.minimum(served, 1)]
    for _ in range(2):
        tables.append(np.minimum(tables[-1].sum(axis=0), 1))
    total = np.zeros(served.shape)
    for sweep in range(sweeps):
        chance: np.ndarray = np.full(size, 1 / LETTERS)
        for depth in (2, 1, 0):
            # The tables of the restaurants below are the customers of this one.
            guests = served if depth == 0 else tables[depth - 1].sum(axis=0)
            discount = _discount((guests == 1).sum(), (guests == 2).sum())
            chance = np.broadcast_to(chance, guests.shape)
            dishes = np.flatnonzero(guests)
            held = np.minimum(tables[depth], guests)
            others = (held.sum(axis=-1, keepdims=True) - held).ravel()[dishes]
            codes = tx.mix(dishes.astype(tx.U) + tx.U(1000 * (seed * sweeps + sweep) + depth))
            new = np.zeros(guests.size, np.int64)
            new[dishes] = seat(guests.ravel()[dishes], np.log(chance.ravel()[dishes]), others, discount, strength, codes)
            tables[depth] = new.reshape(guests.shape)
            spare = strength + discount * tables[depth].sum(axis=-1, keepdims=True)
            chance = (guests - discount * tables[depth] + spare * chance) / (strength + guests.sum(axis=-1, keepdims=True))
        if sweep or sweeps == 1:
            total += chance
    return Letters(place, np.log(total / max(sweeps - 1, 1)).astype(np.float32))


@dataclass
class Totals:
    """What the restaurants hold after a sweep: tables per context, and customers and tables of the parent."""

    held: np.ndarray
    guests: int
    tables: int


@dataclass
class Part:
    """The words of one part of the vocabulary, and their training tokens per context."""

    letters: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Part":
        kinds = {"letters": np.uint8, "ends": np.int64, "words": np.int32, "contexts": np.uint16, "counts": np.int64}
        return cls(**{name: np.frombuffer(row[name], kind) for name, kind in kinds.items()})

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words, values, len(self.ends)).astype(np.int64)


@dataclass
class Model:
    """The training tokens' totals, and for each sweep its letters and the totals before it; the last totals come after all."""

    tokens: int
    distinct: int
    guests: np.ndarray
    discounts: tuple[float, float]
    strength: float
    letters: list[Letters]
    totals: list[Totals]

    def parent(self, spelled: np.ndarray, guests: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
        """The logarithm of each word's probability without a context."""
        with np.errstate(divide="ignore"):
            own = np.log(guests - self.discounts[1] * tables)
        new = np.log(self.strength + self.discounts[1] * totals.tables) + spelled
        return np.logaddexp(own, new) - np.log(self.strength + totals.guests)

    def sweeps(self, part: Part) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """After each sweep: tables per word and context, the parent's customers and tables per word, and the spelling.

        Draws depend on the word and the sweep alone, so every pass over the words finds the same tables.
        """
        codes = tx.Fingerprints(tx.BYTE_CODES[part.letters]).of(part.ends - np.diff(part.ends, prepend=0), part.ends)
        tables = np.minimum(part.counts, 1)
        guests = part.per_word(tables)
        ordered = np.minimum(guests, 1)
        for number, (letters, totals) in enumerate(zip(self.letters, self.totals)):
            spelled = letters.spelled(part.letters, part.ends)
            chance = self.parent(spelled, guests, ordered, totals)
            turn = tx.U(2 * number)
            others = totals.held[part.contexts] - tables
            marks = tx.mix(codes[part.words] + turn) + part.contexts
            tables = seat(part.counts, chance[part.words], others, self.discounts[0], self.strength, marks)
            guests = part.per_word(tables)
            others = np.maximum(totals.tables - ordered, 0)
            ordered = seat(guests, spelled, others, self.discounts[1], self.strength, codes + turn + tx.U(1))
            yield tables, guests, ordered, spelled

    def log_chances(self, part: Part) -> np.ndarray:
        """The common logarithm of each word's probability in each of its contexts, averaged over the sweeps."""
        sums = np.full(len(part.counts), -np.inf)
        for (tables, guests, ordered, spelled), totals in zip(self.sweeps(part), self.totals[1:]):
            with np.errstate(divide="ignore"):
                own = np.log(part.counts - self.discounts[0] * tables)
            spare = np.log(self.strength + self.discounts[0] * totals.held[part.contexts])
            sums = np.logaddexp(sums, np.logaddexp(own, spare + self.parent(spelled, guests, ordered, totals)[part.words]))
        return (sums - np.log((self.strength + self.guests[part.contexts]) * len(self.letters))) / np.log(10)


def _batch(schema: str, **columns) -> pa.RecordBatch:
    """One row; what is not given is null."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [f.split(" ") for f in schema.split(", ")]
    values = {n: c.tobytes() if isinstance(c, np.ndarray) and k == "binary" else c for n, k in fields if (c := columns.get(n)) is not None}
    return pa.RecordBatch.from_arrays([pa.array([values.get(n)], kinds[k]) for n, k in fields], names=[n for n, _ in fields])


def _binary(sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    """A column of byte strings that follow one another in ``data``."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])


def _tokenise(parts: int):
    """Per block of texts: its distinct words by part and context, with training counts, and the texts as their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            learn = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in tx.text_slices(batch.column("text"), BLOCK_BYTES):
                starts, ends, firsts = tx.words(data, offsets)
                coded = _binary(ends - starts, LOWER[data[~tx.SEPARATOR[data]]]).dictionary_encode()
                # The end of a text is a token too: the word without letters.
                distinct = pa.concat_arrays([coded.dictionary, pa.array([b""], pa.large_binary())])
                words = np.insert(coded.indices.to_numpy(), firsts[1:], len(distinct) - 1)
                last = LOWER[data[ends - 1]] + 256 * (LOWER[data[np.maximum(ends - 2, 0)]] * (ends - starts > 1)).astype(np.int64)
                sizes = np.diff(firsts) + 1
                # Each word is the context of the token after it; the first token of a text has context 0.
                context = np.zeros(len(words), np.int64)
                context[np.arange(len(starts)) + tx.owners(firsts) + 1] = last
                letters, stops = _words(distinct)
                begins = np.concatenate([[0], stops[:-1]])
                part = (tx.Fingerprints(tx.BYTE_CODES[letters]).of(begins, stops) % tx.U(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                pairs, tokens = np.unique(rank[words] * CONTEXTS + context, return_inverse=True)
                learned = np.bincount(tokens, np.repeat(learn[row : row + len(sizes)], sizes), len(pairs)).astype(np.int32)
                yield _batch(PIECE, part=-1, block=block, ids=ids[row : row + len(sizes)], sizes=sizes, tokens=tokens.astype(np.int32))
                sorted_letters, sorted_ends = _words(distinct.take(pa.array(order)))
                fan = np.bincount(pairs // CONTEXTS, minlength=len(order)).astype(np.int32)
                ends_of_pairs = np.cumsum(fan)
                contexts = (pairs % CONTEXTS).astype(np.uint16)
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
                for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
                    first = int(sorted_ends[low - 1]) if low else 0
                    mine = slice(int(ends_of_pairs[low - 1]) if low else 0, int(ends_of_pairs[high - 1]))
                    yield _batch(
                        PIECE, part=int(part[order[low]]), block=block, ends=(sorted_ends[low:high] - first).astype(np.int32),
                        letters=sorted_letters[first : int(sorted_ends[high - 1])], fan=fan[low:high],
                        contexts=contexts[mine], learned=learned[mine],
                    )
                block += 1

    return run


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words of a column, and where each word ends."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each part together: its distinct words with all their counts, and which of them each piece has."""
    for table in tx.whole_groups(batches, "part", 1):
        parts = table.column("part").to_numpy()
        for part in np.unique(parts).tolist():
            rows = table.filter(pa.array(parts == part))
            get = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in rows.column(name)]
            sizes = np.concatenate([np.diff(e, prepend=0) for e in get("ends", np.int32)])
            coded = _binary(sizes, np.concatenate(get("letters", np.uint8))).dictionary_encode()
            word = np.repeat(coded.indices.to_numpy().astype(np.int64), np.concatenate(get("fan", np.int32)))
            contexts = get("contexts", np.uint16)
            keys, pairs = np.unique(word * CONTEXTS + np.concatenate(contexts), return_inverse=True)
            letters, ends = _words(coded.dictionary)
            counts = np.bincount(pairs, np.concatenate(get("learned", np.int32)), len(keys)).astype(np.int64)
            yield _batch(
                PART, part=part, ends=ends, letters=letters, words=(keys // CONTEXTS).astype(np.int32),
                contexts=(keys % CONTEXTS).astype(np.uint16), counts=counts, blocks=rows.column("block").to_pylist(),
                lengths=[len(c) for c in contexts], pairs=pairs.astype(np.int32),
            )


# Totals are counted under the letter triples' numbers and these, which lie beyond them.
HELD, GUESTS, OTHER = LETTERS**3, LETTERS**3 + CONTEXTS, LETTERS**3 + 2 * CONTEXTS


def _count(parts: DataFrame, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """What all parts hold after the model's last sweep, as ascending numbers and counts. At first every dish has one table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part.of(row)
                tables = np.minimum(part.counts, 1)
                guests = part.per_word(tables)
                ordered = np.minimum(guests, 1)
                if model:
                    for tables, guests, ordered, _ in model.sweeps(part):
                        pass
                triples, firsts = triples_of(part.letters, part.ends)
                words = part.per_word(part.counts)
                one_two = [(v == n).sum() for v in (part.counts, guests) for n in (1, 2)]
                other = np.array([words.sum(), (words > 0).sum(), guests.sum(), ordered.sum(), *one_two])
                keys = [triples, HELD + part.contexts.astype(np.int64), GUESTS + part.contexts.astype(np.int64), OTHER + np.arange(len(other))]
                values = [np.repeat(ordered, np.diff(np.append(firsts, len(triples)))), tables, part.counts, other]
                kinds, number = np.unique(np.concatenate(keys), return_inverse=True)
                sums = np.bincount(number, np.concatenate(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(sums)], names=["kind", "n"])

    columns = parts.select("letters", "ends", "words", "contexts", "counts")
    rows = columns.mapInArrow(run, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).toArrow()
    kinds, n = (rows.column(c).to_numpy() for c in ("kind", "n"))
    order = np.argsort(kinds)
    return kinds[order], n[order]


def fit(parts: DataFrame, sweeps: int = 3, strength: float = 1.0) -> Model:
    """Sample the restaurants over all parts of the vocabulary."""
    model = None
    for number in range(sweeps + 1):
        kinds, n = _count(parts, model)
        dense = np.zeros(2 * CONTEXTS + 8, np.int64)
        beyond = kinds >= HELD
        dense[kinds[beyond] - HELD] = n[beyond]
        held, guests, other = np.split(dense, [CONTEXTS, 2 * CONTEXTS])
        if model is None:
            discounts = _discount(other[4], other[5]), _discount(other[6], other[7])
            model = Model(int(other[0]), int(other[1]), guests, discounts, strength, [], [])
        model.totals.append(Totals(held, int(other[2]), int(other[3])))
        if number < sweeps:
            model.letters.append(sample_letters(kinds[~beyond], n[~beyond], number))
    return model


def _total(model: Model):
    """Add up the scores of each text's tokens, block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "block", 1):
            blocks = table.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                texts, *answers = table.filter(pa.array(blocks == block)).to_pylist()
                counts, scores = (
                    np.concatenate([np.frombuffer(a[c], k) for a in answers]) for c, k in (("counts", np.int64), ("scores", np.float32))
                )
                base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
                at, sizes = np.frombuffer(texts["tokens"], np.int32), np.array(texts["sizes"])
                firsts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(v, firsts) for v in ((counts[at] > 0).astype(np.int64), base[at], scores[at].astype(float))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts["ids"], pa.int64()), pa.array(sizes), pa.array(sums[0]),
                     pa.array(np.full(len(sizes), model.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def score(docs: DataFrame, sweeps: int = 3) -> DataFrame:
    """Learn from the texts marked ``learn`` and give the common logarithm of every text's probability.

    Takes ``doc_id``, ``text`` and ``learn``. Tokens are the words, with A-Z in lower case, and the end of each text. Returns
    per row ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens`` (all of these),
    ``base_score`` (by smoothed counts alone) and ``score``. A null text counts as empty, a null ``learn`` as false. Each
    row stands for itself, so an id that occurs twice gets two rows. Without training texts, words are scored by
    evenly likely letters.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "language_model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learn")
    write = lambda df, name: df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    write(rows.mapInArrow(_tokenise(size // PART_BYTES + 1), PIECE), "tokens")
    pieces = spark.read.schema(PIECE).parquet(f"{folder}/tokens")
    words = pieces.filter("part >= 0").drop("ids", "sizes", "tokens")
    write(words.repartition("part").sortWithinPartitions("part", "block").mapInArrow(_merge, PART), "parts")
    parts = spark.read.schema(PART).parquet(f"{folder}/parts")
    model = fit(parts, sweeps)
    # Its size is bounded by the numbers of contexts and letters.
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part.of(row)
                scores, counts = shared.value.log_chances(part).astype(np.float32), part.per_word(part.counts)[part.words]
                pairs, low = np.frombuffer(row["pairs"], np.int32), 0
                for block, length in zip(row["blocks"], row["lengths"]):
                    mine = pairs[low : low + length]
                    yield _batch(ANSWER, part=row["part"], block=block, counts=counts[mine], scores=scores[mine])
                    low += length

    answers = parts.mapInArrow(scored, ANSWER)
    texts = pieces.filter("part < 0").select("part", "block", "ids", "sizes", "tokens")
    return (
        texts.unionByName(answers, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "part")
        .mapInArrow(_total(model), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
