"""Score texts with a hierarchical Pitman-Yor language model.

Every word sits down in a Chinese restaurant for the word before it; each table
serves one word.  The tables of all these restaurants are the customers of one
parent restaurant, which knows words without context.  What a new table serves
there is spelled out byte by byte in restaurants for the two preceding bytes,
which share their parents in turn.  So fluent text is likelier than its words
in another order, and a word never seen before still has a probability.

Preceding words are dealt to 65,536 restaurants by hash: frequent ones have
nearly all guests of theirs, rare ones share.  That bounds what a word can
occupy and what a sweep brings together, however large the vocabulary.

Gibbs sweeps seat the customers anew, every word given the tables of all
others from the sweep before, which lets Spark seat all words at once.  A
word's probability is the average over the kept sweeps.

Counts and probabilities travel as packed arrays: a block of documents sends
each of its distinct words and word pairs once, in shards of the vocabulary,
and gets back one number for each.  Texts are read once; then a document is a
row of pair numbers.  Texts are never joined word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.corpus import read_documents
from gearwatch.session import discard, materialize, ship_package

#: Bytes of text whose words form one dictionary.  Counting them takes about 16 times that in a task's memory.
BLOCK_BYTES = 12_000_000
#: Bytes of text for each shard of the vocabulary.
SHARD_BYTES = 24_000_000
BURN_IN, KEPT = 2, 3
STRENGTH = 1.0
#: Restaurants of preceding words, as bits of their number.
CONTEXT_BITS = 16
CONTEXTS = 1 << CONTEXT_BITS
#: Logarithms travel as whole thousandths.
PRECISION = 1000
SPELLING_DISCOUNT, SPELLING_STRENGTH = 0.5, 1.0
SPACE = 32


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-case words (ASCII rules) and the end of the text, which is the empty word."""
    return [*(text or b"").lower().split(), b""]


def packed(words: list[bytes]) -> bytes:
    return zstandard.compress(b"\n".join(words), 3)


def unpacked(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(b"\n")


def packed_numbers(values: np.ndarray) -> bytes:
    """Whole numbers, compressed by place value: the high bytes of small ones take no room."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 3)


def unpacked_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take: ``new_table`` is the weight of opening another one.

    The first customers sit down one by one, later ones in groups of an eighth
    of those seated, within which the weights hardly change.
    """
    tables = np.minimum(customers, 1)
    active = np.flatnonzero(customers > 1)
    seated = np.ones(len(active))
    while len(active):
        group = np.minimum(np.maximum(seated // 8, 1), customers[active] - seated)
        weight = new_table[active]
        occupied = np.maximum(seated + group / 2 - discount * tables[active], 1e-9)
        tables[active] += rng.binomial(group.astype(np.int64), weight / (weight + occupied))
        seated += group
        waiting = seated < customers[active]
        active, seated = active[waiting], seated[waiting]
    return tables


@dataclass
class Spelling:
    """Probabilities of a byte after one and after two bytes; ``row`` finds the restaurant of two bytes.

    Contexts are two bytes at most, so there are never more than 65,536 restaurants of 256 dishes.
    """

    after_one: np.ndarray
    after_two: np.ndarray
    row: np.ndarray

    @classmethod
    def uniform(cls) -> Spelling:
        return cls(np.full((256, 256), 1 / 256), np.zeros((0, 256)), np.full(1 << 16, -1))

    @classmethod
    def seated(cls, cells: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> Spelling:
        """Seat the spelled bytes, from the longest contexts to none, and read off the probabilities.

        ``cells`` holds two context bytes and the byte itself as one number.
        """
        contexts, row_of = np.unique(cells >> 8, return_inverse=True)
        two = np.zeros((len(contexts), 256), dtype=np.int64)
        np.add.at(two, (row_of, cells & 255), counts)
        guess = np.full(two.shape, 1 / 64)
        two_tables = cls._tables(two, guess, rng)
        one = np.zeros((256, 256), dtype=np.int64)
        np.add.at(one, contexts & 255, two_tables)
        one_tables = cls._tables(one, np.full(one.shape, 1 / 64), rng)
        none = one_tables.sum(axis=0, keepdims=True)
        none_tables = cls._tables(none, np.full(none.shape, 1 / 256), rng)
        base = cls._predict(none, none_tables, np.full((1, 256), 1 / 256))
        after_one = cls._predict(one, one_tables, base)
        after_two = cls._predict(two, two_tables, after_one[contexts & 255])
        row = np.full(1 << 16, -1)
        row[contexts] = np.arange(len(contexts))
        return cls(after_one, after_two, row)

    @staticmethod
    def _tables(customers: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        kinds = (customers > 0).sum(axis=1, keepdims=True)
        weight = (SPELLING_STRENGTH + SPELLING_DISCOUNT * kinds) * parent
        return seat(customers.ravel(), weight.ravel(), SPELLING_DISCOUNT, rng).reshape(customers.shape)

    @staticmethod
    def _predict(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        total = customers.sum(axis=1, keepdims=True) + SPELLING_STRENGTH
        new = SPELLING_STRENGTH + SPELLING_DISCOUNT * tables.sum(axis=1, keepdims=True)
        return (np.maximum(customers - SPELLING_DISCOUNT * tables, 0) + new * parent) / total

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of the probability of spelling each word and its end."""
        cells, starts = spelled(words)
        context, byte = cells >> 8, cells & 255
        row = self.row[context]
        p = self.after_one[context & 255, byte]
        known = row >= 0
        p[known] = self.after_two[row[known], byte[known]]
        return np.add.reduceat(np.log(p), starts)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two context bytes and a byte, as one number, for all bytes of the words and their ends; where words start.

    A space stands for the end of a word and for what lies before its start.
    """
    data = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8).astype(np.int64)
    last = np.concatenate([[SPACE], data[:-1]])
    before = np.where(last == SPACE, SPACE, np.concatenate([[SPACE, SPACE], data[:-2]])[: len(data)])
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE)[:-1] + 1])
    return before << 16 | last << 8 | data, starts


@dataclass
class Vocabulary:
    """Words in order, and the pairs they form with the restaurants of preceding words.

    A pair is the place of its word and, in the low bits, the restaurant.  Both
    have their number of occurrences in training texts, which may be 0.
    """

    words: list[bytes]
    counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    @classmethod
    def unpack(cls, words: bytes, counts: bytes, pairs: bytes, pair_counts: bytes) -> Vocabulary:
        return cls(unpacked(words), unpacked_numbers(counts), np.cumsum(unpacked_numbers(pairs)), unpacked_numbers(pair_counts))

    def pack(self) -> tuple[bytes, bytes, bytes, bytes]:
        steps = np.diff(self.pairs, prepend=0)
        return packed(self.words), packed_numbers(self.counts), packed_numbers(steps), packed_numbers(self.pair_counts)

    @property
    def word(self) -> np.ndarray:
        return self.pairs >> CONTEXT_BITS

    @property
    def context(self) -> np.ndarray:
        return self.pairs & (CONTEXTS - 1)


PACKED = ["words", "counts", "pairs", "pair_counts"]
_PACKED = "words binary, counts binary, pairs binary, pair_counts binary"
STATISTICS = ["tokens", "types", "contexts", "word_ones", "word_twos", "pair_ones", "pair_twos"]


@dataclass
class Block:
    """The distinct words of some texts, by shard and then in order, and the pair of every token."""

    words: list[bytes]
    shards: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series, shards: int) -> Block:
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__  # a new word gets the next number
        end = place[b""]
        found = [np.fromiter(map(place.__getitem__, tokens(text)), dtype=np.int64) for text in texts]
        hashes = np.fromiter(map(crc32, place), dtype=np.int64, count=len(place))
        shard = hashes % shards
        by_shard: list[list[bytes]] = [[] for _ in range(shards)]
        for word, number in zip(place, shard.tolist()):
            by_shard[number].append(word)
        words = [word for part in by_shard for word in sorted(part)]
        order = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.arange(len(words))
        # A text begins after the end of another one.
        before = np.concatenate([np.concatenate([[end], at[:-1]]) for at in found])
        pairs = rank[np.concatenate(found)] << CONTEXT_BITS | hashes[before] >> (32 - CONTEXT_BITS)
        distinct, pair_at = np.unique(pairs, return_inverse=True)
        return cls(words, shard[order], distinct, pair_at, np.array(list(map(len, found))))


_INDEX = ["doc_ids", "training", "lengths", "token_pairs", "pair_words"]


def _count_block(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The distinct words and pairs of a block by shard of the vocabulary, with their counts in training texts.

    One more row, without a shard, holds the block's documents as numbers of pairs, and the word of each pair.
    """
    block = Block.of(rows["text"], shards)
    training = np.repeat(rows["training"].to_numpy(dtype=np.float64), block.lengths)
    pair_counts = np.bincount(block.pair_at, weights=training).astype(np.int64)
    word = block.pairs >> CONTEXT_BITS
    counts = np.bincount(word, weights=pair_counts).astype(np.int64)
    out = []
    for shard in np.unique(block.shards).tolist():
        first, stop = np.searchsorted(block.shards, [shard, shard + 1])
        a, b = np.searchsorted(word, [first, stop])
        part = Vocabulary(block.words[first:stop], counts[first:stop], block.pairs[a:b] - (first << CONTEXT_BITS), pair_counts[a:b])
        out.append((shard, *part.pack(), *[None] * len(_INDEX)))
    doc_ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
    numbers = block.lengths, block.pair_at, np.diff(word, prepend=0)
    out.append((None, *[None] * len(PACKED), doc_ids, rows["training"].tolist(), *map(packed_numbers, numbers)))
    counted = pd.DataFrame(out, columns=["shard", *PACKED, *_INDEX]).astype({"shard": "Int32"})
    counted.insert(0, "block", int(rows["block"].iloc[0]))
    return counted


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def merged(parts: Iterator[Vocabulary]) -> Vocabulary:
    """One vocabulary of many; memory is bounded by the result, not by the number of parts."""
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__
    keys, counts, waiting = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0
    for part in parts:
        at = np.fromiter(map(place.__getitem__, part.words), dtype=np.int64, count=len(part.words))
        keys.append(at[part.word] << CONTEXT_BITS | part.context)
        counts.append(part.pair_counts)
        waiting += len(part.pairs)
        if waiting > max(len(keys[0]), 1 << 20):
            summed = _summed(keys, counts)
            keys, counts, waiting = [summed[0]], [summed[1]], 0
    words = sorted(place)
    rank = np.empty(len(words), dtype=np.int64)
    rank[[place[w] for w in words]] = np.arange(len(words))
    pairs, pair_counts = _summed([rank[k >> CONTEXT_BITS] << CONTEXT_BITS | k & (CONTEXTS - 1) for k in keys], counts)
    word_counts = np.bincount(pairs >> CONTEXT_BITS, weights=pair_counts, minlength=len(words)).astype(np.int64)
    seated = pair_counts > 0
    return Vocabulary(words, word_counts, pairs[seated], pair_counts[seated])


def _merge_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The vocabulary of a shard and its statistics."""
    shard = 0

    def parts() -> Iterator[Vocabulary]:
        nonlocal shard
        for batch in batches:
            for shard, *part in batch[["shard", *PACKED]].itertuples(index=False):
                yield Vocabulary.unpack(*part)

    whole = merged(parts())
    yield pd.DataFrame([(shard, *whole.pack(), *statistics(whole))], columns=["shard", *PACKED, *STATISTICS])


def statistics(vocabulary: Vocabulary) -> tuple[int, ...]:
    """Tokens, distinct words, distinct pairs, and how many words have one and two contexts, and pairs one and two tokens."""
    kinds = np.bincount(vocabulary.word, minlength=len(vocabulary.words))
    n = vocabulary.pair_counts
    sums = (n.sum(), (vocabulary.counts > 0).sum(), len(n), (kinds == 1).sum(), (kinds == 2).sum(), (n == 1).sum(), (n == 2).sum())
    return tuple(map(int, sums))


@dataclass
class Seating:
    """Tables per pair in the restaurants of preceding words; customers and tables per word in their parent."""

    pair_tables: np.ndarray
    customers: np.ndarray
    tables: np.ndarray


@dataclass
class Sweep:
    """What one sweep leaves for the next: the tables of all restaurants, and how new words are spelled."""

    number: int
    context_tables: np.ndarray
    tables: int
    spelling: Spelling
    discount: float
    pair_discount: float

    def word_probability(self, customers: np.ndarray, tables: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of words without context, given that of their spelling."""
        # In logarithms, as the spelling of a very long word is next to impossible.
        with np.errstate(divide="ignore"):
            seated = np.log(np.maximum(customers - self.discount * tables, 0))
        new = math.log(STRENGTH + self.discount * self.tables)
        return np.logaddexp(seated, new + spelling) - math.log(self.context_tables.sum() + STRENGTH)

    def seat(self, vocabulary: Vocabulary, shard: int) -> Seating:
        """Seat the customers of a shard anew; the same on every call."""
        rng = np.random.default_rng([self.number, shard])
        word, n = vocabulary.word, len(vocabulary.words)
        spelling = self.spelling.log_probability(vocabulary.words)
        # To begin with, a word has one table in each restaurant that serves it.
        contexts = np.bincount(word, minlength=n)
        likely = np.exp(self.word_probability(contexts, np.minimum(contexts, 1), spelling))
        new = (STRENGTH + self.pair_discount * self.context_tables)[vocabulary.context] * likely[word]
        pair_tables = seat(vocabulary.pair_counts, new, self.pair_discount, rng)
        customers = np.bincount(word, weights=pair_tables, minlength=n).astype(np.int64)
        tables = seat(customers, (STRENGTH + self.discount * self.tables) * np.exp(spelling), self.discount, rng)
        return Seating(pair_tables, customers, tables)


@dataclass
class WordModel:
    """The kept sweeps, each with the one before it, and the totals of the training texts.

    ``unknown`` holds the probability of all words that no training text has, for each kept sweep.
    """

    sweeps: list[tuple[Sweep, Sweep]]
    tokens: int
    types: int
    context_counts: np.ndarray
    unknown: list[float]

    def scorer(self, vocabulary: Vocabulary, shard: int) -> Scorer:
        seatings = [before.seat(vocabulary, shard) for before, _ in self.sweeps]
        known = vocabulary.counts > 0
        words, spelled_words = [], []
        for (_, sweep), seating, unknown in zip(self.sweeps, seatings, self.unknown):
            p = sweep.word_probability(seating.customers, seating.tables, sweep.spelling.log_probability(vocabulary.words))
            spelled_words.append(p)
            words.append(np.where(known, np.exp(p), unknown))
        mean = np.logaddexp.reduce(spelled_words, axis=0) - math.log(len(self.sweeps))
        further = np.where(known, 0, mean - math.log(np.mean(self.unknown))) / math.log(10)
        return Scorer(self, vocabulary, seatings, words, further)


@dataclass
class Scorer:
    """Scores pairs of a shard; ``spelled`` is what spelling out a word adds to the score of an unknown one."""

    model: WordModel
    vocabulary: Vocabulary
    seatings: list[Seating]
    words: list[np.ndarray]
    spelled: np.ndarray

    def log_probability(self, pairs: np.ndarray) -> np.ndarray:
        """Decimal logarithm of each word's probability after its context, averaged over the sweeps."""
        word, context = pairs >> CONTEXT_BITS, pairs & (CONTEXTS - 1)
        known = self.vocabulary.pairs
        at = np.searchsorted(known, pairs)
        seen = at < len(known)
        seen[seen] = known[at[seen]] == pairs[seen]
        total = np.zeros(len(pairs))
        for (_, sweep), seating, words in zip(self.model.sweeps, self.seatings, self.words):
            total += (STRENGTH + sweep.pair_discount * sweep.context_tables)[context] * words[word]
            there = at[seen]
            total[seen] += self.vocabulary.pair_counts[there] - sweep.pair_discount * seating.pair_tables[there]
        return np.log10(total / len(self.seatings) / (self.model.context_counts[context] + STRENGTH))


def _discount(ones: int, twos: int) -> float:
    return min(max(ones / max(ones + 2 * twos, 1), 0.05), 0.95)


def fit_words(vocabulary: DataFrame) -> WordModel:
    """Run the Gibbs sweeps over a vocabulary in shards.

    A sweep brings to the driver one number per context of two bytes and
    following byte and one per restaurant, whatever the size of the vocabulary.
    """
    sums = dict(zip(STATISTICS, (int(x or 0) for x in vocabulary.agg(*[F.sum(c) for c in STATISTICS]).first())))
    discount = _discount(sums["word_ones"], sums["word_twos"])
    pair_discount = _discount(sums["pair_ones"], sums["pair_twos"])
    even = np.full(CONTEXTS, sums["contexts"] / CONTEXTS)
    sweep, kept = Sweep(0, even, sums["types"], Spelling.uniform(), discount, pair_discount), []
    context_counts = np.zeros(CONTEXTS)
    shards = vocabulary.select("shard", *PACKED)

    for number in range(1, BURN_IN + KEPT + 1):
        def seated(batches: Iterator[pd.DataFrame], sweep: Sweep = sweep) -> Iterator[pd.DataFrame]:
            letters: Counter = Counter()
            words, tables, customers = 0, np.zeros(CONTEXTS), np.zeros(CONTEXTS)
            for batch in batches:
                for shard, *part in batch.itertuples(index=False):
                    part = Vocabulary.unpack(*part)
                    seating = sweep.seat(part, shard)
                    tables += np.bincount(part.context, weights=seating.pair_tables, minlength=CONTEXTS)
                    if sweep.number == 0:
                        customers += np.bincount(part.context, weights=part.pair_counts, minlength=CONTEXTS)
                    words += int(seating.tables.sum())
                    cells, starts = spelled(part.words)
                    times = np.repeat(seating.tables, np.diff(starts, append=len(cells)))
                    found, at = np.unique(cells, return_inverse=True)
                    letters.update(dict(zip(found.tolist(), np.bincount(at, weights=times).astype(np.int64).tolist())))
            yield pd.DataFrame({"what": "words", "at": [0], "n": [words]})
            yield pd.DataFrame({"what": "letters", "at": list(letters), "n": list(letters.values())})
            for what, sums in (("tables", tables), ("customers", customers)):
                at = np.flatnonzero(sums)
                yield pd.DataFrame({"what": what, "at": at, "n": sums[at].astype(np.int64)})

        totals = shards.mapInPandas(seated, "what string, at long, n long").groupBy("what", "at").agg(F.sum("n").alias("n"))
        found = {what: rows for what, rows in totals.where("n > 0").orderBy("what", "at").toPandas().groupby("what")}
        nothing = pd.DataFrame({"at": [], "n": []}, dtype=np.int64)
        letters, tables, customers = (found.get(what, nothing) for what in ("letters", "tables", "customers"))
        context_counts[customers["at"].to_numpy()] = customers["n"]
        context_tables = np.zeros(CONTEXTS)
        context_tables[tables["at"].to_numpy()] = tables["n"]
        rng = np.random.default_rng([number])
        spelling = Spelling.seated(letters["at"].to_numpy(), letters["n"].to_numpy(), rng) if len(letters) else Spelling.uniform()
        before = sweep
        sweep = Sweep(number, context_tables, int(found.get("words", nothing)["n"].sum()), spelling, discount, pair_discount)
        if number > BURN_IN:
            kept.append((before, sweep))

    def known_spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"]):
                known = unpacked_numbers(counts) > 0
                words = unpacked(words)
                yield pd.DataFrame({"sweep": range(len(kept)), "share": [np.exp(s.spelling.log_probability(words)[known]).sum() for _, s in kept]})

    shares = vocabulary.select("words", "counts").mapInPandas(known_spellings, "sweep int, share double")
    known = {r["sweep"]: r["share"] for r in shares.groupBy("sweep").agg(F.sum("share").alias("share")).collect()}
    unknown = [
        max((STRENGTH + discount * s.tables) * (1 - known.get(i, 0.0)) / (s.context_tables.sum() + STRENGTH), 1e-300)
        for i, (_, s) in enumerate(kept)
    ]
    return WordModel(kept, sums["tokens"], sums["types"], context_counts, unknown)


def _answers(batches: Iterator[pd.DataFrame], model: WordModel) -> Iterator[pd.DataFrame]:
    """For each block, the training counts of the words it asked for and the scores of its pairs.

    Every shard comes as its vocabulary (block -1) and then what the blocks ask, one at a time.
    """
    place: dict[bytes, int] = {}
    for batch in batches:
        for block, shard, *part in batch.itertuples(index=False):
            part = Vocabulary.unpack(*part)
            if block < 0:
                scorer = model.scorer(part, shard)
                place = {word: i for i, word in enumerate(part.words)}
                continue
            at = np.fromiter(map(place.__getitem__, part.words), dtype=np.int64, count=len(part.words))
            scores = scorer.log_probability(at[part.word] << CONTEXT_BITS | part.context)
            numbers = scorer.vocabulary.counts[at], np.rint(PRECISION * scorer.spelled[at]), np.rint(-PRECISION * scores)
            yield pd.DataFrame([(block, shard, *map(packed_numbers, numbers))], columns=["block", "shard", "counts", "spelled", "scores"])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all texts by a model of those for which ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, and decimal logarithms of the
    text's probability: ``base_score`` by counts with one added, ``score`` by
    the model, both of which take all words that no training text has for one
    unknown word, and ``spelled_score``, by the model down to the letters of
    such words.  The last tells rare names from noise.  A null text is an empty one.  With no
    training texts, words are spelled from bytes of equal probability.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = math.ceil((size + 1) / BLOCK_BYTES), math.ceil((size + 1) / SHARD_BYTES)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    texts = docs.select("doc_id", block.alias("block"), F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))

    index = "doc_ids array<long>, training array<boolean>, lengths binary, token_pairs binary, pair_words binary"
    counted_blocks = materialize(
        texts.groupBy("block").applyInPandas(lambda rows: _count_block(rows, shards), f"block int, shard int, {_PACKED}, {index}")
    )
    requests = counted_blocks.where("shard is not null").select("block", "shard", *PACKED)
    counted = ", ".join(f"{c} long" for c in STATISTICS)
    vocabulary = materialize(requests.groupBy("shard").applyInPandas(_merge_shard, f"shard int, {_PACKED}, {counted}"))
    model = fit_words(vocabulary)

    known = vocabulary.select(F.lit(-1).alias("block"), "shard", *PACKED)
    asked = known.union(requests).repartition("shard").sortWithinPartitions("shard", "block")
    answers = materialize(
        asked.mapInPandas(lambda batches: _answers(batches, model), "block int, shard int, counts binary, spelled binary, scores binary")
    )
    discard(vocabulary)
    n_tokens, n_types = model.tokens, model.types

    def score(indexed: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block = indexed.iloc[0]
        lengths, pair_at, words = (unpacked_numbers(block[c]) for c in ("lengths", "token_pairs", "pair_words"))
        known = known.sort_values("shard")
        counts, spelled_out, scores = (np.concatenate([*map(unpacked_numbers, known[c])]) for c in ("counts", "spelled", "scores"))
        word = np.cumsum(words)[pair_at]
        base = np.log10((counts + 1) / (n_tokens + n_types + 1))
        starts = np.cumsum(lengths) - lengths
        score = np.add.reduceat(-scores[pair_at], starts) / PRECISION
        return pd.DataFrame(
            {
                "doc_id": pd.array(list(block["doc_ids"]), dtype="Int64") if None in block["doc_ids"] else block["doc_ids"],
                "training": block["training"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((counts > 0).astype(np.int64)[word], starts),
                "train_tokens": n_tokens,
                "base_score": np.add.reduceat(base[word], starts),
                "score": score,
                "spelled_score": score + np.add.reduceat(spelled_out[word], starts) / PRECISION,
            }
        )

    return counted_blocks.where("shard is null").select("block", *_INDEX).groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, spelled_score double",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of the ids."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(read_documents(spark, data_dir), remainder != 2).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score"
    )
