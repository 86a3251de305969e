"""Language-model scores from a hierarchical Pitman-Yor process.

Each word of the training texts has a restaurant whose customers are the words
that follow it; each text is closed by an end token, which its first word
follows. The parent of them all serves words whatever comes before. Its own
parent spells words byte by byte: there, a restaurant stands for the last five
bytes, its parent for the last four, and so on down to none and a uniform choice.
Every table opened in a restaurant is a customer of its parent.

Texts are coded once, in blocks that number their own words. Blocks send their
words to parts of the vocabulary and their pairs of neighbours to shards, as
arrays, and get back what is known of them, so no row is made for a word or pair
of a text. Pairs are seated once, given the words' shares of all tokens.

The seating of words and bytes is sampled by Gibbs. The tables that words open
are counted as byte grams. These are dealt into shards by the last three bytes of their context, so
that a shard holds the restaurants of three and more bytes whole, with all their
parents down to three bytes, and seats them alone. The tables it opens beyond
are grams of three bytes, of which there can't be more than 2**24; the driver
seats those. Words then look up the chances of their grams and are reseated.
Predictive probabilities are averaged over the sweeps after the first.

Words that the training texts lack count as one unknown word. Its probability is
all that the spelling model leaves to spellings never seen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import work_dir

ORDER = 6
CONCENTRATION = 1.0
PAIR_DISCOUNT = 0.8
BYTE_DISCOUNT = 0.6
DEALT_BY = 3
ADDED = 0.1
BLOCK_TOKENS = 2_000_000
PART_WORDS = 1_000_000
# A context with more tokens than this is dealt over several shards.
SHARD_CONTEXT = 500_000
SHARD_WORDS = 50_000
SEATED = "shard long, length int, gram long, n long, tables long"


def seat(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables each dish gets when its customers sit down one after another.

    ``strength`` is the weight of a new table: (concentration + discount * all
    tables) * the parent's probability of the dish. How many customers join
    known tables before one opens the next is a geometric draw whose chance is a
    beta draw, so the work goes with the tables, not with the customers.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.astype(np.float64)
    active = np.flatnonzero(customers > 1)
    while len(active):
        chance = rng.beta(np.maximum(strength[active], 1e-12), seated[active] - discount * tables[active])
        seated[active] += rng.geometric(np.clip(chance, 1e-15, 1.0))
        active = active[seated[active] <= customers[active]]
        tables[active] += 1
    return tables


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte grams of length ORDER that spell the words, blanks before and one behind, and the start of each word's."""
    blanks = b" " * (ORDER - 1)
    data = np.frombuffer(blanks + (b" " + blanks).join(words) + b" ", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = (sizes + ORDER).cumsum() - sizes - ORDER
    own = (sizes + 1).cumsum() - sizes - 1
    at = np.arange((sizes + 1).sum()) + np.repeat(starts - own, sizes + 1)
    grams = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        grams = grams << 8 | data[k : len(data) - ORDER + 1 + k]
    return grams[at], own


def ending(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (1 << 8 * length) - 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, counts, len(found)).astype(np.int64)


@dataclass(frozen=True)
class Level:
    """Restaurants of one context length: predictive probability of each gram seen, share each context leaves to its parent."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    share_up: np.ndarray


class Spelling:
    """Predictive probabilities of one seating of the byte restaurants."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def predict(self, grams: np.ndarray, length: int) -> np.ndarray:
        """Probability of each gram's last byte after the others; grams ascend or nearly so."""
        if not length:
            return np.full(len(grams), 1 / 256)
        level = self.levels[length - 1]
        if not len(level.grams):
            return self.predict(ending(grams, length - 1), length - 1)
        at = np.minimum(np.searchsorted(level.grams, grams), len(level.grams) - 1)
        out = level.chance[at]
        new = np.flatnonzero(level.grams[at] != grams)
        if len(new):
            context = grams[new] >> 8
            where = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            share = np.where(level.contexts[where] == context, level.share_up[where], 1.0)
            out[new] = share * self.predict(ending(grams[new], length - 1), length - 1)
        return out


Seating = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def seat_bytes(grams: np.ndarray, counts: np.ndarray, lengths: range, last: Spelling | None, rng: np.random.Generator) -> Seating:
    """One sweep over byte restaurants, the longest contexts first, given the predictions of the last sweep.

    ``grams`` and ``counts`` are the customers of the first of ``lengths``.
    Returns grams, customers and tables by gram length.
    """
    seated = {}
    for length in lengths:
        grams, counts = summed(ending(grams, length), counts)
        contexts, own = np.unique(grams >> 8, return_inverse=True)
        parent = last.predict(ending(grams, length - 1), length - 1) if last else np.full(len(grams), 1 / 64)
        known = np.bincount(own, np.minimum(counts, 1), len(contexts))
        tables = seat(counts, (CONCENTRATION + BYTE_DISCOUNT * known[own]) * parent, BYTE_DISCOUNT, rng)
        seated[length] = grams, counts, tables
        counts = tables
    return seated


def predictions(seated: Seating, below: Spelling) -> Spelling:
    """Adds the levels of a seating to those of all shorter grams."""
    levels = list(below.levels)
    for length in sorted(seated):
        grams, counts, tables = seated[length]
        contexts, own = np.unique(grams >> 8, return_inverse=True)
        everyone, total = np.bincount(own, counts, len(contexts)), np.bincount(own, tables, len(contexts))
        share = (CONCENTRATION + BYTE_DISCOUNT * total) / (CONCENTRATION + everyone)
        parent = Spelling(levels).predict(ending(grams, length - 1), length - 1)
        chance = (counts - BYTE_DISCOUNT * tables) / (CONCENTRATION + everyone[own]) + share[own] * parent
        levels.append(Level(grams, chance, contexts, share))
    return Spelling(levels)


def shard_seating(rows: pa.Table) -> Seating:
    """The stored seating of one shard."""
    length = rows["length"].to_numpy()
    columns = [rows[c].to_numpy() for c in ("gram", "n", "tables")]
    out = {}
    for k in range(DEALT_BY + 1, ORDER + 1):
        own = np.flatnonzero(length == k)
        own = own[np.argsort(columns[0][own])]
        out[k] = tuple(c[own] for c in columns)
    return out


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n) of (word, tables): how many customers each gram gets."""
    for batch in batches:
        grams, starts = spelled(batch["word"].to_pylist())
        weight = np.repeat(batch["tables"].to_numpy(), np.diff(starts, append=len(grams)))
        found, n = summed(grams, weight)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["gram", "n"])


def seat_grams(customers: DataFrame, before: DataFrame | None, below: Spelling | None, key: list[int], folder: str) -> tuple[DataFrame, Spelling]:
    """One sweep over all byte restaurants: the stored seating of the long grams, and the predictions of the short ones.

    ``customers``: (shard, gram, n). ``before`` and ``below`` are what the last sweep returned.
    """
    spark = customers.sparkSession

    def sit(new: pa.Table, old: pa.Table | None = None) -> pa.Table:
        last = predictions(shard_seating(old), below) if old is not None else None
        shard = new["shard"][0].as_py() if len(new) else 0
        seated = seat_bytes(new["gram"].to_numpy(), new["n"].to_numpy(), range(ORDER, DEALT_BY, -1), last, np.random.default_rng([*key, shard]))
        sizes = [len(rows[0]) for rows in seated.values()]
        columns = [np.full(sum(sizes), shard), np.repeat(np.array(list(seated), np.int32), sizes), *map(np.concatenate, zip(*seated.values(), strict=True))]
        return pa.table(columns, names=["shard", "length", "gram", "n", "tables"])

    dealt = customers.groupBy("shard")
    if before is None:
        rows = dealt.applyInArrow(lambda new: sit(new), SEATED)
    else:
        rows = dealt.cogroup(before.groupBy("shard")).applyInArrow(lambda new, old: sit(new, old), SEATED)
    rows.write.parquet(folder)
    seated = spark.read.schema(SEATED).parquet(folder)
    short = F.col("gram").bitwiseAND((1 << 8 * DEALT_BY) - 1).alias("gram")
    passed = seated.where(F.col("length") == DEALT_BY + 1).groupBy(short).agg(F.sum("tables").alias("n")).toArrow()
    lower = seat_bytes(passed["gram"].to_numpy(), passed["n"].to_numpy(), range(DEALT_BY, 0, -1), below, np.random.default_rng(key))
    return seated, predictions(lower, Spelling([]))


def shard_of(gram: str, shards: int) -> F.Column:
    context = F.shiftright(gram, 8).bitwiseAND((1 << 8 * DEALT_BY) - 1)
    return F.pmod(F.xxhash64(context), F.lit(shards)).cast("long").alias("shard")


def gram_chances(words: DataFrame, seated: DataFrame, below: Spelling, shards: int) -> DataFrame:
    """(block, gram, chance) of all grams that spell the words (block, word) of each block."""

    def ask(block: pa.Table) -> pa.Table:
        grams = np.unique(spelled(block["word"].to_pylist())[0])
        return pa.table({"block": np.full(len(grams), block["block"][0].as_py(), np.int32), "gram": grams})

    def answer(asked: pa.Table, rows: pa.Table) -> pa.Table:
        grams, inverse = np.unique(asked["gram"].to_numpy(), return_inverse=True)
        chance = predictions(shard_seating(rows), below).predict(grams, ORDER)[inverse]
        return pa.table({"block": asked["block"], "gram": asked["gram"], "chance": chance})

    asked = words.groupBy("block").applyInArrow(ask, "block int, gram long").select("block", "gram", shard_of("gram", shards))
    return asked.groupBy("shard").cogroup(seated.groupBy("shard")).applyInArrow(answer, "block int, gram long, chance double")


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), then the end token, which is the empty word."""
    return [*(text or "").encode().lower().split(), b""]


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all their first bytes before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data, size = data.as_py(), np.dtype(kind).itemsize
    count = int.from_bytes(data[:8])
    planes = np.frombuffer(pa.decompress(data[8:], count * size, codec="zstd"), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).reshape(count)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands, ascending."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(keys) else iter(())


CODED = "sizes binary, training binary, tokens binary, words binary, n binary, types long, total long"
DEALT_WORDS = "part int, block long, at binary, words binary, n binary"
PARTS = "part int, types long, total long, words binary, n binary, blocks binary, at binary, codes binary"
TOLD = "block long, shard int, at binary, number binary, n binary, chance binary, passed binary"
REQUESTS = "shard int, block long, before binary, word binary, n binary, share binary, spread binary"
SEATED_PAIRS = "block long, shard int, part int, at binary, tables binary, passed binary, left binary"
WORDS = "part int, at int, word binary, n long, passed double, tables long, kept long, spelt double"


def table_of(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def code_texts(docs: DataFrame, training: str) -> DataFrame:
    """Blocks of texts: their doc_ids, sizes in tokens, whether to learn from them, and tokens as numbers of the block's ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, used, lines, size, number = [], [], [], 0, defaultdict()
        number.default_factory = number.__len__

        def coded() -> Iterator[pa.RecordBatch]:
            sizes, all_tokens = np.array([len(x) for x in lines]), np.concatenate(lines)
            n = np.bincount(all_tokens[np.repeat(used, sizes)], minlength=len(number))
            row = packed(sizes), packed(np.array(used)), packed(all_tokens), b"\n".join(number), packed(n), len(number), len(all_tokens)
            table = table_of([row], CODED).add_column(0, "doc_ids", pa.array([ids], pa.list_(kind))).add_column(0, "block", pa.array([block]))
            yield from table.to_batches()

        for batch in batches:
            kind = batch["doc_id"].type
            for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["training"].to_pylist(), strict=True):
                line = tokens(text.as_py())
                lines.append(np.fromiter(map(number.__getitem__, line), np.int32, len(line)))
                ids.append(doc_id.as_py())
                used.append(learn)
                size += len(line)
                if size >= BLOCK_TOKENS:
                    yield from coded()
                    block, size = block + 1, 0
                    for full in (ids, used, lines, number):
                        full.clear()
        if lines:
            yield from coded()

    learn = F.coalesce(F.expr(training), F.lit(False)).alias("training")
    return docs.select("doc_id", "text", learn).mapInArrow(run, f"block long, doc_ids array<{dict(docs.dtypes)['doc_id']}>, {CODED}")


def number_words(blocks: DataFrame, parts: int) -> DataFrame:
    """The vocabulary in ``parts``: each part's words, how often they are learned from, and where blocks hold them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, n in zip(batch["block"].to_pylist(), batch["words"].to_pylist(), batch["n"], strict=True):
                words, n = words.split(b"\n"), unpacked(n, np.int64)
                part = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
                rows = [(p, block, packed(own.astype(np.int32)), b"\n".join([words[i] for i in own]), packed(n[own])) for p, own in groups(part)]
                yield from table_of(rows, DEALT_WORDS).to_batches()

    def gather(rows: pa.Table) -> pa.Table:
        number: defaultdict = defaultdict()
        number.default_factory = number.__len__
        codes = []
        for words in rows["words"]:
            words = words.as_py().split(b"\n")
            codes.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        blocks = np.repeat(rows["block"].to_numpy(), [len(x) for x in codes])
        at, codes = np.concatenate([unpacked(x, np.int32) for x in rows["at"]]), np.concatenate(codes)
        n = np.bincount(codes, np.concatenate([unpacked(x, np.int64) for x in rows["n"]])).astype(np.int64)
        row = rows["part"][0].as_py(), int((n > 0).sum()), int(n.sum()), b"\n".join(number), packed(n), packed(blocks), packed(at), packed(codes)
        return table_of([row], PARTS)

    return blocks.select("block", "words", "n").mapInArrow(deal, DEALT_WORDS).groupBy("part").applyInArrow(gather, PARTS)


def tell_blocks(part: dict, parts: int, chance: np.ndarray | None = None, passed: np.ndarray | None = None) -> pa.Table:
    """What is known of one part's words, for each block that holds some of them."""
    n, blocks, at, codes = (unpacked(part[c], kind) for c, kind in (("n", np.int64), ("blocks", np.int64), ("at", np.int32), ("codes", np.int32)))
    rows = []
    for block, own in groups(blocks):
        code = codes[own]
        more = [None if x is None else packed(x[code]) for x in (chance, passed)]
        rows.append((block, None, packed(at[own]), packed(code.astype(np.int64) * parts + part["part"].as_py()), packed(n[code]), *more))
    return table_of(rows, TOLD)


class Pairs:
    """The neighbours in a block of texts, as far as both are known, and the shards that seat them."""

    def __init__(self, block: pa.Table, told: pa.Table, shards: int):
        self.tokens, types = unpacked(block["tokens"][0], np.int32).astype(np.int64), block["types"][0].as_py()
        self.number, self.n = np.zeros(types, np.int64), np.zeros(types, np.int64)
        for at, number, n in zip(told["at"], told["number"], told["n"], strict=True):
            if at.is_valid:
                own = unpacked(at, np.int32)
                self.number[own], self.n[own] = unpacked(number, np.int64), unpacked(n, np.int64)
        # every text ends with the end token, so it also comes before the first word of the next
        self.before = np.roll(self.tokens, 1)
        self.known = np.flatnonzero((self.n[self.tokens] > 0) & (self.n[self.before] > 0))
        found, self.inverse = np.unique(self.before[self.known] * types + self.tokens[self.known], return_inverse=True)
        self.first, self.second = found // types, found % types
        self.spread = 1 + self.n[self.first] // SHARD_CONTEXT
        mixed = self.number[self.first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        self.shard = (mixed.astype(np.int64) + self.number[self.second] % self.spread) % shards


def ask_for_pairs(block: pa.Table, told: pa.Table, shards: int) -> pa.Table:
    """The pairs of a block, with how often they are learned from, for each shard."""
    pairs = Pairs(block, told, shards)
    learn = np.repeat(unpacked(block["training"][0], np.bool_), unpacked(block["sizes"][0], np.int64))
    n = np.bincount(pairs.inverse, learn[pairs.known], len(pairs.first)).astype(np.int32)
    first, second = pairs.number[pairs.first], pairs.number[pairs.second]
    share = np.log(pairs.n[pairs.second]).astype(np.float16)
    rows = []
    for shard, own in groups(pairs.shard):
        rows.append((shard, block["block"][0].as_py(), *(packed(x[own]) for x in (first, second, n, share, pairs.spread))))
    return table_of(rows, REQUESTS)


def seat_pairs(asked: pa.Table, parts: int, total: int, seed: int) -> pa.Table:
    """Seats one shard's pairs.

    Tells each block what its pairs keep of their customers after the discount,
    and each part of the vocabulary how many tables serve its words and how much
    the restaurants named by its words pass on.
    """
    first, second, n, share, spread = (
        np.concatenate([unpacked(x, kind) for x in asked[c]])
        for c, kind in (("before", np.int64), ("word", np.int64), ("n", np.int32), ("share", np.float16), ("spread", np.int64))
    )
    shard = asked["shard"][0].as_py()
    found, some, inverse = np.unique(first << 31 | second, return_index=True, return_inverse=True)
    customers = np.bincount(inverse, n).astype(np.int64)
    contexts, own = np.unique(first[some], return_inverse=True)
    known = np.bincount(own, customers > 0)[own] * spread[some]
    parent = np.exp(share[some].astype(np.float64)) / total
    tables = seat(customers, (CONCENTRATION + PAIR_DISCOUNT * known) * parent, PAIR_DISCOUNT, np.random.default_rng([seed, shard]))
    left = (customers - PAIR_DISCOUNT * tables).astype(np.float32)
    rows, start = [], 0
    for block, size in zip(asked["block"].to_pylist(), [int.from_bytes(x.as_py()[:8]) for x in asked["n"]], strict=True):
        rows.append((block, shard, None, None, None, None, packed(left[inverse[start : start + size]])))
        start += size
    words, served = summed(second[some], tables)
    for part, at in groups(words % parts):
        rows.append((None, shard, part, packed(words[at] // parts), packed(served[at]), None, None))
    passed = np.bincount(own, PAIR_DISCOUNT * tables)
    for part, at in groups(contexts % parts):
        rows.append((None, shard, part, packed(contexts[at] // parts), None, packed(passed[at]), None))
    return table_of(rows, SEATED_PAIRS)


def word_customers(part: pa.Table, seated: pa.Table) -> pa.Table:
    """The known words of one part as customers of the restaurant that serves all words."""
    words, n = part["words"][0].as_py().split(b"\n"), unpacked(part["n"][0], np.int64)
    customers, passed = np.zeros(len(words), np.int64), np.zeros(len(words))
    for at, tables, more in zip(seated["at"], seated["tables"], seated["passed"], strict=True):
        at = unpacked(at, np.int64)
        if tables.is_valid:
            customers[at] += unpacked(tables, np.int64)
        else:
            passed[at] += unpacked(more, np.float64)
    known = np.flatnonzero(n)
    columns = [
        np.full(len(known), part["part"][0].as_py(), np.int32), known.astype(np.int32), pa.array([words[i] for i in known], pa.binary()), customers[known],
        passed[known], np.ones(len(known), np.int64), np.zeros(len(known), np.int64), np.zeros(len(known)),
    ]
    return pa.table(columns, names=[field.split()[0] for field in WORDS.split(", ")])


def score(docs: DataFrame, training: str, sweeps: int = 3, seed: int = 1) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``training`` is a condition that picks the texts to learn from. Scores are
    log10 probabilities of the whole text's tokens: ``base_score`` from smoothed
    word counts, ``score`` from the Pitman-Yor model, 10 ** (-score / n_tokens)
    being the perplexity. Both spread their probability over the known words and
    one unknown word. Null texts are the end token alone; without training texts
    every word is unknown.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "words")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    blocks = stored(code_texts(docs, training), "blocks")
    sizes = blocks.agg(F.sum("types"), F.sum("total")).first()
    parts, pair_shards = 1 + (sizes[0] or 0) // PART_WORDS, 1 + (sizes[1] or 0) // BLOCK_TOKENS
    vocabulary = stored(number_words(blocks, parts), "vocabulary")
    sizes = vocabulary.agg(F.sum("types"), F.sum("total")).first()
    types, total = sizes[0] or 0, sizes[1] or 0

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield from tell_blocks({c: batch[c][k] for c in batch.schema.names}, parts).to_batches()

    coded = blocks.select("block", "sizes", "training", "tokens", "types").groupBy("block")
    asked = coded.cogroup(vocabulary.mapInArrow(tell, TOLD).groupBy("block")).applyInArrow(lambda block, told: ask_for_pairs(block, told, pair_shards), REQUESTS)
    pairs = stored(asked.groupBy("shard").applyInArrow(lambda rows: seat_pairs(rows, parts, total, seed), SEATED_PAIRS), "pairs")
    served = pairs.where("part IS NOT NULL").select("part", "at", "tables", "passed")
    table = stored(vocabulary.select("part", "words", "n").groupBy("part").cogroup(served.groupBy("part")).applyInArrow(word_customers, WORDS), "0")

    size = table.agg(F.sum("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    customers = size[0] or 0
    discount = min(0.95, max(0.1, size[1] / max(1, size[1] + 2 * size[2])))
    opened, seated, below, shares = types, None, None, []
    burn_in = min(1, sweeps - 1)
    shards = 1 + types // SHARD_WORDS
    for sweep in range(1, sweeps + 1):
        grams = table.select("word", "tables").mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        seated, below = seat_grams(grams.select(shard_of("gram", shards), "gram", "n"), seated, below, [seed, sweep], f"{folder}/seated-{sweep}")
        weight = CONCENTRATION + discount * opened

        def reseat(words: pa.Table, chances: pa.Table) -> pa.Table:
            words, chances = words.sort_by("word"), chances.sort_by("gram")
            grams, starts = spelled(words["word"].to_pylist())
            each = np.log(chances["chance"].to_numpy())[np.searchsorted(chances["gram"].to_numpy(), grams)]
            spelt = np.exp(np.add.reduceat(each, starts))
            rng = np.random.default_rng([seed, sweep, words["part"][0].as_py()])
            tables = seat(words["n"].to_numpy(), weight * spelt, discount, rng)
            kept, chance = words["kept"].to_numpy(), words["spelt"].to_numpy()
            if sweep > burn_in:
                kept, chance = kept + tables, chance + spelt
            return pa.table({**{c: words[c] for c in ("part", "at", "word", "n", "passed")}, "tables": tables, "kept": kept, "spelt": chance})

        chances = gram_chances(table.select(F.col("part").alias("block"), "word"), seated, below, shards)
        table = stored(table.groupBy("part").cogroup(chances.groupBy("block")).applyInArrow(reseat, WORDS), str(sweep))
        opened = table.agg(F.sum("tables")).first()[0] or 0
        if sweep > burn_in:
            shares.append((CONCENTRATION + discount * opened) / (CONCENTRATION + customers))
    share_up = sum(shares) / len(shares)
    spelt = (table.agg(F.sum("spelt")).first()[0] or 0.0) / len(shares)
    unknown = share_up * max(1 - spelt, 1 / (types + 1))

    def tell_chances(part: pa.Table, words: pa.Table) -> pa.Table:
        at, size = words["at"].to_numpy(), int.from_bytes(part["n"][0].as_py()[:8])
        chance, passed = np.full(size, unknown), np.zeros(size)
        own = (words["n"].to_numpy() - discount * words["kept"].to_numpy() / len(shares)) / (CONCENTRATION + customers)
        chance[at], passed[at] = own + share_up * words["spelt"].to_numpy() / len(shares), words["passed"].to_numpy()
        return tell_blocks({c: part[c][0] for c in part.column_names}, parts, chance.astype(np.float32), passed.astype(np.float32))

    def add_up(block: pa.Table, told: pa.Table) -> pa.Table:
        pairs = Pairs(block, told, pair_shards)
        chance, passed, left = np.full(len(pairs.n), unknown), np.zeros(len(pairs.n)), np.zeros(len(pairs.first))
        own = dict(groups(pairs.shard))
        for row in told.select(["shard", "at", "chance", "passed"]).to_pylist():
            if row["at"] is None:
                left[own[row["shard"]]] = unpacked(pa.scalar(row["chance"]), np.float32)
            else:
                at = unpacked(pa.scalar(row["at"]), np.int32)
                chance[at], passed[at] = (unpacked(pa.scalar(row[c]), np.float32) for c in ("chance", "passed"))
        # a word without a restaurant of its own leaves all to the common one
        after = pairs.n[pairs.before]
        p = (CONCENTRATION + passed[pairs.before]) * chance[pairs.tokens]
        p[pairs.known] += left[pairs.inverse]
        p /= CONCENTRATION + after
        base = np.log10((pairs.n + ADDED) / (total + ADDED * (types + 1)))[pairs.tokens]
        sizes = unpacked(block["sizes"][0], np.int64)
        starts = sizes.cumsum() - sizes
        return pa.table(
            {
                "doc_id": block["doc_ids"].combine_chunks().flatten(),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((pairs.n[pairs.tokens] > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(sizes), total),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(p), starts),
            }
        )

    told = vocabulary.groupBy("part").cogroup(table.select("part", "at", "n", "passed", "kept", "spelt").groupBy("part")).applyInArrow(tell_chances, TOLD)
    nothing = F.lit(None).cast("binary")
    answers = pairs.where("block IS NOT NULL").select("block", "shard", nothing.alias("at"), nothing.alias("number"), nothing.alias("n"), F.col("left").alias("chance"), nothing.alias("passed"))
    result = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    coded = blocks.select("block", "doc_ids", "sizes", "tokens", "types").groupBy("block")
    return coded.cogroup(told.unionByName(answers).groupBy("block")).applyInArrow(add_up, result)
