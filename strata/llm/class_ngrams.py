"""Scoring texts with a Brown class model: classes of words follow each other, words come from classes.

Exchange clustering moves one item at a time to the class that raises the likelihood of class
bigrams most. Items are the most frequent words, and the endings of all others. Then every other
word of the training texts joins the class that makes its own neighbours most likely, so what the
model learns grows with the vocabulary. Only words that no training text holds take the class of
their ending.

Counts cover the whole training corpus. The most frequent words' counts and classes travel to the
tasks as a table of bounded size; those of the others are joined, so nothing that grows with the
vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import Words, hash_strings, lower_ascii, slices, split_words
from strata.session import require_checkpoint_root

END = -1  # the hash that stands for the end of a text


@dataclass(frozen=True)
class Settings:
    """Sizes of the model: ``words`` and ``endings`` are clustered into ``classes`` in at most
    ``sweeps`` passes over the items; ``table`` words have their counts and classes sent to the tasks."""

    words: int = 1000
    endings: int = 256
    classes: int = 64
    sweeps: int = 10
    table: int = 200_000


@dataclass
class Table:
    """Some words, sorted by hash, with their counts and groups (items or classes); the end is always one of them."""

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Table:
        rows = rows.sort_values("word")
        return cls(*(rows[name].to_numpy(dtype=np.int64) for name in ("word", "n", "group")))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and group of each word; -1 if it is not in the table."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.groups[at], -1)

    @property
    def end(self) -> tuple[int, int]:
        """Count and group of the end token."""
        count, group = self.find(np.array([END]))
        return int(count[0]), int(group[0])


def word_hashes(words: Words) -> np.ndarray:
    """The hash of each distinct word."""
    return hash_strings(words.distinct).view(np.int64)


def endings(words: Words, settings: Settings) -> np.ndarray:
    """A number for the last two characters of each distinct word."""
    tails = pc.utf8_slice_codeunits(words.distinct, start=-2)
    return (hash_strings(tails) % np.uint64(settings.endings)).astype(np.int64)


def word_counts(documents: DataFrame) -> DataFrame:
    """word (its hash) and n over all texts; every text ends with one end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(lower_ascii(part.column("text")))
                found = np.append(np.bincount(words.codes, minlength=len(words.distinct)), len(part))
                hashes, used = np.append(word_hashes(words), END), found > 0
                yield pa.record_batch([pa.array(hashes[used]), pa.array(found[used])], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_items(counts: DataFrame, settings: Settings) -> Table:
    """The most frequent words, each an item of its own, and so is the end."""
    rows = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(settings.words).toPandas()
    if rows.empty:
        rows = pd.DataFrame({"word": [END], "n": [0]})
    return Table.of(rows.assign(group=np.arange(len(rows))))


def frequent_classes(known: DataFrame, settings: Settings) -> Table:
    """At most ``settings.table`` of the most frequent words, and the end, with their classes.

    A histogram of the counts' sizes gives the least count that still fits, so that the driver
    gets no more words than it keeps, whatever the number of tasks.
    """
    size = F.floor(F.log2("n") * 16)
    sizes = known.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fitting = sizes[sizes["count"].cumsum() < settings.table]
    least = int(fitting["size"].min()) if len(fitting) else 1 << 20
    rows = known.where((size >= least) | (F.col("word") == END)).select("word", "n", F.col("class").alias("group")).toPandas()
    return Table.of(rows if len(rows) else pd.DataFrame({"word": [END], "n": [0], "group": [0]}))


def group_sequence(words: Words, groups: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all texts with an end after each, after a first end; and the place of each word in it."""
    texts = np.repeat(np.arange(1, len(words.starts)), np.diff(words.starts))
    return np.insert(groups[words.codes], words.starts, end), np.arange(len(words.codes)) + texts


def group_pairs(documents: DataFrame, find: Callable[[Words], np.ndarray], end: int, size: int) -> np.ndarray:
    """How often each of ``size`` groups follows each other one, over all texts: previous x next.

    ``find`` gives the group of each distinct word; pairs with a word of group -1 are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                words = split_words(lower_ascii(part.column("text")))
                sequence, _ = group_sequence(words, find(words), end)
                before, after = sequence[:-1], sequence[1:]
                total += np.bincount((before * size + after)[(before >= 0) & (after >= 0)], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    return pair_table(documents.select("text").mapInArrow(count, "pair long, n long"), size)


def pair_table(pairs: DataFrame, size: int) -> np.ndarray:
    """The sums of ``pairs`` (pair, n) as a table of ``size`` x ``size``."""
    rows = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[rows["pair"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    return table.reshape(size, size)


def _gain(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """The class of each item, found by moving single items until no move raises the likelihood."""
    frequency = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-frequency, kind="stable")
    member = np.empty(len(pairs), dtype=np.int64)
    member[order] = np.arange(len(pairs)) % classes
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for item in order[frequency[order] > 0]:
            after, before, own = pairs[item] @ one_hot, pairs[:, item] @ one_hot, pairs[item, item]
            old = member[item]
            after[old], before[old] = after[old] - own, before[old] - own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            # likelihood gained by adding the item to each class: its row, its column and both sums change
            rows = (_gain(table + after) - _gain(table)).sum(axis=1)
            columns = (_gain(table + before[:, None]) - _gain(table)).sum(axis=0)
            corner = table[diagonal, diagonal]
            both = _gain(corner + after + before + own) - _gain(corner + after) - _gain(corner + before) + _gain(corner)
            out, into = table.sum(axis=1), table.sum(axis=0)
            # sums of other classes change alike whichever class is chosen, but for the item's links to it
            sums_out, sums_in = out + before, into + after
            margins = (
                _gain(out + before + after.sum() + own) - _gain(sums_out) + _gain(into + after + before.sum() + own) - _gain(sums_in)
            )
            new = int(np.argmax(rows + columns + both - margins))
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            one_hot[item, old], one_hot[item, new], member[item] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return member


def transitions(follows: np.ndarray) -> np.ndarray:
    """The log10 probability of each class after each other one, smoothed by the classes' shares."""
    share = (follows.sum(axis=0) + 1) / (follows.sum() + len(follows))
    return np.log10((follows + 10 * share) / (follows.sum(axis=1, keepdims=True) + 10))


def learned_classes(training: DataFrame, items: Table, member: np.ndarray, follows: np.ndarray, settings: Settings) -> DataFrame:
    """word and class of every training word that is no item: the class in which its neighbours are most likely.

    A word's neighbours are counted by class, before and after it, over all texts. A task's counts
    for a word are one row of at most two numbers for each class.
    """
    classes = len(follows)
    slots = 2 * classes
    moves = transitions(follows)
    # what one neighbour of each class, before or after a word, adds to the likelihood of the word in each class
    weights = np.concatenate((moves - np.log10(follows.sum(axis=0) + 1), moves.T))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(lower_ascii(part.column("text")))
                hashes = word_hashes(words)
                item = items.find(hashes)[1]
                own = member[np.where(item < 0, settings.words + endings(words, settings), item)]
                sequence, places = group_sequence(words, own, member[items.end[1]])
                other = item[words.codes] < 0
                codes, places = words.codes[other].astype(np.int64) * slots, places[other]
                pairs = np.concatenate((codes + sequence[places - 1], codes + classes + sequence[places + 1]))
                pairs, n = np.unique(pairs, return_counts=True)
                found, sizes = np.unique(pairs // slots, return_counts=True)
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                near = pa.ListArray.from_arrays(offsets, pa.array(n * slots + pairs % slots))
                yield pa.record_batch([pa.array(hashes[found]), near], names=["word", "near"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            rows = np.repeat(np.arange(len(batch)), pc.list_value_length(near).to_numpy())
            values = near.flatten().to_numpy()
            counted = np.bincount(rows * slots + values % slots, weights=values // slots, minlength=len(batch) * slots)
            best = (counted.reshape(len(batch), slots) @ weights).argmax(axis=1)
            yield pa.record_batch([batch.column("word"), pa.array(best, pa.int32())], names=["word", "class"])

    counted = training.select("text").mapInArrow(count, "word long, near array<long>")
    return counted.groupBy("word").agg(F.flatten(F.collect_list("near")).alias("near")).mapInArrow(choose, "word long, class int")


GAPS = "word array<long>, unseen array<short>, before array<short>, after array<short>"


def gaps(words: Words, hashes: np.ndarray, unseen: np.ndarray, sequence: np.ndarray, places: np.ndarray) -> dict[str, pa.Array]:
    """For each text its words of no known class, in order: hash, class if never seen, and the classes beside it (-1: none known)."""
    open_ = sequence[places] < 0
    offsets = pa.array(np.append(0, np.cumsum(open_))[words.starts], pa.int32())
    codes, at = words.codes[open_], places[open_]
    columns = {"word": hashes[codes], "unseen": unseen[codes], "before": sequence[at - 1], "after": sequence[at + 1]}
    kinds = {"word": pa.int64()}
    return {k: pa.ListArray.from_arrays(offsets, pa.array(v, kinds.get(k, pa.int16()))) for k, v in columns.items()}


def fill_gaps(texts: DataFrame, known: DataFrame, classes: int) -> DataFrame:
    """The words in the gaps of ``texts`` (row and ``GAPS``): row, n (null if unseen), and the pairs of classes they make.

    ``pair`` is that with the word before, ``next_pair`` that with the word after, null if that is in a gap too.
    """
    words = texts.select("row", F.posexplode(F.arrays_zip("word", "unseen", "before", "after"))).select("row", "pos", "col.*")
    found = words.join(known, "word", "left").withColumn("class", F.coalesce("class", F.col("unseen").cast("int")))
    last = F.lag("class").over(Window.partitionBy("row").orderBy("pos"))
    before = F.when(F.col("before") >= 0, F.col("before").cast("int")).otherwise(last)
    return found.select(
        "row",
        "n",
        (before * classes + F.col("class")).alias("pair"),
        F.when(F.col("after") >= 0, F.col("class") * classes + F.col("after")).alias("next_pair"),
    )


def class_pairs(training: DataFrame, known: DataFrame, table: Table, classes: int) -> np.ndarray:
    """How often each class follows each other one in ``training``, whose words all have a class in ``known``."""

    def find_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(lower_ascii(part.column("text")))
                hashes = word_hashes(words)
                sequence, places = group_sequence(words, table.find(hashes)[1], table.end[1])
                yield pa.record_batch({"row": part.column("row")} | gaps(words, hashes, np.zeros_like(hashes), sequence, places))

    pairs = group_pairs(training, lambda words: table.find(word_hashes(words))[1], table.end[1], classes)
    texts = training.select(F.monotonically_increasing_id().alias("row"), "text").mapInArrow(find_gaps, f"row long, {GAPS}")
    filled = fill_gaps(texts, known, classes).select(F.explode(F.array("pair", "next_pair")).alias("pair"), F.lit(1).alias("n"))
    return pairs + pair_table(filled.where("pair IS NOT NULL"), classes)


def score_texts(documents: DataFrame, training: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Every document (doc_id, text) scored by a model of ``training`` (text).

    doc_id, n_tokens, n_known, train_tokens, base_score (log10 probability by single words) and
    score (by classes). Both smooth counts by one half, with one more word for all unseen ones. A
    null text is empty and has the end token alone; without training texts no token is known. Each
    row is scored by itself, whether its doc_id is null or repeated; other columns are ignored.
    """
    settings = settings or Settings()
    spark = documents.sparkSession
    require_checkpoint_root(spark)
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    items = frequent_items(counts, settings)

    def item_of(words: Words) -> np.ndarray:
        item = items.find(word_hashes(words))[1]
        return np.where(item < 0, settings.words + endings(words, settings), item)

    pairs = group_pairs(training, item_of, items.end[1], settings.words + settings.endings)
    member = exchange(pairs, settings.classes, settings.sweeps)
    one_hot = np.eye(settings.classes)[member]

    own = spark.createDataFrame([(int(h), int(member[i])) for h, i in zip(items.hashes, items.groups, strict=True)], "word long, class int")
    learned = learned_classes(training, items, member, one_hot.T @ pairs @ one_hot, settings)
    known = counts.join(learned.unionByName(own), "word").select("word", "n", "class").checkpoint()
    table = frequent_classes(known, settings)
    transition = transitions(class_pairs(training, known, table, settings.classes))

    mass = np.full(settings.classes, 0.5)
    for row in known.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[row["class"]] = row["n"] + 0.5 * (row["words"] + 1)
    step, base = transition - np.log10(mass), float(np.log10(total + 0.5 * (distinct + 1)))
    by_ending = member[settings.words :]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_count, end_class = table.end
        for batch in batches:
            for part in slices(batch):
                words = split_words(lower_ascii(part.column("text")))
                hashes = word_hashes(words)
                seen, classes = table.find(hashes)
                sequence, places = group_sequence(words, classes, end_class)
                before, after = sequence[:-1], sequence[1:]
                moved = np.append(0, np.cumsum(np.where((before >= 0) & (after >= 0), step[before, after], 0)))
                ends = words.starts + np.arange(len(words.starts))
                logs = np.where(seen >= 0, np.log10(np.maximum(seen, 0) + 0.5), 0)
                words_log = np.append(0, np.cumsum(logs[words.codes]))
                found = np.diff(np.append(0, np.cumsum(seen[words.codes] > 0))[words.starts])
                columns = {
                    "row": part.column("row"),
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array(np.diff(words.starts) + 1),
                    "found": pa.array(found + (end_count > 0)),
                    "numerator": pa.array(np.diff(words_log[words.starts]) + np.log10(end_count + 0.5)),
                    "moves": pa.array(np.diff(moved[ends])),
                }
                yield pa.record_batch(columns | gaps(words, hashes, by_ending[endings(words, settings)], sequence, places))

    schema = f"row long, doc_id long, n_tokens long, found long, numerator double, moves double, {GAPS}"
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(score, schema).checkpoint()
    steps = F.lit(step.ravel())
    looked_up = (
        fill_gaps(scored, known, settings.classes)
        .groupBy("row")
        .agg(
            F.count("n").alias("more"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
            F.sum(F.get(steps, "pair") + F.coalesce(F.get(steps, "next_pair"), F.lit(0.0))).alias("more_moves"),
        )
    )
    numerator = F.col("numerator") + F.coalesce("logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (numerator - F.col("n_tokens") * base).alias("base_score"),
        (numerator + F.col("moves") + F.coalesce("more_moves", F.lit(0.0))).alias("score"),
    )
