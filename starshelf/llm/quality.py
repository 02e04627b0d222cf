"""Judge documents by co-training: two classifiers that see different sides of a document teach each other.

One classifier sees the text (which characters and words it uses, and how repetitive it is), the other only the
metadata (language, source and length). Both start from labelled documents. In every round each scores all
unlabelled documents, and those it is surest of become training examples of the other. Last, each view is
calibrated on labelled documents that no view was trained on, and the calibrated views are combined.

Texts are read once. What the classifiers see of a document is a short row of numbers, which is kept for all rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starshelf.llm.common import plain_words, staged

# Labelled documents that the classifiers are fitted on, at most.
LABELLED_DOCS = 8000
ROUNDS = 3
SURE = 0.98
TAUGHT_PER_ROUND = 400
TELLING_WORDS = 128
WORD_DOCS = 4
HELD_BACK = 4
PENALTY = 1.0
MARKS = b"!|#$%&*.,?;:"


def text_stats(text: bytes | None) -> list[float]:
    """How a text is written, as numbers of similar size."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = lambda n: math.sqrt(float(n) / max(len(text), 1))
    words = text.split()
    n = max(len(words), 1)
    return [
        share(counts[65:91].sum()),
        share(counts[48:58].sum()),
        share(counts[128:].sum()),
        share(counts[9:33].sum()),
        *(share(counts[mark]) for mark in MARKS),
        math.sqrt(sum(map(eq, words, words[1:])) / n),
        len(set(words)) / n,
        math.log1p(len(words)),
        len(text) / n / 10,
        float(not words),
    ]


@dataclass
class Logistic:
    """Logistic regression with a quadratic penalty, fitted by Newton's method on standardised columns."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        rows = np.c_[(x - mean) / scale, np.ones(len(x))]
        weights, penalty = np.zeros(rows.shape[1]), np.r_[np.full(x.shape[1], PENALTY), 1e-3]
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (p - y) + penalty * weights
            step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty), slope)
            weights -= step
            if np.abs(step).max() < 1e-4:
                break
        return cls(weights, mean, scale)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class Judge:
    """The two views of one label. ``share`` stands in when the labels allow no fit."""

    name: str
    words: slice
    share: float = 0.5
    groups: dict[tuple[int, str | None], int] = field(default_factory=dict)
    lessons: list[dict[int, tuple[np.ndarray, float]]] = field(default_factory=list)
    views: list[Logistic] = field(default_factory=list)
    combined: Logistic | None = None

    def seen(self, view: int, stats: np.ndarray, held: np.ndarray, meta: list[tuple[str | None, str | None, int]]) -> np.ndarray:
        """What a view sees of documents: 0 is the text, 1 the metadata."""
        if view == 0:
            return np.c_[stats, held[:, self.words]]
        x = np.zeros((len(meta), len(self.groups) + 2))
        for row, (lang, source, size) in enumerate(meta):
            for group in ((0, lang), (1, source)):
                if group in self.groups:
                    x[row, self.groups[group]] = 1
            x[row, -2:] = math.log1p(size), math.log1p(size) ** 2 / 10
        return x

    def learn(self) -> None:
        """Fit both views on their present lessons."""
        self.views = []
        for lessons in self.lessons:
            rows, labels = zip(*(lessons[i] for i in sorted(lessons)))
            self.views.append(Logistic.fit(np.array(rows), np.array(labels)))

    def margins(self, *facts) -> np.ndarray:
        return np.c_[self.views[0].margin(self.seen(0, *facts)), self.views[1].margin(self.seen(1, *facts))]

    def score(self, *facts) -> np.ndarray:
        """The probability of the label for each document."""
        if not self.combined:
            return np.full(len(facts[0]), self.share)
        return 1 / (1 + np.exp(-self.combined.margin(self.margins(*facts))))


def _facts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[tuple[str | None, str | None, int]]]:
    """The numbers, held words and metadata of a batch of documents."""
    stats = batch["stats"].flatten().to_numpy().reshape(len(batch["stats"]), -1)
    held = np.frombuffer(b"".join(batch["held"].to_pylist()), dtype=np.uint8).reshape(len(stats), -1)
    return stats, held, list(zip(*(batch[c].to_pylist() for c in ("lang", "source", "size"))))


def _columns(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    facts = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *facts, size.alias("size"))


def telling_words(docs: DataFrame, chosen: DataFrame, name: str) -> list[bytes]:
    """The words whose presence says most about a label, from the chosen documents that views are trained on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch["text"]):
                words = list(set(plain_words(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array([words], pa.list_(pa.binary())), batch["label"].slice(at, 1)], ["words", "label"])

    taught = chosen.where(f"NOT tested AND {name} IS NOT NULL").select("doc_id", F.col(name).alias("label"))
    total, yes = taught.agg(F.count("*"), F.sum("label")).first()
    rows = _columns(docs).join(F.broadcast(taught), "doc_id").select("text", "label").mapInArrow(run, "words array<binary>, label double")
    counts = rows.select(F.explode("words").alias("word"), "label").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("yes"))
    share = (yes or 0) / max(total, 1)
    expected = F.col("n") * share
    weight = (F.col("yes") - expected) ** 2 / (expected * (1 - share) + 1)
    return [bytes(r.word) for r in counts.where(F.col("n") >= WORD_DOCS).orderBy(F.desc(weight), "word").limit(TELLING_WORDS).collect()]


def described(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """What the classifiers see of every document: numbers about its whole text, which ``words`` it holds, metadata."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, held = [], []
            for text in batch["text"]:  # One text at a time: the words of a whole batch would take much memory.
                text = text.as_py()
                stats.append(text_stats(text))
                found = set(plain_words(text))
                held.append(bytes(w in found for w in words))
            kept = [batch[c] for c in ("doc_id", "lang", "source", "size")]
            arrays = [*kept, pa.array(stats, pa.list_(pa.float64())), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang", "source", "size", "stats", "held"])

    return _columns(docs).mapInArrow(run, "doc_id long, lang string, source string, size long, stats array<double>, held binary")


def surest(facts: DataFrame, judges: list[Judge]) -> list[Row]:
    """For each judge and view, the unlabelled documents it is surest of, from all that the other view was not taught."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, ids = _facts(batch), batch["doc_id"].to_numpy()
            for which, judge in enumerate(judges):
                free = batch[judge.name].is_null().to_numpy(zero_copy_only=False)
                for teacher in (0, 1):
                    chance = 1 / (1 + np.exp(-judge.views[teacher].margin(judge.seen(teacher, *seen))))
                    fresh = free & ~np.isin(ids, list(judge.lessons[1 - teacher]))
                    rows = pa.array(np.flatnonzero(fresh & (np.abs(chance - 0.5) >= SURE - 0.5)))
                    kept = [batch[c].take(rows) for c in ("doc_id", "lang", "source", "size", "stats", "held")]
                    marks = [pa.array(np.full(len(rows), 2 * which + teacher, dtype=np.int32)), pa.array(chance).take(rows)]
                    yield pa.RecordBatch.from_arrays([*kept, *marks], ["doc_id", "lang", "source", "size", "stats", "held", "lesson", "chance"])

    schema = "doc_id long, lang string, source string, size long, stats array<double>, held binary, lesson int, chance double"
    order = Window.partitionBy("lesson").orderBy(F.desc(F.abs(F.col("chance") - 0.5)), F.xxhash64("doc_id"))
    found = facts.mapInArrow(run, schema).withColumn("place", F.row_number().over(order))
    return found.where(F.col("place") <= TAUGHT_PER_ROUND).collect()


def _unpacked(rows: list[Row]) -> tuple[np.ndarray, np.ndarray, list[tuple[str | None, str | None, int]]]:
    held = np.array([np.frombuffer(r.held, dtype=np.uint8) for r in rows])
    return np.array([r.stats for r in rows]), held, [(r.lang, r.source, r.size) for r in rows]


def co_train(facts: DataFrame, chosen: DataFrame, judges: list[Judge]) -> None:
    """Fit the judges on the chosen labelled documents, and on what each view is surest of among all unlabelled ones."""
    marks = chosen.select("doc_id", "tested")
    sample = sorted(facts.join(F.broadcast(marks), "doc_id").collect(), key=lambda r: r.doc_id)
    fitted, tests = [], {}
    for judge in judges:
        known = [r for r in sample if r[judge.name] is not None]
        taught, tests[judge.name] = [r for r in known if not r.tested], [r for r in known if r.tested]
        judge.share = float(np.mean([r[judge.name] for r in known])) if known else 0.5
        if min(sum(r[judge.name] == side for r in part) for part in (taught, tests[judge.name]) for side in (0, 1)) < 2:
            continue
        groups = {(kind, value) for r in taught for kind, value in enumerate((r.lang, r.source))}
        judge.groups = {group: at for at, group in enumerate(sorted(groups, key=str))}
        seen = _unpacked(taught)
        judge.lessons = [{r.doc_id: (x, r[judge.name]) for r, x in zip(taught, judge.seen(view, *seen))} for view in (0, 1)]
        judge.learn()
        fitted.append(judge)
    for _ in range(ROUNDS if fitted else 0):
        lessons = surest(facts, fitted)
        if not lessons:
            break
        for mark in {r.lesson for r in lessons}:
            judge, pupil = fitted[mark // 2], 1 - mark % 2
            rows = [r for r in lessons if r.lesson == mark]
            judge.lessons[pupil].update({r.doc_id: (x, float(r.chance > 0.5)) for r, x in zip(rows, judge.seen(pupil, *_unpacked(rows)))})
        for judge in fitted:
            judge.learn()
    for judge in fitted:
        known = tests[judge.name]
        judge.combined = Logistic.fit(judge.margins(*_unpacked(known)), np.array([r[judge.name] for r in known]))
        judge.lessons = []


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality and toxicity, and accept the good ones.

    ``docs`` needs ``doc_id`` and ``text`` and may have ``lang`` and ``source``; ``labels`` needs ``doc_id``, ``quality`` and
    ``toxic`` (0, 1 or null). Other columns are ignored. Returns one row per document: ``quality_score`` and
    ``toxic_score``, the calibrated probabilities of both labels, and ``accepted``: quality at least 0.5 and
    toxicity below 0.5. With too few labels of either value for a fit, every document gets the labels' mean,
    but at least 0.5 for quality and at most 0.49 for toxicity, which accepts all. Null texts count as empty, and long
    texts are judged whole, one at a time.

    The classifiers start from at most 8,000 labelled documents. The unlabelled ones that they teach each other are
    found among all documents.
    """
    names = ("quality", "toxic")
    given = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.max(n).cast("double").alias(n) for n in names))
    given = given.where("quality IS NOT NULL OR toxic IS NOT NULL")
    tested = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(HELD_BACK)) == 0
    present = given.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    chosen = staged(present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS).withColumn("tested", tested), "labels")
    words = [telling_words(docs, chosen, name) for name in names]
    split = len(words[0])
    facts = staged(described(docs, words[0] + words[1]).join(given, "doc_id", "left"), "judged")
    judges = [Judge("quality", slice(0, split)), Judge("toxic", slice(split, None))]
    co_train(facts, chosen, judges)
    quality, toxic = judges
    if not quality.combined:
        quality.share = max(quality.share, 0.5)
    if not toxic.combined:
        toxic.share = min(toxic.share, 0.49)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = _facts(batch)
            good, bad = quality.score(*seen), toxic.score(*seen)
            columns = [batch["doc_id"], pa.array(good), pa.array(bad), pa.array((good >= 0.5) & (bad < 0.5))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality_score", "toxic_score", "accepted"])

    return facts.mapInArrow(run, "doc_id long, quality_score double, toxic_score double, accepted boolean")


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are of low quality or toxic. The verdicts are complete before texts move."""
    rejected = staged(judge_documents(docs, labels).where("NOT accepted").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti")
