"""Toxicity of texts, judged clause by clause with a weighted pattern grammar.

Word lists turn each word of a clause into a symbol: insult, threat, target,
negation, reported speech or other. Three finite-state transducers read the symbols
in turn, each taking what the one before it wrote:

* the first marks insults and threats that a negation covers;
* the second marks those inside reported speech;
* the third notes whether a clause addresses someone, and writes the kind of clause.

They are composed into one table, so a clause costs one look-up for each word. A
text's score is a logistic function of its clauses of each kind. The weights of the
kinds are learned from labelled texts, and so are the beginnings of insults that the
word lists lack; a beginning stands for all inflected forms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ordernest.llm.wordhash import text_chunks
from ordernest.session import stored
from ordernest.sources.tables import read_table

# What a word, or a mark between words, can be.
OTHER, INSULT, DOUBTFUL, THREAT, TARGET, NEGATION, REPORT, NEGATED, REPORTED, COMMA, END = range(11)
GRAVE = {INSULT, DOUBTFUL, THREAT}

# English, German, French and Spanish words of each kind, without apostrophes.
WORDS = {
    INSULT: """idiot idiots idiotic stupid moron morons moronic imbecile dumb dumbass fool fools loser losers clown clowns scum
        scumbag trash garbage filth vermin pathetic worthless disgusting despicable ugly coward cretin jerk bastard bitch asshole
        whore dummkopf trottel arschloch abschaum schwachkopf versager widerlich wertlos erbärmlich dumm
        imbécile crétin connard salaud salope ordure minable débile pourriture
        idiota imbécil estúpido estúpida cabrón basura asqueroso asquerosa inútil payaso""".split(),
    THREAT: """kill murder shoot stab strangle hurt beat destroy burn hang
        töten umbringen erschießen schlagen tuer frapper détruire matar golpear destruir""".split(),
    TARGET: """you your youre yours yourself u he she they them him her these those
        du dich dir dein deine ihr euch sie tu te toi ton ta vous votre ils elles tú ti tus usted ustedes ellos""".split(),
    NEGATION: """not no never isnt arent wasnt dont doesnt didnt wont cant nobody nothing without
        nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún ninguna""".split(),
    REPORT: """said says say called calls wrote writes claimed claims quoted quote reported alleged according
        sagte sagt nannte schrieb behauptete laut dit disait écrit selon appelé dijo dice escribió según llamó""".split(),
}
# Words after a negation that it still covers.
NEGATED_WORDS = 3

# Kinds of clauses, and their weights before anything is learned.
CLAUSES = {"negated": 0.2, "reported": 0.4, "threat": 0.4, "doubtful": 0.5, "insult": 1.5, "aimed_insult": 2.5, "aimed_threat": 2.5}
BASE_WEIGHT = -3.0
# More clauses of one kind than this make no difference.
MOST_CLAUSES = 4
# How strongly the weights are held to those above, in labelled texts.
PRIOR_TEXTS = 1.0

# The sample that is learned from: texts with each label, at most.
SAMPLE_TEXTS = 10_000
# Beginnings of words, in letters, that can be learned as insults. This many toxic texts must
# hold one. It is doubtful unless nearly all texts that hold it are toxic.
BEGINNINGS = range(4, 9)
LEAST_TEXTS = 10
DOUBTFUL_PRECISION, INSULT_PRECISION = 0.4, 0.9
LEARNED_BEGINNINGS = 5000
# Distinct words whose symbols a task remembers.
HELD_WORDS = 200_000

# Scores from here on are predicted to be toxic.
THRESHOLD = 0.3


def negation(left: int, symbol: int) -> tuple[int, int]:
    """The state counts the words that a negation still covers."""
    if symbol == NEGATION:
        return NEGATED_WORDS, OTHER
    if symbol in (COMMA, END):
        return 0, symbol
    return max(left - 1, 0), NEGATED if left and symbol in GRAVE else symbol


def reported_speech(inside: int, symbol: int) -> tuple[int, int]:
    """The state tells whether someone's words are reported, up to the end of the sentence."""
    if symbol == END:
        return 0, symbol
    return int(inside or symbol == REPORT), REPORTED if inside and symbol in GRAVE else symbol


def clause_kind(state: int, symbol: int) -> tuple[int, int]:
    """The state holds whether the clause has a target, and its gravest word so far.
    At the end of a clause its kind is written, from 1 in the order of ``CLAUSES``; else 0."""
    gravity = [OTHER, NEGATED, REPORTED, THREAT, DOUBTFUL, INSULT]
    aimed, worst = divmod(state, len(gravity))
    if symbol in (COMMA, END):
        return 0, {THREAT: 7, INSULT: 6}.get(gravity[worst], worst) if aimed else worst
    if symbol in gravity:
        worst = max(worst, gravity.index(symbol))
    return (aimed or int(symbol == TARGET)) * len(gravity) + worst, 0


def compose(*machines: Callable[[int, int], tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """One transducer that passes each symbol through all ``machines`` in turn, as a table
    ``[state][symbol] -> (state, output)``. All start in state 0, as does the result."""
    states = {(0,) * len(machines): 0}
    table = []
    for state in (queue := list(states)):
        row = []
        for symbol in range(END + 1):
            after = []
            for machine, at in zip(machines, state):
                at, symbol = machine(at, symbol)
                after.append(at)
            if tuple(after) not in states:
                states[tuple(after)] = len(states)
                queue.append(tuple(after))
            row.append((states[tuple(after)], symbol))
        table.append(row)
    return table


_MARKS = {**dict.fromkeys(b".!?;\n\r", b"."), **dict.fromkeys(b',:()"', b",")}
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else _MARKS.get(c, b" ")[0] for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case, with ``,`` between clauses and ``.`` between sentences."""
    text = text.decode("utf-8", "replace").lower().encode().translate(_WORD_BYTES, b"'")
    return text.replace(b",", b" , ").replace(b".", b" . ").split()


class Lexicon(dict):
    """The symbol of every word: from ``WORDS``, else from the longest known beginning."""

    def __init__(self, beginnings: dict[str, int]):
        self.beginnings = beginnings
        self.listed = {w.encode(): symbol for symbol, words in WORDS.items() for w in words} | {b",": COMMA, b".": END}
        super().__init__(self.listed)

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
            self.update(self.listed)
        text = word.decode()
        known = [self.beginnings[text[:n]] for n in reversed(BEGINNINGS) if text[:n] in self.beginnings]
        self[word] = known[0] if known else OTHER
        return self[word]


class Grammar:
    def __init__(self, beginnings: dict[str, int] | None = None):
        self.table = compose(negation, reported_speech, clause_kind)
        self.lexicon = Lexicon(beginnings or {})

    def clauses(self, text: bytes) -> list[int]:
        """Clauses of each kind in the text, in the order of ``CLAUSES``."""
        counts = [0] * (len(CLAUSES) + 1)
        symbols = [self.lexicon[w] for w in split_words(text)]
        if not GRAVE.isdisjoint(symbols):
            state = 0
            for symbol in [*symbols, END]:
                state, kind = self.table[state][symbol]
                counts[kind] += 1
        return [min(n, MOST_CLAUSES) for n in counts[1:]]


def learned_beginnings(sample: DataFrame) -> dict[str, int]:
    """Beginnings of words that mostly toxic texts of ``sample`` (``text, toxic, weight``)
    hold, each ``INSULT`` or ``DOUBTFUL``: the most frequent ``LEARNED_BEGINNINGS`` of them."""

    def counted(held: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic, found in enumerate(held):
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                names=["beginning", "toxic", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for part, texts in text_chunks(batches, "text"):
            for toxic, text in zip(part.column("toxic").to_pylist(), texts):
                words = [w.decode() for w in set(split_words(text))]
                held[toxic].update({w[:n] for n in BEGINNINGS for w in words if len(w) >= n})
            if sum(map(len, held)) > HELD_WORDS:
                yield from counted(held)
                held = (Counter(), Counter())
        yield from counted(held)

    weights = sample.select("toxic", "weight").distinct()
    counts = sample.select("text", "toxic").mapInArrow(run, "beginning string, toxic int, n long").join(F.broadcast(weights), "toxic")
    texts = F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)
    found = counts.groupBy("beginning").agg(
        F.sum(texts).alias("texts"), (F.sum(texts * F.col("weight")) / F.sum(F.col("n") * F.col("weight"))).alias("precision"))
    found = found.where((F.col("texts") >= LEAST_TEXTS) & (F.col("precision") >= DOUBTFUL_PRECISION))
    rows = found.orderBy(F.desc("texts"), "beginning").limit(LEARNED_BEGINNINGS).collect()
    return {r["beginning"]: INSULT if r["precision"] >= INSULT_PRECISION else DOUBTFUL for r in rows}


def fit_weights(clauses: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Logistic weights of the clause kinds and, last, of every text: Newton's method on
    distinct rows of ``clauses``, each standing for a number of ``texts``."""
    prior = np.array([*CLAUSES.values(), BASE_WEIGHT])
    rows, weights = np.column_stack([clauses, np.ones(len(clauses))]), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (texts * (toxic - p)) - PRIOR_TEXTS * (weights - prior)
        curve = (rows * (texts * p * (1 - p))[:, None]).T @ rows + PRIOR_TEXTS * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic, weight``: at most ``SAMPLE_TEXTS`` texts with each label, chosen by a
    hash of their id; ``weight`` is the number of labelled ids that one of them stands for."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    totals = labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("total"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.withColumn("at", F.row_number().over(order)).where(F.col("at") <= SAMPLE_TEXTS)
    chosen = chosen.join(F.broadcast(totals), "toxic").select(
        "doc_id", "toxic", (F.col("total") / F.least("total", F.lit(SAMPLE_TEXTS))).alias("weight"))
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) with ``score``, the probability of the label toxic.

    ``labels`` (``doc_id, toxic``) tells which texts to learn from; a label other than 0
    and 1 is left out. Without labels the grammar's own weights hold. A text that is NULL,
    empty or without a matched clause gets the score of such texts. Repeated rows are scored
    once each, and other columns are ignored.
    """
    sample = stored(labelled_sample(docs, labels), "labelled")
    grammar = Grammar(learned_beginnings(sample))

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            found = pa.array([grammar.clauses(t) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("weight"), found], names=["toxic", "weight", "clauses"])

    rows = sample.mapInArrow(kinds, "toxic int, weight double, clauses array<int>").groupBy("clauses", "toxic").agg(
        F.sum("weight").alias("texts")).orderBy("clauses", "toxic").collect()
    clauses = np.array([r["clauses"] for r in rows], dtype=np.float64).reshape(len(rows), len(CLAUSES))
    weights = fit_weights(clauses, np.array([r["toxic"] for r in rows]), np.array([r["texts"] for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            logits = np.array([grammar.clauses(t) for t in texts]) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-logits)))], names=["doc_id", "score"])

    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


# Texts are held out by a checksum of their id, so a text's side never changes.
HELD_OUT_PARTS, HELD_OUT_PART = 4, 2


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every text in ``documents``, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == HELD_OUT_PART
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    found = score_toxicity(read_table(spark, source_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
