"""Toxicity scores from a subsequence string kernel.

Two words are similar if they share triples of letters in the same order, the more so the
closer the letters stand: ``id.iot``, ``idxiot`` and ``i d i o t`` all stay near ``idiot``.
A support vector machine learns from labelled documents which words insult. It works on
the similarities to a few hundred landmark words (Nyström's method), so its decision is a
weighted sum of kernels, and that sum collapses into one weight for every letter triple.
Scoring a text takes one pass over its letters; the worst word gives the score.

Labels belong to documents, not words. Words that many toxic and no other documents hold
are the first insults. Once the machine is fitted to them, the word that looks worst in
each of the remaining toxic documents joins them, and the machine is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.texts import unused_name, utf8_chunks
from pledgeflow.sources.tables import read_table

#: Labelled documents to learn from, at most so many of each label.
SAMPLE_DOCS = 3000
LANDMARKS = 300
#: Harmless words to begin with: the commonest, and a fixed share of the others; those that look worst join them.
TRAINING_WORDS = 12_000
ROUNDS = 3
#: Insults from which disguised spellings are made for training.
DISGUISED = 40
#: A word is first taken for an insult if chance would keep it to toxic documents this rarely.
CHANCE = 0.005

#: Weight of a triple for every letter that its span is longer than three.
GAP_DECAY = 0.6
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_SYMBOLS = 32
#: Words whose similarities are worked out at once.
_BLOCK = 500

_SPACE = 255
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(97, 123)]] = _LETTERS[[*range(65, 91)]] = np.arange(1, 27)
for _digit, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _LETTERS[_digit] = _letter - 96
_LETTERS[0x80:0xC0] = 27 + np.arange(64) % 5  # second bytes of accented letters
_LETTERS[[*range(9, 14), 32]] = _SPACE


@dataclass
class LetterWords:
    """The words of a run of texts as letter codes; ``text`` is the text that each word is from."""

    codes: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.codes)))

    def spelled(self) -> list[bytes]:
        letters, ends = self.codes.astype(np.uint8).tobytes(), np.append(self.starts[1:], len(self.codes)).tolist()
        return [letters[start:end] for start, end in zip(self.starts.tolist(), ends, strict=True)]


def letter_words(content: np.ndarray, offsets: np.ndarray) -> LetterWords:
    """Words at white space, without punctuation; a run of single letters is one word."""
    codes = _LETTERS[content]
    breaks = (codes == _SPACE).astype(np.int32)
    np.add.at(breaks, offsets[:-1][offsets[:-1] < len(content)], 1)
    at = np.flatnonzero((codes > 0) & (codes < _SPACE))
    codes, word = codes[at].astype(np.int32), np.cumsum(breaks)[at]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    text = np.searchsorted(offsets, at[starts], "right") - 1
    single = np.diff(np.append(starts, len(codes))) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    return LetterWords(codes, starts[~joined], text[~joined])


def spelled_words(words: list[bytes]) -> LetterWords:
    lengths = np.array([len(word) for word in words], np.int64)
    codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    return LetterWords(codes, np.cumsum(lengths) - lengths, np.arange(len(words)))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector if no triple repeats."""
    squares = sum(GAP_DECAY ** (2 * (q - 2)) * np.maximum(lengths - q, 0) for _, q in _GAPS)
    return np.sqrt(np.maximum(squares, 1))


def kernel_sums(words: LetterWords, weights: np.ndarray) -> np.ndarray:
    """Each word's normalized features times ``weights``, one row for every letter triple."""
    codes, lengths = words.codes, words.lengths
    word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    sums = np.zeros((len(codes), *weights.shape[1:]), np.float32)
    for p, q in _GAPS:
        if len(codes) > q:
            triple = (codes[:-q] * _SYMBOLS + codes[p : p - q]) * _SYMBOLS + codes[q:]
            triple[word[q:] != word[:-q]] = 0  # no letter has code 0
            sums[:-q] += weights[triple] * np.float32(GAP_DECAY ** (q - 2))
    if not len(lengths):
        return sums
    norms = _norms(lengths)
    return np.add.reduceat(sums, words.starts, axis=0) / norms.reshape(-1, *[1] * (sums.ndim - 1))


def _features(words: list[bytes]) -> np.ndarray:
    """The normalized feature vectors of a few words, as columns."""
    out = np.zeros((_SYMBOLS**3, len(words)), np.float32)
    for column, word in enumerate(words):
        codes = np.frombuffer(word, np.uint8).astype(np.int64)
        for p, q in _GAPS:
            if len(codes) > q:
                np.add.at(out[:, column], (codes[:-q] * _SYMBOLS + codes[p : p - q]) * _SYMBOLS + codes[q:], GAP_DECAY ** (q - 2))
    out /= _norms(np.array([len(word) for word in words])).astype(np.float32)
    return out


def _fit_machine(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    size = features.shape[1] + 1
    solution = np.zeros(size)
    for _ in range(20):
        squares, target = penalty * np.eye(size), np.zeros(size)
        for at in range(0, len(features), _BLOCK):
            rows = slice(at, at + _BLOCK)
            x = np.column_stack([features[rows], np.ones(len(features[rows]))]).astype(float)
            active = signs[rows] * (x @ solution) < 1
            part = x[active] * weights[rows][active, None]
            squares += part.T @ x[active]
            target += part.T @ signs[rows][active]
        update = np.linalg.solve(squares, target)
        if np.abs(update - solution).max() < 1e-6:
            break
        solution = update
    return solution


@dataclass(frozen=True)
class ToxicityModel:
    """``triples`` weighs every letter triple; a text is toxic if a word's sum exceeds ``limit``."""

    triples: np.ndarray
    limit: float
    slope: float = 5.0

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest word value of each text; a text without words has the lowest possible."""
        parts = [np.empty(0)]
        for content, offsets in utf8_chunks(texts):
            words = letter_words(content, offsets)
            worst = np.full(len(offsets) - 1, self.limit - 2)
            np.maximum.at(worst, words.text, kernel_sums(words, self.triples))
            parts.append(worst)
        return np.concatenate(parts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.worst(texts) - self.limit)))


def _disguised(word: bytes) -> list[bytes]:
    """``word`` with one more letter between any two."""
    return [word[:i] + bytes([1 + (7 * i + sum(word)) % 26]) + word[i:] for i in range(1, len(word))]


def _machine(insults: dict[bytes, float], harmless: list[bytes]) -> tuple[np.ndarray, float]:
    """Fit words that insult (with their weights) against harmless ones; returns the triples' weights and the bias."""
    known = sorted(insults, key=lambda word: (-insults[word], word))
    landmarks = known[: LANDMARKS // 2] + harmless[: LANDMARKS // 2]
    # The commonest insults are also learnt in disguise.
    insults = {other: insults[word] / len(word) for word in known[:DISGUISED] for other in _disguised(word)} | insults
    bad = list(insults)
    basis = _features(landmarks)
    words = bad + harmless
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(float))
    kept = values > 1e-4 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = np.empty((len(words), whiten.shape[1]), np.float32)
    for at in range(0, len(words), _BLOCK):
        features[at : at + _BLOCK] = kernel_sums(spelled_words(words[at : at + _BLOCK]), basis) @ whiten
    signs = np.where(np.arange(len(words)) < len(bad), 1.0, -1.0)
    weights = np.append(np.sqrt([insults[word] for word in bad]), np.ones(len(harmless)))
    weights[: len(bad)] *= len(harmless) / weights[: len(bad)].sum() / 4
    *solution, bias = _fit_machine(features, signs, weights)
    return (basis @ (whiten @ solution)).astype(np.float32), bias


def distinct_words(text: Column) -> Column:
    """The different words of each whole text, as letter codes."""

    @F.arrow_udf("array<binary>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[set[bytes]] = []
            for content, offsets in utf8_chunks(texts):
                words = letter_words(content, offsets)
                sets: list[set[bytes]] = [set() for _ in offsets[1:]]
                for at, word in zip(words.text.tolist(), words.spelled(), strict=True):
                    sets[at].add(word)
                found.extend(sets)
            yield pa.array(map(sorted, found), pa.list_(pa.binary()))

    return find(text)


def train(texts: pa.ListArray, toxic: np.ndarray, clean_weight: float = 1.0) -> ToxicityModel:
    """Fit on the different words of labelled texts: two thirds teach the words, one third sets the limit.

    ``clean_weight`` is the number of documents that each clean text stands for, relative
    to toxic ones.
    """
    teach = np.arange(len(texts)) % 3 > 0
    coded = texts.flatten().dictionary_encode()
    known = coded.dictionary.to_pylist()
    # Entries are pairs of a teaching text and one of its different words, each word as its number.
    word, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    usable = np.array([3 <= len(w) <= 40 for w in known], bool)
    entries = teach[text] & usable[word] if len(word) else np.zeros(0, bool)
    word, text = word[entries], text[entries]
    good, bad = (np.bincount(word[toxic[text] == kind], minlength=len(known)) for kind in (False, True))
    # At first an insult is a word that several toxic documents hold and no other.
    share = toxic[teach].mean() if teach.any() else 0
    enough = np.log(CHANCE) / np.log(max(share, 1e-3)) if 0 < share < 1 else 1
    suspect = (good == 0) & (bad > 0)
    value = np.where(suspect, bad - enough, -np.inf)
    evident = np.flatnonzero(value >= 0)
    clean = np.array(sorted(np.flatnonzero(good).tolist(), key=lambda w: (-good[w], known[w])), np.int64)
    rare = clean[TRAINING_WORDS // 2 :]
    harmless = [known[w] for w in (*clean[: TRAINING_WORDS // 2], *rare[:: max(1, 2 * len(rare) // TRAINING_WORDS)])]
    doubtful = suspect[word] & toxic[text]
    plain = np.setdiff1d(text[doubtful], text[np.isin(word, evident)])
    triples = np.zeros(_SYMBOLS**3, np.float32)
    for _ in range(ROUNDS):
        insults = {known[w]: float(bad[w]) for w in evident}
        # The word that looks worst in each toxic text without an evident insult.
        options = np.flatnonzero(doubtful & np.isin(text, plain) & (value[word] >= 0))
        worst_first = sorted(options.tolist(), key=lambda e: (text[e], value[word[e]], known[word[e]]), reverse=True)
        for entry in {int(text[e]): e for e in reversed(worst_first)}.values():
            insults[known[word[entry]]] = insults.get(known[word[entry]], 0) + 1
        if not insults or not harmless:
            break
        triples, bias = _machine(insults, harmless)
        for at in range(0, len(known), 10 * _BLOCK):
            part = np.flatnonzero(usable[at : at + 10 * _BLOCK]) + at
            value[part] = kernel_sums(spelled_words([known[w] for w in part]), triples) + bias
        # Harmless words that look worst join the next round.
        worst = [known[w] for w in clean[np.lexsort((np.arange(len(clean)), -value[clean]))[: LANDMARKS // 2]]]
        harmless = list(dict.fromkeys(worst + harmless))
    others = (spelled_words(texts[text].as_py()) for text in np.flatnonzero(~teach).tolist())
    worst = np.array([kernel_sums(words, triples).max(initial=-2) for words in others])
    return ToxicityModel(triples, _best_limit(worst, toxic[~teach], clean_weight))


def _best_limit(worst: np.ndarray, toxic: np.ndarray, clean_weight: float) -> float:
    """The limit of highest F1, halfway between neighbouring values."""
    order = np.argsort(-worst, kind="stable")
    hits = np.cumsum(toxic[order])
    if not len(worst) or not hits[-1]:
        return 1.0
    alarms = np.cumsum(~toxic[order]) * clean_weight
    at = int(np.argmax(2 * hits / (hits + alarms + hits[-1])))
    return float(worst[order[at]] + worst[order[min(at + 1, len(worst) - 1)]]) / 2


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    A fixed sample of at most ``SAMPLE_DOCS`` rows of each label is used. Their texts are
    read whole, in tasks; only their different words are gathered. Rows with a null label
    or id teach nothing. Without toxic examples every text scores low.
    """
    known = labels.where(~held_out(F.col(id_column)) & F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("id"), "toxic").distinct()
    order = F.xxhash64("id"), "id"
    sample = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_DOCS).union(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_DOCS))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = texts.join(F.broadcast(sample), "id").select("id", distinct_words(F.col("text")).alias("words"), "toxic")
    rows = words.orderBy(*order).select("words", "toxic").limit(4 * SAMPLE_DOCS).toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(_SYMBOLS**3, np.float32), 1.0)
    each = {row["toxic"]: max(1, row["count"] / SAMPLE_DOCS) for row in known.groupBy("toxic").count().collect()}
    return train(rows.column("words").combine_chunks(), rows.column("toxic").to_numpy() == 1, each.get(0, 1) / each.get(1, 1))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """0 to 1, higher for texts that are likelier toxic; null and empty texts score low."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(texts), pa.float64())

    return score(text)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with their columns."""
    score = unused_name(docs, "toxicity")
    scored = docs.withColumn(score, toxicity_score(F.col("text"), fit_toxicity(docs, labels)))
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
