"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual spellings.  A linear-chain conditional random field finds others, such as
`ana (at) mail dot example` or phone numbers without a country code.  It labels every word of a text as one
of the kinds or as none, from the shapes of the word and of its neighbours, and is trained from a small table
of marked sentences.  What the patterns found always stays; the tagger only adds spans beside it.

Decoding is exact and costs little on plain text: a bound from running sums tells which words are surely "none"
on the best path, and the text falls apart there.  What lies between is decoded by Viterbi in NumPy, all pieces
of a batch at once.

Positions count characters, ends are exclusive.  A NULL or empty text has no spans.  Repeated rows have a row
each, whatever their doc_id; existing columns named `base` or `spans` are replaced.  No documents give no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lifebook.llm.personal_examples import MARKED
from lifebook.llm.textunits import small_batches, string_array
from lifebook.llm.training import descend

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, end, kind as a place in KINDS

# The usual spellings.  Digits and words are only tried from their start, so long runs cost no more than others.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def usual_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order."""
    found = [(a, b, 0) for a, b in emails(text)]
    found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip("0") or "0" for q in m[0].split(".")))]
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if len(m[0]) >= least:
                digits = NOT_DIGITS.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


# Words are divided by ASCII white space.
SPLIT = re.compile(r"[^ \t\n\r\x0b\x0c]+")
SIGNS = ["a", "9", "@", r"[.]", "[-_/]", r"[()\[\]]", ":", "[^ -~]"]
DIGIT_STEPS = np.array([1, 2, 3, 4, 5, 7, 10, 13, 17])


def shapes(words: pa.Array) -> pa.Array:
    """`(555)` has the shape `(999)`, `Ana,` the shape `a`: runs of letters are one, signs at the end are dropped."""
    trimmed = pc.utf8_rtrim(words, characters=".,;!?\"'|*#%$&")
    return pc.replace_substring_regex(pc.replace_substring_regex(trimmed, r"\pL+", "a"), "[0-9]", "9")


def plain_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, characters=".,;:!?\"'|"))


@dataclass
class Features:
    """Which features words have: their shape, the word itself if known, the kinds of signs, the number of digits."""
    shapes: pa.Array
    words: pa.Array

    def __post_init__(self):
        self.count = len(self.shapes) + len(self.words) + 2 ** len(SIGNS) + len(DIGIT_STEPS) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Four features of each word; unknown ones are number `count`, which has no weight."""
        number = lambda a: a.to_numpy(zero_copy_only=False).astype(np.int64)
        coded = shapes(words).dictionary_encode()
        every = coded.dictionary
        shape = number(pc.fill_null(pc.index_in(every, self.shapes), self.count))
        signs = sum(number(pc.match_substring_regex(every, s)) << k for k, s in enumerate(SIGNS)) + len(self.shapes) + len(self.words)
        digits = np.searchsorted(DIGIT_STEPS, number(pc.count_substring(every, "9")), side="right")
        by_shape = np.stack([shape, signs, digits + self.count - len(DIGIT_STEPS) - 1], axis=1)
        word = number(pc.fill_null(pc.index_in(plain_words(words), self.words), self.count - len(self.shapes))) + len(self.shapes)
        return np.column_stack([by_shape[number(coded.indices)], word])


@dataclass
class Tagger:
    features: Features
    weights: np.ndarray     # by place (word before, word itself, word after), feature and label; label 0 is none
    moves: np.ndarray       # from label to label

    def scores(self, words: pa.Array, first: np.ndarray) -> np.ndarray:
        """Score of every label for every word; `first` marks the words that begin a text."""
        coded = words.dictionary_encode()
        known, at = self.features.of(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False)
        before, own, after = (sum(w[ids] for ids in known.T)[at] for w in self.weights)
        starts = np.flatnonzero(first[1:])
        before[starts], after[starts + 1] = 0, 0
        own[1:] += before[:-1]
        own[:-1] += after[1:]
        return own

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Words that the best path may give a label; all others are surely "none".

        Giving labels to a run of words gains at most the sum over its words of `gain`, less `cost`, over leaving
        it without.  So a word counts only if some run around it gains more than it costs.
        """
        moves = self.moves - self.moves[0, 0]
        inside = moves[1:, 1:].max()
        gain, cost = scores[:, 1:].max(axis=1) - scores[:, 0] + inside, inside - moves[0, 1:].max() - moves[1:, 0].max()
        total = np.append(0, np.cumsum(gain, dtype=np.float64))
        lowest_before = np.minimum.accumulate(total)[:-1]
        highest_after = np.maximum.accumulate(total[::-1])[::-1][1:]
        return highest_after - lowest_before >= cost - 1e-6

    def decode(self, words: pa.Array, first: np.ndarray) -> np.ndarray:
        """The best label of every word."""
        labels = np.zeros(len(words), np.int8)
        if not len(words):
            return labels
        scores, moves = self.scores(words, first), self.moves
        open_ = self.undecided(scores)
        begins = open_ & (np.append(True, ~open_[:-1]) | first)
        starts = np.flatnonzero(begins)
        if not len(starts):
            return labels
        sizes = np.add.reduceat(open_.astype(np.int64), starts)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        # Pieces are sorted by length, so those still going are always the first ones.
        best, back = moves[0] + scores[starts], []
        for step in range(1, sizes[0]):
            going = np.searchsorted(-sizes, -step, side="left")
            ways = best[:going, :, None] + moves[None]
            back.append(ways.argmax(axis=1))
            best[:going] = ways.max(axis=1) + scores[starts[:going] + step]
        label = (best + moves[:, 0]).argmax(axis=1)
        for step in range(sizes[0] - 1, -1, -1):
            going = np.searchsorted(-sizes, -step, side="left")
            labels[starts[:going] + step] = label[:going]
            if step:
                label[:going] = back[step - 1][np.arange(going), label[:going]]
        return labels


def read_marks(marked: Sequence[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Words of each marked sentence and their labels: 0, or the kind's place in KINDS plus 1."""
    mark = re.compile(r"\[(%s) ((?:\[\w+\]|[^\[\]])+)\]" % "|".join(KINDS))
    words, labels = [], []
    for line in marked:
        text, spans, at = "", [], 0
        for m in mark.finditer(line):
            text += line[at:m.start()]
            spans.append((len(text), len(text) + len(m[2]), KINDS.index(m[1]) + 1))
            text, at = text + m[2], m.end()
        text += line[at:]
        found = list(SPLIT.finditer(text))
        words.append([m[0] for m in found])
        labels.append([next((k for a, b, k in spans if a < m.end() and m.start() < b), 0) for m in found])
    return words, labels


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def learn(marked: Sequence[str] = MARKED, steps: int = 150, decay: float = 0.1) -> Tagger:
    """Fit the random field to marked sentences by their likelihood."""
    words, labels = read_marks(marked)
    flat = pa.array([w for line in words for w in line], pa.string())
    plain = plain_words(flat)
    features = Features(pc.unique(shapes(flat)), pc.unique(plain.filter(pc.invert(pc.match_substring_regex(plain, "[0-9]")))))
    count, sizes = len(KINDS) + 1, np.array([len(line) for line in words])
    # Sentences side by side, padded at the end; `where` holds the place of each word in that grid.
    rows, longest = np.repeat(np.arange(len(words)), sizes), sizes.max()
    columns = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    there = np.arange(longest) < sizes[:, None]
    own = features.of(flat)
    none = np.full_like(own, features.count)
    shifted = [np.where((columns > 0)[:, None], np.roll(own, 1, axis=0), none), own,
               np.where((columns < sizes[rows] - 1)[:, None], np.roll(own, -1, axis=0), none)]
    gold = np.zeros((len(words), longest), int)
    gold[rows, columns] = [k for line in labels for k in line]
    tagger = Tagger(features, np.zeros((3, features.count + 1, count)), np.zeros((count, count)))

    def gradients(_: int) -> list[np.ndarray]:
        moves = tagger.moves
        score = np.zeros((len(words), longest, count))
        score[rows, columns] = sum(w[ids].sum(axis=1) for w, ids in zip(tagger.weights, shifted))
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + moves[0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], _logsum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t], ahead[:, t - 1])
        behind[:, -1] = moves[:, 0]
        for t in range(longest - 2, -1, -1):
            onward = _logsum(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], onward, moves[:, 0])
        total = _logsum(ahead[:, -1] + moves[:, 0], 1)
        error = np.exp(ahead + behind - total[:, None, None]) - np.eye(count)[gold]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        pairs[np.arange(len(words))[:, None], np.arange(longest - 1), gold[:, :-1], gold[:, 1:]] -= 1
        by_move = pairs[there[:, 1:]].sum(axis=0)
        by_move[0] += error[:, 0].sum(axis=0)
        by_move[:, 0] += error[np.arange(len(words)), sizes - 1].sum(axis=0)
        by_weight = np.zeros_like(tagger.weights)
        for grad, ids in zip(by_weight, shifted):
            np.add.at(grad, ids, error[rows, columns][:, None, :])
        by_weight += decay * tagger.weights
        by_weight[:, features.count] = 0
        return [by_weight, by_move + decay * moves]

    descend([tagger.weights, tagger.moves], gradients, steps, 0.1)
    return tagger


# Least and most digits, and most words, of what the tagger may add, by kind; shorter or longer finds are mistakes.
DIGITS = {0: (0, 99), 1: (2, 32), 2: (13, 19), 3: (7, 15)}
MOST_WORDS = 8


def tagged_spans(text: str, labels: np.ndarray, taken: list[Span]) -> list[Span]:
    """Runs of words with one label as spans without the signs around them, where no `taken` span is."""
    found: list[list[int]] = []
    for m, k in zip(SPLIT.finditer(text), labels):
        if k:
            if found and found[-1][2] == k - 1 and found[-1][3]:
                found[-1][1] = m.end()
            else:
                found.append([m.start(), m.end(), k - 1, 1])
        elif found:
            found[-1][3] = 0
    spans = []
    for start, end, kind, _ in found:
        part = text[start:end]
        start += len(part) - len(part.lstrip(".,;:!?\"'|=<>"))
        end -= len(part) - len(part.rstrip(".,;:!?\"'|=<>*#%$&"))
        least, most = DIGITS[kind]
        if start >= end or len(part.split()) > MOST_WORDS:
            continue
        if least <= len(NOT_DIGITS.sub("", text[start:end])) <= most and not any(a < end and start < b for a, b, _ in taken):
            spans.append((start, end, kind))
    return spans


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `base`, the spans of the fixed patterns, and `spans`, those and the tagger's; each (kind, start, end), in order."""
    docs = docs.drop("base", "spans")
    columns, sent = docs.columns, docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = string_array(batch.column("text"))
            base: list[list[Span]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, "[@0-9]").to_numpy(zero_copy_only=False)):
                base[i] = usual_spans(texts[i].as_py())
            every = list(base)
            split = pc.ascii_split_whitespace(texts)
            words, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
            starts = np.append(0, ends[:-1]).astype(np.int64)
            first = np.zeros(len(words), bool)
            first[starts[starts < len(words)]] = True
            labels = sent.value.decode(words, first)
            for i in np.unique(np.searchsorted(ends, np.flatnonzero(labels), side="right")):
                own, text = labels[starts[i]:ends[i]], texts[int(i)].as_py()
                # White space before the first word gives an empty word in front.
                more = tagged_spans(text, own[1:] if not words[int(starts[i])].as_py() else own, base[i])
                every[i] = sorted(base[i] + more, key=lambda s: (s[0], s[2]))
            listed = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in row] for row in rows], pa.list_(span))
                      for rows in (base, every)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *listed], [*columns, "base", "spans"])

    kind = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("base", kind), StructField("spans", kind)]))
