"""Quality rules: base counts of a text, and how far its characters and common words are from its language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import mix, shingle_hashes, slices, word_hashes

#: Words are told apart by this many bits of their hash when they are counted for a language.
WORD_BITS = 16
WHITE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: The class of a character by the first byte of its UTF-8 form; the last class holds the bytes that start none.
CLASSES = ("vowel", "consonant", "upper", "digit", "space", "sentence mark", "symbol", "accented letter",
           "other script", "emoji", "continuation")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = pa.struct([(name, pa.int64()) for name in COUNTS] +
                      [("language", pa.string()), ("class_distance", pa.float64()), ("word_distance", pa.float64())])
_MEASURED_DDL = ("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) +
                 ", language: string, class_distance: double, word_distance: double>")


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("symbol"))
    for first, last, name in ((ord("a"), ord("z"), "consonant"), (ord("A"), ord("Z"), "upper"), (ord("0"), ord("9"), "digit"),
                              (0x80, 0xBF, "continuation"), (0xC3, 0xC9, "accented letter"), (0xCA, 0xEF, "other script"),
                              (0xE2, 0xE2, "symbol"), (0xF0, 0xFF, "emoji")):
        table[first:last + 1] = CLASSES.index(name)
    for letters, name in ((b"aeiou", "vowel"), (WHITE.encode(), "space"), (b".,;:?!'\"()-", "sentence mark")):
        table[list(letters)] = CLASSES.index(name)
    return table


_CLASS_OF = _class_table()
_N_CLASSES = len(CLASSES) - 1
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass
class LanguageReferences:
    """Per language, the shares of its character classes, and of its common words with one last share for all others."""

    languages: list[str]
    classes: list[np.ndarray]
    words: list[tuple[np.ndarray, np.ndarray]]


def language_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", common: float = 1 / 500,
                        least_words: int = 10_000) -> LanguageReferences:
    """Character and word shares of every language, over all texts labelled with it.

    Each task adds up its texts and sends one row per language and counted
    value, so a hot language weighs no more than others. A word is common if it
    makes up at least ``common`` of its language's words, which bounds their number.
    Languages with fewer than ``least_words`` words give no reference; texts
    without a language count for none.
    """
    counted = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"),
                                                            F.col(text_col).alias("text")).mapInArrow(
        _tally, "lang string, kind int, value int, n bigint").groupBy("lang", "kind", "value").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    shares = counted.join(totals, ["lang", "kind"]).where(
        (F.col("kind") == 0) | (F.col("total") >= least_words) & (F.col("n") >= common * F.col("total")))
    found: dict[str, tuple[dict, dict]] = {}
    for row in shares.select("lang", "kind", "value", (F.col("n") / F.col("total")).alias("share")).collect():
        found.setdefault(row.lang, ({}, {}))[row.kind][row.value] = row.share
    out = LanguageReferences([], [], [])
    for lang, (classes, words) in sorted(found.items()):
        if words:
            values = np.array(sorted(words))
            share = np.array([words[v] for v in values])
            out.languages.append(lang)
            out.classes.append(np.array([classes.get(k, 0.0) for k in range(_N_CLASSES)]))
            out.words.append((values, np.append(share, max(0.0, 1 - share.sum()))))
    return out


def measure_texts(references: LanguageReferences):
    """An Arrow UDF from a text to its base counts, its nearest language and the distances from that.

    Distances are Jensen-Shannon distances (0 to 1). The nearest language is the
    one whose common words are nearest, ties to the first by name. Null texts count as empty. Without
    a word or without any reference, language and distances are null.
    """
    lookups = []
    for values, _ in references.words:
        lookup = np.full(1 << WORD_BITS, len(values))
        lookup[values] = np.arange(len(values))
        lookups.append(lookup)

    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for first, end, data, offsets in slices(texts):
            rows = end - first
            words, at = word_hashes(data, offsets)
            number = np.diff(at)
            counts = [number, *_character_counts(data, offsets), _repeated_lines(texts.slice(first, rows)),
                      _repeated_words(words, at)]
            near, of_classes, of_words = np.zeros(rows, int), np.full(rows, np.inf), np.full(rows, np.inf)
            classes = _histograms(_CLASS_OF[data], offsets, len(CLASSES))[:, :_N_CLASSES]
            for k, (_, share) in enumerate(references.words):
                away = jensen_shannon(_histograms(lookups[k][_bucket(words)], at, len(share)), share)
                nearer = away < of_words
                near[nearer], of_words[nearer] = k, away[nearer]
                of_classes[nearer] = jensen_shannon(classes[nearer], references.classes[k])
            without = (number == 0) | np.isinf(of_words)
            names = pa.array([*references.languages, None], pa.string()).take(pa.array(np.where(without, len(lookups), near)))
            parts.append(pa.StructArray.from_arrays(
                [*(pa.array(c, pa.int64()) for c in counts), names, pa.array(of_classes, mask=without),
                 pa.array(of_words, mask=without)], fields=list(_MEASURED)))
        return pa.concat_arrays(parts) if parts else pa.array([], _MEASURED)

    return F.arrow_udf(measured, _MEASURED_DDL)


def apply_distribution_rules(docs: DataFrame, references: LanguageReferences, id_col: str = "doc_id", text_col: str = "text",
                             most_class_distance: float = 0.3, most_word_distance: float = 0.25,
                             guard_words: int = 50) -> DataFrame:
    """Every document with its base counts, ``base_failed``, its distances and ``kept``.

    A text fails the base rules with fewer than 50 words, or when over half of its
    words lie in three-word runs that occur more than once in it. A text that passes is
    dropped when its characters or its common words are too far from those of the
    nearest language; with looser base rules, texts under ``guard_words`` words are
    too short for that and stay. Null and empty texts have no words and fail. Rows repeat as they come; other columns are not used.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance)
    measured = docs.select(F.col(id_col), measure_texts(references)(F.col(text_col)).alias("m")).select(id_col, "m.*")
    return measured.select(
        id_col, *COUNTS, base.alias("base_failed"),
        (~base & ~((F.col("n_words") >= guard_words) & F.coalesce(far, F.lit(False)))).alias("kept"),
        "language", "class_distance", "word_distance")


def jensen_shannon(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The distance (0 to 1) between each row of counts and the given shares; 1 for a row without counts.

    A short sample strays from its source by chance. What that adds on average, (bins - 1) / (8 ln 2 * sample
    size) to the squared distance, is taken off, so one limit suits texts of all lengths.
    """
    size = np.maximum(counts.sum(axis=1), 1)
    p = counts / size[:, None]
    middle = (p + share) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(share > 0, share * np.log2(share / middle), 0)
    chance = (np.count_nonzero(share) - 1) / (8 * np.log(2) * size)
    return np.where(counts.any(axis=1), np.sqrt(np.clip(parts.sum(axis=1) / 2 - chance, 0, 1)), 1.0)


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _histograms(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(row * width + values, minlength=(len(offsets) - 1) * width).reshape(-1, width)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (language, kind, value): kind 0 are character classes, kind 1 words by hash."""
    classes: dict[str, np.ndarray] = {}
    words: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for kind, tally in enumerate((classes, words)):
            for lang, counts in tally.items():
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array(np.full(len(some), kind), pa.int32()),
                     pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())], ["lang", "kind", "value", "n"])
            tally.clear()

    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        for first, end, data, offsets in slices(batch.column("text")):
            hashes, at = word_hashes(data, offsets)
            by_row, bucket = _CLASS_OF[data], _bucket(hashes)
            code = codes[first:end]
            of_byte, of_word = np.repeat(code, np.diff(offsets)), np.repeat(code, np.diff(at))
            for k in np.unique(code):
                for tally, found, size in ((classes, by_row[of_byte == k], len(CLASSES)), (words, bucket[of_word == k], 1 << WORD_BITS)):
                    counts = tally.setdefault(names[k], np.zeros(size, np.int64))
                    counts += np.bincount(found, minlength=size)
                classes[names[k]][_N_CLASSES:] = 0
            if len(words) > 100:
                yield from rows()
    yield from rows()


def _character_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the characters in words, and the symbols."""
    kind = _CLASS_OF[data]
    starts = (kind != CLASSES.index("space")) & (kind != CLASSES.index("continuation"))
    return tuple(np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (starts, _IS_SYMBOL[data]))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    out = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.to_pylist()):
        if text and "\n" in text:
            lines = [line for line in text.split("\n") if line.strip(WHITE)]
            out[k] = len(lines) - len(set(lines))
    return out


def _repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word runs that occur twice or more in it."""
    runs, row = shingle_hashes(words, at, 3)
    if not len(runs):
        return np.zeros(len(at) - 1, np.int64)
    keys = mix(runs ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order] = np.concatenate((same, [False])) | np.concatenate(([False], same))
    start = at[row] + np.arange(len(row)) - np.searchsorted(row, row)
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[start[again] + k] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[at])
