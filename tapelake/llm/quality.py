"""Quality rules whose limits follow the corpus: what is usual differs by language and source.

Every document is measured once.  Per language and source, the measures go into
quantile sketches: counts of values in buckets that grow by a fixed factor, so
a quantile is off by at most half that factor.  Sketches merge by adding
counts, which Spark does before it shuffles them; a source with few documents
is judged by the merged sketch of its language, a rare language by that of the
whole corpus.  A document fails if it lies far outside the usual range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, join_hashes, mix, split_lines, split_words, window_hashes

#: Ratio of neighbouring bucket borders in a sketch.
GROWTH = 1.02
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Measures whose range is learnt: a ratio of two counts, and how far beyond the usual range it may always lie.
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.3),
    "symbols": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _sums(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many flags are set in each range between neighbouring borders."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][borders])


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return join_hashes(mix(text.astype(np.uint64)), hashes)


def _repeated_words(found, size: int) -> np.ndarray:
    """Which words belong to a run of ``size`` words that occurs more than once in its text."""
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    whole = np.flatnonzero(found.left_in_text() >= size)
    if len(whole):
        runs = _in_text(window_hashes(found.hashes, size)[whole], found.text_of_word()[whole])
        _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = whole[times[run] > 1]
        covered[starts] += 1
        covered[starts + size] -= 1
    return np.cumsum(covered[:-1]) > 0


def measure_texts(docs: DataFrame, run: int = 5, keep_text: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``, ``text`` only with ``keep_text``) and counts of each whole text.

    Words end at blanks.  ``word_chars`` counts the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those that equal an earlier one and ``n_repeat_words`` the
    words in runs of ``run`` words that occur twice or more in the text.  All
    are 0 for null and empty texts.
    """

    def measure(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), BLANKS)
            lines = split_lines(found)
            letters = ~BLANKS[found.data] & ((found.data & 0xC0) != 0x80)
            first_lines = np.unique(_in_text(lines.hashes, lines.text_of_word()), return_index=True)[1]
            repeats = np.ones(len(lines.hashes), bool)
            repeats[first_lines] = False
            counts = [found.counts(), _sums(letters, found.offsets), _sums(_SYMBOLS[found.data], found.offsets), lines.counts(), _sums(repeats, lines.first), _sums(_repeated_words(found, run), found.first)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, pa.int64()) for c in counts)], names=["row", *COUNTS])

    others = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, measure, StructType([rows.schema["row"], *(StructField(c, LongType()) for c in COUNTS)]))


def _values() -> Column:
    return F.array(*[F.struct(F.lit(name).alias("measure"), (F.col(count) / F.col(of)).alias("value")) for name, (count, of, _) in MEASURES.items()])


def sketch(measured: DataFrame, keys: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Quantile sketches: how many documents of each key have a measure in each bucket (``measure, bucket, n``).

    Texts without words are left out.  Sketches of several tables or keys merge by adding ``n``.
    """
    names = [F.col(f"row.`{k}`").alias(k) for k in keys]
    rows = measured.where("n_words > 0").select(*names, F.explode(_values()).alias("m")).select(*keys, "m.*")
    bucket = F.when(F.col("value") > 1e-9, F.ceil(F.ln("value") / math.log(GROWTH)).cast("int"))
    return rows.groupBy(*keys, "measure", bucket.alias("bucket")).agg(F.count("*").alias("n"))


def quantiles(sketches: DataFrame, keys: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """``keys, measure, docs`` and ``q``, the value of each share in the merged sketches of ``keys``."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    part = Window.partitionBy(*keys, "measure")
    upto = part.orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("bucket")) * (2 / (1 + GROWTH)), F.lit(0.0))
    ranked = merged.select(*keys, "measure", value.alias("value"), F.sum("n").over(upto).alias("upto"), F.sum("n").over(part).alias("docs"))
    found = [F.min(F.when(F.col("upto") >= share * F.col("docs"), F.col("value"))) for share in shares]
    return ranked.groupBy(*keys, "measure", "docs").agg(F.array(*found).alias("q"))


def usual_ranges(sketches: DataFrame, keys: Sequence[str] = ("lang", "source"), spread: float = 4.0, least_docs: int = 100) -> DataFrame:
    """``keys`` and ``ranges``: per measure the middle half of the documents (``low, high``) and the ``slack`` around it.

    The slack is ``spread`` times the width of the middle half, or the least
    slack of the measure.  With fewer than ``least_docs`` documents a
    combination of keys takes the range of its keys but the last, and so on;
    a corpus of fewer documents has no ranges.
    """
    sketches = stage(sketches)
    found = sketches.select(*keys, "measure").distinct()
    choices = []
    for level in range(len(keys), -1, -1):
        own = quantiles(sketches, keys[:level], (0.25, 0.75)).where(F.col("docs") >= least_docs)
        names = [F.col(k).alias(f"key_{i}") for i, k in enumerate(keys[:level])]
        own = own.select(*names, F.col("measure").alias("of"), F.col("q").alias(f"q_{level}"))
        same = F.col("measure") == F.col("of")
        for i, k in enumerate(keys[:level]):
            same &= F.col(k).eqNullSafe(F.col(f"key_{i}"))
        found = found.join(own, same, "left").drop("of", *[f"key_{i}" for i in range(level)])
        choices.append(F.col(f"q_{level}"))
    q = F.coalesce(*choices)
    least = F.create_map(*[F.lit(x) for name, (_, _, slack) in MEASURES.items() for x in (name, slack)])
    slack = F.greatest(spread * (q[1] - q[0]), least[F.col("measure")])
    one = F.struct(F.col("measure"), F.struct(q[0].alias("low"), q[1].alias("high"), slack.alias("slack")))
    return stage(found.where(q.isNotNull()).groupBy(*keys).agg(F.map_from_entries(F.collect_list(one)).alias("ranges")))


def judge_texts(measured: DataFrame, ranges: DataFrame, keys: Sequence[str] = ("lang", "source"), steady_words: int = 100) -> DataFrame:
    """``measured`` with ``outside``, the names of the measures that lie outside their range.

    Measures of texts under ``steady_words`` words vary more, so their slack
    grows with the root of what is missing.  Texts without words, and keys
    without ranges, have nothing outside.
    """
    names = [F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]
    same = F.lit(True)
    for i, k in enumerate(keys):
        same &= F.col(f"row.`{k}`").eqNullSafe(F.col(f"key_{i}"))
    wider = F.sqrt(F.greatest(F.lit(1.0), steady_words / F.col("n_words")))

    def far(m: Column) -> Column:
        r = F.col("ranges")[m["measure"]]
        return (m["value"] > r["high"] + r["slack"] * wider) | (m["value"] < r["low"] - r["slack"] * wider)

    outside = F.when(F.col("n_words") > 0, F.transform(F.filter(_values(), far), lambda m: m["measure"]))
    joined = measured.join(ranges.select(*names, "ranges"), same, "left")
    return joined.select(*measured.columns, F.coalesce(outside, F.array().cast("array<string>")).alias("outside"))


def remove_unusual(docs: DataFrame, keys: Sequence[str] = ("lang", "source"), **options) -> DataFrame:
    """``docs`` without documents that have a measure outside the usual range of their ``keys``."""
    ranges = usual_ranges(sketch(measure_texts(docs), keys), keys, **options)
    kept = judge_texts(measure_texts(docs, keep_text=True), ranges, keys).where(F.size("outside") == 0)
    return kept.select("row.*")
