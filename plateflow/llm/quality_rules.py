"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one ratio of a text's form with a cutoff. For every language and rule, all cutoffs
of a fixed grid are tested on all labelled documents: a cutoff may be used only if an exact binomial
test shows that it rejects at most its share of good documents, at a level corrected for the number
of tests. Of the cutoffs that pass, the one that gains most is taken: bad documents found less good ones lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.scratch import saved
from plateflow.llm.words import chunks, column, split_words
from plateflow.sources.tables import read_source

#: At most this share of a stratum's good documents is rejected by all rules together...
FALSE_REJECTION = 0.05
#: ...with at least this confidence, for all strata at once.
CONFIDENCE = 0.95
#: Documents with fewer words, or with more repeated words in 100, fail in any case.
MIN_WORDS, MAX_REPEATED = 50, 50

#: Per rule, its ratio of two counts, and whether documents above or below the cutoff are rejected.
RULES = {
    "long words": ("word_chars", "n_words", 1), "short words": ("word_chars", "n_words", -1),
    "symbols": ("n_symbols", "n_words", 1), "repeated lines": ("n_dup_lines", "n_lines", 1),
    "repeated words": ("n_repeat_words", "n_words", 1), "capitals": ("n_capitals", "word_chars", 1),
    "words without letters": ("n_bare_words", "n_words", 1), "exclamations": ("n_exclamations", "n_words", 1),
}
#: Cutoffs tried: steps of half a character for word length, geometric steps for shares.
_LENGTHS = [k / 2 for k in range(2, 41)]
_SHARES = [2.0 ** (-k / 2) for k in range(17)]
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_bare_words", "n_exclamations")


def _dense(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1].astype(np.int64)


def _repeated_words(bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of three words found twice or more in that text."""
    texts = len(bounds) - 1
    row = np.repeat(np.arange(texts), np.diff(bounds))
    if len(codes) < 3:
        return np.zeros(texts, np.int64)
    width = int(codes.max()) + 1
    codes = codes.astype(np.int64)
    runs = _dense(_dense(codes[:-2] * width + codes[1:-1]) * width + codes[2:])  # numbered anew, so products stay small
    whole = np.flatnonzero(row[:-2] == row[2:])
    _, number, times = np.unique(runs[whole] * texts + row[whole], return_inverse=True, return_counts=True)
    first = whole[times[number] > 1]
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[first + k] = True
    return np.bincount(row[covered], minlength=texts)


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and how many of them equal an earlier one."""
    lines = pc.split_pattern(texts, "\n")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(False))
    written = lines.flatten().dictionary_encode()
    real = pc.match_substring_regex(written.dictionary, r"[^ \t-\r]").to_numpy(False)[written.indices.to_numpy(False)]
    row, codes = row[real], written.indices.to_numpy(False)[real].astype(np.int64)
    total = np.bincount(row, minlength=len(texts))
    distinct = np.unique(codes * len(texts) + row) % max(len(texts), 1)
    return total, total - np.bincount(distinct, minlength=len(texts))


def form_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The :data:`COUNTS` of each text, by name."""
    bounds, codes, written = split_words(texts, lower=False)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))

    def summed(values: pa.Array) -> np.ndarray:
        return np.bincount(row, values.to_numpy(False)[codes], minlength=len(texts)).astype(np.int64)

    lines, repeated_lines = _repeated_lines(texts)
    return dict(zip(COUNTS, (
        np.diff(bounds), summed(pc.utf8_length(written)), summed(pc.count_substring_regex(written, r"[#*$%&|<>]")),
        repeated_lines, _repeated_words(bounds, codes), lines, summed(pc.count_substring_regex(written, r"\p{Lu}")),
        summed(pc.invert(pc.match_substring_regex(written, r"\p{L}")).cast(pa.int64())),
        summed(pc.count_substring(written, "!")))))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        counts = form_counts(column(batch, "text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column(batch, "stratum"), *map(pa.array, counts.values())],
                                         ["doc_id", "stratum", *counts])


def binomial_tail(rejected: int, good: int, share: float) -> float:
    """Chance of ``rejected`` or fewer out of ``good`` when each is rejected with chance ``share``."""
    k = np.arange(1, rejected + 1)
    steps = np.log((good - k + 1) / k) + log(share) - log1p(-share)  # from the chance of k - 1 to that of k
    return min(1.0, float(np.exp(good * log1p(-share) + np.cumsum(np.append(0.0, steps))).sum()))


def cutoffs_of(rule: str) -> list[float]:
    """The rule's cutoffs, the strictest first: a text breaks the first few of them, or none."""
    part, _, side = RULES[rule]
    return sorted(_LENGTHS if part == "word_chars" else _SHARES, key=lambda c: c * side)


def choose_cutoffs(labelled: DataFrame, share: float = FALSE_REJECTION, confidence: float = CONFIDENCE) -> list[tuple]:
    """``(stratum, rule, cutoff)`` from ``labelled``, which has ``stratum, quality`` and the counts.

    With R rules, each may reject ``share / R`` of the good documents, so all together stay within
    ``share``. The level is divided by the number of cutoffs tested over all strata. A stratum with too few
    good documents for any proof gets no cutoff and keeps its documents.
    """
    def cutoffs_broken(rule: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cutoffs_of(rule))), lambda cutoff: _breaks(rule, cutoff)))

    broken = [F.struct(F.lit(rule).alias("rule"), cutoffs_broken(rule).alias("broken")) for rule in RULES]
    rows = (labelled.select("stratum", "quality", F.explode(F.array(*broken)).alias("test"))
            .groupBy("stratum", "test.rule", "quality", "test.broken").count().collect())
    # rejected[stratum, rule][quality, i]: labelled documents that the i-th cutoff rejects; all of them at -1
    rejected: dict[tuple, np.ndarray] = {}
    for stratum, rule, quality, broken_cutoffs, n in rows:
        table = rejected.setdefault((stratum, rule), np.zeros((2, len(cutoffs_of(rule)) + 1), np.int64))
        table[quality, :broken_cutoffs] += n
        table[quality, -1] += n
    level = (1 - confidence) / max(1, sum(table.shape[1] - 1 for table in rejected.values()))
    chosen = []
    for (stratum, rule), (bad, good) in sorted(rejected.items()):
        allowed = [i for i in range(len(bad) - 1)
                   if bad[i] > good[i] and good[i] <= good[-1] * share / len(RULES)
                   and binomial_tail(int(good[i]), int(good[-1]), share / len(RULES)) <= level]
        if allowed:  # the most bad documents found beyond good ones lost, then the cutoff furthest from normal texts
            chosen.append((stratum, rule, cutoffs_of(rule)[max(allowed, key=lambda i: (bad[i] - good[i], i))]))
    return chosen


def _breaks(rule: str, cutoff: Column) -> Column:
    part, whole, side = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1)) * side > cutoff * side


def apply_quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every row of ``documents(doc_id, text, <stratum>)`` with cutoffs tested on ``labels(doc_id, quality)``.

    Returns ``doc_id, stratum``, the :data:`COUNTS`, ``base_failed``, ``broken_rules`` (names, sorted) and
    ``kept``. Words are runs of characters other than ASCII white space; null and empty texts have none
    and fail. Null strata count as the empty one. Repeated rows are judged alike, and labels of unknown or
    null ids are ignored. Without labels only the base rules apply; an empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = saved(documents.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
                   .mapInArrow(_count_rows, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)),
                   "text-form")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    known = labels.select("doc_id", "quality").where("quality in (0, 1)")
    cutoffs = choose_cutoffs(counts.where(~base_failed).join(known, "doc_id"))
    limits = (documents.sparkSession.createDataFrame(cutoffs, "stratum string, rule string, cutoff double")
              .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    broken = [F.when(_breaks(rule, F.col("cutoffs")[rule]), rule) for rule in RULES]
    return (counts.join(F.broadcast(limits), "stratum", "left")
            .select("doc_id", "stratum", *COUNTS, base_failed.alias("base_failed"),
                    F.array_sort(F.array_compact(F.array(*broken))).alias("broken_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form counts and verdict of every document, with cutoffs proven per language."""
    judged = apply_quality_rules(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")
