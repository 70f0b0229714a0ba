"""Quality rules: statistics of each document, and boosted trees that judge them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from ambulo.llm.rows import map_texts
from ambulo.llm.toxicity import labelled_sample
from ambulo.llm.trees import BoostedTrees, fit_trees

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_distinct_words",
    "n_lines",
]
#: Inputs of the trees; more symbols, doubled lines or repeated words can only lower the quality.
INPUTS = ["words", "word_length", "symbols", "dup_lines", "repeats", "upper", "distinct", "line_words"]
MONOTONIC = {INPUTS.index("symbols"): -1, INPUTS.index("dup_lines"): -1, INPUTS.index("repeats"): -1}


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """How many words lie in a window of three that occurs at least twice."""
    if len(ids) < 4:
        return 0
    codes = ids[:-2]
    for part in (ids[1:-1], ids[2:]):
        if int(codes.max() + 1) * distinct >= 2**62:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * distinct + part
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    covered = np.zeros(len(ids) + 2, bool)
    for starts in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[starts + i] = True
    return int(covered.sum())


def statistics(text: str) -> tuple[int, ...]:
    """The numbers named by STATISTICS. Words are parted by ASCII white space only."""
    words = text.encode().split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids, len(numbers)),
        sum(map(bytes.isupper, words)),
        len(numbers),
        len(lines),
    )


def tree_inputs(numbers: np.ndarray) -> np.ndarray:
    """The statistics as rates that compare short and long texts, in the order of INPUTS."""
    words, chars, symbols, dup_lines, repeats, upper, distinct, lines = numbers.reshape(-1, len(STATISTICS)).T
    some, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    rates = [chars / some, symbols / some, dup_lines / some_lines, repeats / some, upper / some, distinct / some]
    return np.stack([words, *rates, words / some_lines], axis=1)


def train_quality(docs: DataFrame, labels: DataFrame, most_good: int = 8000, most_bad: int = 4000) -> BoostedTrees:
    """Trees from ``labels`` (``doc_id``, ``quality``), fitted on at most so many texts; without any, all are good.

    The texts' statistics are taken in the tasks; the driver fits the trees on those alone.
    """

    def make() -> Callable[[list[str]], tuple]:
        return lambda texts: tuple(np.array([statistics(text) for text in texts], np.int64).reshape(-1, len(STATISTICS)).T.tolist())

    sample = labelled_sample(docs, labels, "quality", {1: most_good, 0: most_bad})
    counted = map_texts(sample, make, [StructField(name, LongType()) for name in STATISTICS], "label", "text")
    rows = np.array(sorted(map(tuple, counted.collect())) or [(1, *statistics(""))], float)
    return fit_trees(tree_inputs(rows[:, 1:]), rows[:, 0], MONOTONIC)


def judge_quality(
    docs: DataFrame,
    model: BoostedTrees,
    least: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, the statistics of each whole text, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Texts of under 50 words, or with over half of their words in repeated
    windows, fail at once; null and empty texts are among them. Others are kept
    if their quality reaches ``least``.
    """

    def make() -> Callable[[list[str]], tuple]:
        def work(texts: list[str]) -> tuple:
            numbers = np.array([statistics(text) for text in texts], np.int64).reshape(-1, len(STATISTICS))
            return (*numbers.T.tolist(), model.probability(tree_inputs(numbers.astype(float))).tolist())

        return work

    fields = [*(StructField(name, LongType()) for name in STATISTICS), StructField("quality", DoubleType())]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = map_texts(docs, make, fields, id_column, text_column).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
