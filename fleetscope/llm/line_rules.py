"""Clean documents line by line and reject those that lose too much text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetscope.llm.corpus import read_corpus

#: Part of a document's word characters that failing lines may hold; beyond it the document is rejected.
MAX_LOST_SHARE = 0.5
MIN_WORDS = 50

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Marks that divide the entries of menus and breadcrumb trails.
MENU_MARKS = ("|", "»", "›", "•", "·", ">")
#: Notices are short; a longer line that has one of their phrases is prose about it.
MAX_NOTICE_WORDS = 40
#: Words of a line that are looked at together for repetition, as any long text uses its words again.
STRETCH_WORDS = 60
#: Phrases of notices that sites repeat on every page.
NOTICE = re.compile(
    r"\b(all rights reserved|copyright ©|privacy policy|terms of (use|service)|cookie (policy|settings)|"
    r"uses? cookies|accept cookies|enable javascript|licensed under|released under the|lorem ipsum)\b",
    re.IGNORECASE,
)

RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def line_fails(line: str) -> bool:
    """Whether a line is decoration, a menu, a notice or the same word over and over."""
    words = line.split()
    if not words:
        return False
    n = len(words)
    marks = sum(line.count(s) for s in SYMBOLS) + line.count("!!") + line.count("??")
    if marks > 0.3 * n and marks > 2 or line.endswith(("...", "…")) and n < 5:
        return True
    if n >= 3 and line.isupper():
        return True
    if n >= 5 and sum(words.count(m) for m in MENU_MARKS) > 0.2 * n:
        return True
    if n >= 10 and 3 * sum(len(set(words[i : i + STRETCH_WORDS])) for i in range(0, n, STRETCH_WORDS)) < n:
        return True
    return n <= MAX_NOTICE_WORDS and NOTICE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that the text has more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    found, covered, end = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if found[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str | None, max_lost_share: float = MAX_LOST_SHARE) -> tuple:
    """The values of ``RESULT`` for one text."""
    if text is None:
        return 0, 0, 0, 0, 0, True, False, None
    words = text.encode().split()
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(SPACES)]
    word_chars = len(text) - sum(text.count(s) for s in SPACES)
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > 50 * len(words)

    good = [line for line in lines if not line_fails(line)]
    clean = text if len(good) == len(lines) else "\n".join(good)
    left = len(clean) - sum(clean.count(s) for s in SPACES)
    kept = not base_failed and word_chars - left <= max_lost_share * word_chars
    n_symbols = sum(text.count(s) for s in SYMBOLS)
    return len(words), word_chars, n_symbols, len(worded) - len(set(worded)), n_repeat, base_failed, kept, clean


def clean_by_line(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Apply line rules to every document, then judge what is left.

    Every row of ``docs`` returns with all its columns and those of ``RESULT``,
    which replace columns of the same names. ``clean_text`` has the lines that
    pass. ``kept`` is false for texts with fewer than 50 words, with over half
    of the words in repeated runs of three, or with over ``max_lost_share`` of
    their word characters in failing lines. A null text counts as no words and
    stays null.
    """
    carried = [f for f in docs.schema.fields if f.name not in RESULT.names]
    types = {"n_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "clean_text": pa.string()}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(text.as_py(), max_lost_share) for text in batch.column(batch.schema.names.index("text"))]
            values = zip(*judged) if judged else ((),) * len(RESULT)
            columns = [pa.array(v, types.get(n, pa.int64())) for n, v in zip(RESULT.names, values)]
            yield pa.record_batch([*batch.columns, *columns], names=[*batch.schema.names, *RESULT.names])

    return docs.select(*(f"`{f.name}`" for f in carried)).mapInArrow(of_batches, T.StructType([*carried, *RESULT.fields]))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return clean_by_line(read_corpus(spark, root, "documents", "doc_id", "text")).drop("text", "clean_text")
