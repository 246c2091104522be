"""Quality rules as a short-circuit cascade, in SQL functions only.

Each rule rejects documents on measures of the text. On a small sample every
rule is timed and its rejections counted; the rules then run in the order of
rejections per second. A measure is only taken of documents that no earlier
rule has rejected, so few documents reach the dear ones. The order changes
the cost alone: a document is kept if no rule rejects it.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return. A null text counts as an empty one, which the
first rule rejects. Repeated rows are judged alike, one by one.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How each measure is taken: columns added one after another, the last of them the measure. "_text" and "_words" are
# given, both null once a rule has rejected the document. Steps that need a value twice stand apart, as each is then
# computed once and in generated code.
MEASURES = {
    "n_words": {"n_words": "cast(size(_words) AS bigint)"},
    "word_chars": {"word_chars": "cast(length(array_join(_words, '')) AS bigint)"},
    "n_symbols": {"n_symbols": "cast(regexp_count(_text, r'[#*$%&|<>]') AS bigint)"},
    "n_capitals": {"n_capitals": r"cast(regexp_count(_text, r'\p{Lu}') AS bigint)"},
    "n_lines": {"n_lines": r"cast(regexp_count(_text, r'\n') AS bigint) + 1"},
    "n_dup_lines": {
        "_lines": r"filter(split(_text, r'\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) AS bigint)",
    },
    # Windows of three words are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    "n_repeat_words": {
        "_second": "slice(_words, 2, size(_words))",
        "_third": "slice(_words, 3, size(_words))",
        "_hash": "transform(arrays_zip(_words, _second, _third), three -> xxhash64(three))",
        "_at": "sequence(0, size(_words))",
        "_sorted": "sort_array(arrays_zip(_hash, _at))",
        "_next": "slice(_sorted, 2, size(_sorted))",
        "_equal": "filter(arrays_zip(_sorted, _next), pair -> pair._sorted._hash = pair._next._hash)",
        "_starts": "sort_array(array_distinct(flatten(transform(_equal, pair -> array(pair._sorted._at, pair._next._at)))))",
        "n_repeat_words": """aggregate(_starts, named_struct('words', 0, 'last', -3),
            (seen, x) -> named_struct('words', seen.words + least(3, x - seen.last), 'last', x),
            seen -> cast(seen.words AS bigint))""",
    },
}


class Rule(NamedTuple):
    name: str
    measures: tuple[str, ...]
    rejects: str


# The first two are what every kept document must pass. The other thresholds follow published web-text filters;
# running prose stays far inside them.
RULES = (
    Rule("few_words", ("n_words",), "n_words < 50"),
    Rule("repeated_words", ("n_words", "n_repeat_words"), "n_repeat_words * 100 > n_words * 50"),
    Rule("symbols", ("n_words", "n_symbols"), "n_symbols * 10 > n_words"),
    Rule("repeated_lines", ("n_lines", "n_dup_lines"), "n_dup_lines * 2 > n_lines"),
    Rule("word_length", ("n_words", "word_chars"), "word_chars < n_words * 2 OR word_chars > n_words * 15"),
    Rule("capitals", ("word_chars", "n_capitals"), "n_capitals * 10 > word_chars * 3"),
)


def _measured(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add the named measures that ``rows`` lacks."""
    for name in names:
        if name not in rows.columns:
            for column, value in MEASURES[name].items():
                rows = rows.withColumn(column, F.expr(value))
            rows = rows.drop(*[column for column in MEASURES[name] if column != name])
    return rows


def _cascade(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``kept``, true where no rule rejects ``_text``."""
    rows = rows.withColumn("kept", F.lit(True))
    for rule in rules:
        rows = _measured(rows, rule.measures)
        rows = rows.withColumn("kept", F.col("kept") & ~F.coalesce(F.expr(rule.rejects), F.lit(False)))
        rows = rows.withColumns({name: F.when(F.col("kept"), F.col(name)) for name in ("_text", "_words")})
    return rows


def _with_words(docs: DataFrame, columns: list[str]) -> DataFrame:
    rows = docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    return rows.withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))


def order_by_yield(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 300) -> list[Rule]:
    """The rules by rejections per second, the best first, from up to ``sample_rows`` documents.

    ``limit`` at the top of a query reads partitions one after another and
    stops early, and one boolean per row comes back.
    """
    sample = _with_words(docs, [])
    yields = {}
    for rule in rules:
        flags = _cascade(sample, [rule]).select("kept").limit(sample_rows)
        began = time.perf_counter()
        rejected = sum(not row.kept for row in flags.collect())
        yields[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -yields[rule.name])


def judge_quality(docs: DataFrame, columns: list[str], rules: tuple[Rule, ...] = RULES,
                  report: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of every document and ``kept``: true if no rule rejects its text.

    ``report`` names measures to return as well, taken of every document;
    the rules then read them instead of measuring again.
    """
    ordered = order_by_yield(docs, rules)
    rows = _measured(_with_words(docs, columns), report)
    return _cascade(rows, ordered).select(*columns, *report, "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns, whatever their names.

    Spark moves a filter below the columns it reads and would repeat all
    measures there, each within the next. It leaves the filter above a column
    that is not deterministic, such as the row number here.
    """
    judged = judge_quality(docs.select(F.struct("*").alias("document"), "text"), ["document"])
    numbered = judged.withColumn("row", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("row") >= 0)).select("document.*")
