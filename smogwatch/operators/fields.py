"""Splitting delimited text lines into fields, JVM-side.

Export comments are double-quoted only when they contain a comma, so a line
is split at commas outside double quotes and the quotes are then removed. A
field is a run of quoted chunks, runs of other characters, or stray quotes
(runs, not single characters, keep the regex recursion shallow on very long
comments). The
line is prefixed with one comma so every field match starts at a comma; no
match is empty, which keeps leading empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_PATTERN = ',((?:"[^"]*"|[^,"]+|")*)'


def split_fields(line: Column | str) -> Column:
    """Array of the fields of a comma-separated line, quotes removed.

    Lines without a double quote (nearly all) take a plain split; only
    quoted lines pay for the quote-aware regex.
    """
    c = F.col(line) if isinstance(line, str) else line
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(c, '"') > 0, F.transform(quoted, lambda f: F.regexp_replace(f, '"', ""))) \
            .otherwise(F.split(c, ",", -1))


def infer_field_types(fields: DataFrame, width: int, fields_col: str = "fields") -> DataFrame:
    """Narrowest type of each position over rows of exactly ``width`` fields.

    For positions 1..width: ``inferred_type`` is ``int`` when every trimmed
    non-empty value is a 32-bit integer, else ``double`` when every one is a
    decimal number (NaN is not), else ``string``; a position with no value is
    ``string``. ``non_empty`` counts the values and ``failing`` those that are
    not decimal numbers. One pass: cells are exploded and counted per
    position, and the counts combine map-side (at most ``width`` partial rows
    per task).
    """
    from smogwatch.functions.cleaning import is_decimal_text, parse_int

    good = fields.where(F.size(fields_col) == width)
    cells = good.select(F.posexplode(fields_col).alias("pos", "raw")).select(
        (F.col("pos") + 1).alias("position"), F.trim("raw").alias("v")).where(F.col("v") != "")
    per_pos = cells.groupBy("position").agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.count(F.when(parse_int("v").isNotNull(), 1)).alias("_ints"),
        F.count(F.when(is_decimal_text("v"), 1)).alias("_decimals"))
    positions = fields.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("position"))
    # At most ``width`` rows, one per position.
    joined = positions.join(F.broadcast(per_pos), "position", "left").fillna(0, ["non_empty", "_ints", "_decimals"])
    inferred = (F.when(F.col("non_empty") == 0, "string")
                 .when(F.col("_ints") == F.col("non_empty"), "int")
                 .when(F.col("_decimals") == F.col("non_empty"), "double")
                 .otherwise("string"))
    return joined.select("position", inferred.alias("inferred_type"), "non_empty",
                         (F.col("non_empty") - F.col("_decimals")).alias("failing"))


def parse_csv(lines: DataFrame, names: list[str], types: dict[str, str] | None = None, line_col: str = "line",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Headerless comma-separated lines to named, typed columns.

    Lines are split with quote handling; lines whose width is not
    ``len(names)`` are dropped (quarantine them first). ``types`` maps a
    column to ``int``, ``double`` or ``string`` (the default); casts never
    raise: unusable text becomes null.
    """
    from smogwatch.functions.cleaning import parse_decimal, parse_int

    casts = {"int": parse_int, "double": parse_decimal, "string": lambda c: c}
    types = types or {}
    split = lines.select(*keep, split_fields(line_col).alias("_f")).where(F.size("_f") == len(names))
    return split.select(*keep, *[casts[types.get(n, "string")](F.get(F.col("_f"), i)).alias(n)
                                 for i, n in enumerate(names)])
