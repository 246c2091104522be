"""Column-list operators over wide reading tables (any sites, any column names).

These are the building blocks of the modelling table, exposed for tables of
any width: each takes the columns to act on, so a new site adds columns, not
code. All are lazy DataFrame transformations; only aggregates bounded by the
number of columns, strata or classes are ever small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions import hash_draw, parse_decimal, parse_flag, risk_class, risk_name
from smogwatch.operators.joins import bounded_broadcast


def name_columns(fields: DataFrame, names: Sequence[str], fields_col: str = "fields",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Name array fields by position; rows whose width is not ``len(names)`` are dropped (quarantine them first)."""
    good = fields.where(F.size(fields_col) == len(names))
    return good.select(*keep, *[F.get(F.col(fields_col), i).alias(n) for i, n in enumerate(names)])


def null_sentinels(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("#DIV/0!",)) -> DataFrame:
    """Turn sentinel text (compared as trimmed strings) into null."""
    return df.withColumns({c: F.when(~F.trim(F.col(c)).isin(*tokens), F.col(c)) for c in cols})


def to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast measurement text to double; any other text (status words, NaN, decimal commas) becomes null."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def to_flag(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast flag text to int through a decimal, truncating (``1.0`` gives 1)."""
    return df.withColumns({c: parse_flag(c) for c in cols})


def column_means(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), digits: int | None = 6) -> DataFrame:
    """Mean of each column's non-null values, in one aggregate (one row, or one row per group)."""
    def mean(c):
        m = F.avg(c)
        return (F.round(m, digits) if digits is not None else m).alias(c)
    return df.groupBy(*by).agg(*[mean(c) for c in cols])


def impute_mean(df: DataFrame, cols: Sequence[str], means: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the column mean (global or per group); a column with no values stays null.

    ``means`` (from :func:`column_means`, possibly fitted on other rows such as
    a training split) has one row, or one row per group; it is joined as a
    checked broadcast.
    """
    means = means if means is not None else column_means(df, cols, by)
    if not by:
        # One row of len(cols) numbers: read it and fill with literals.
        row = means.first()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast("double")) for c in cols})
    m = means.select(*by, *[F.col(c).alias(f"_mean_{c}") for c in cols])
    joined = df.join(bounded_broadcast(m, stored=True), list(by), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols}) \
                 .drop(*[f"_mean_{c}" for c in cols])


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in the named columns with constants (for example flags with 0)."""
    return df.fillna(dict(values))


def add_date_parts(df: DataFrame, date_col: str = "date", prefix: str = "") -> DataFrame:
    """Integer day, month and year of a date column; null when the date is."""
    return df.withColumns({f"{prefix}day": F.dayofmonth(date_col), f"{prefix}month": F.month(date_col),
                           f"{prefix}year": F.year(date_col)})


def classify(df: DataFrame, value_cols: Mapping[str, str]) -> DataFrame:
    """Add an integer risk class column for each value column: ``{out_col: value_col}``."""
    return df.withColumns({out: risk_class(v) for out, v in value_cols.items()})


def stratum_key(cols: Sequence[str], sep: str = "_") -> Column:
    """The classes of several columns joined by ``sep``; null if any is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def stratum_counts(df: DataFrame, key: str = "stratum") -> DataFrame:
    """Rows per stratum value (the null stratum included; see :func:`drop_null_strata`)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def drop_null_strata(counts: DataFrame, key: str = "stratum") -> DataFrame:
    return counts.where(F.col(key).isNotNull())


def stratum_fractions(counts: DataFrame, key: str = "stratum", rate: float = 0.8,
                      mode: str = "share_weighted") -> DataFrame:
    """Sampling rate per stratum: ``rate * n / total`` (share_weighted) or ``rate`` (uniform).

    ``counts`` is small (one row per stratum), so the total is a window over one partition.
    """
    if mode == "share_weighted":
        frac = F.lit(rate) * F.col("n") / F.sum("n").over(Window.partitionBy())
    elif mode == "uniform":
        frac = F.lit(rate)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return counts.select(key, "n", frac.alias("fraction"))


def stratified_sample(df: DataFrame, key: str, fractions: DataFrame, seed: int = 42,
                      id_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently at its stratum's rate; an unlisted stratum has rate 0.

    With ``id_cols`` the draw is a hash of the row's key, reproducible on any
    partitioning and in any engine. Without, ``sampleBy`` is used, whose draw
    depends on partitioning; its fractions are collected, which is bounded by
    the number of strata.
    """
    if id_cols:
        rates = bounded_broadcast(fractions.select(key, F.col("fraction").alias("_rate")))
        drawn = df.join(rates, key, "left").withColumn("_draw", hash_draw(*id_cols, seed=seed))
        return (drawn.where(F.col(key).isNotNull() & (F.col("_draw") < F.coalesce("_rate", F.lit(0.0))))
                .drop("_rate", "_draw"))
    rates = {r[key]: float(r["fraction"]) for r in fractions.where(F.col(key).isNotNull()).collect()}
    return df.sampleBy(key, fractions=rates, seed=seed)


def holdout(df: DataFrame, train: DataFrame) -> DataFrame:
    """All rows minus the training rows, compared whole with null equal to null, de-duplicated (EXCEPT DISTINCT)."""
    return df.subtract(train.select(*df.columns))


def class_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per risk class (null included), with the class name."""
    return (df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
              .withColumn(f"{label}_name", risk_name(label)))
