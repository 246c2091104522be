"""Jobs over the archived two-monitor text exports.

An export file is kept line by line. Its data lines (a range of line numbers
given per file) hold ten comma-separated fields: date, hour-ending time, then
CO, 8-hour average, flag and comment for monitor a and again for monitor b.
The jobs parse the lines, quarantine malformed ones, clean and type the
cells, impute per-file means, label risk classes and form the reproducible
stratified and hash splits used by the modelling job.

Plan shape: lines are joined to their file's line range (export_files is a
checked broadcast) and parsed where they are scanned, with built-in
functions inside whole-stage code generation. Per-file means are a
partial+final aggregate (one row per file) joined back as a checked
broadcast, so rows are never shuffled or sorted by file for them, and no
per-file result passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.functions import (
    clean_comment, hash_draw, is_bad_number, parse_day_first_date, parse_decimal,
    parse_flag, parse_int, risk_class, risk_name,
)
from smogwatch.functions.cleaning import INTEGER_PATTERN
from smogwatch.operators.fields import FIELD_PATTERN, infer_field_types, split_fields
from smogwatch.operators.joins import bounded_broadcast
from smogwatch.plans import sqltext as S
from smogwatch.sources import read_table

FIELD_COUNT = 10
EXPORT_COLUMNS = ["date", "time", "co_a", "avg_a", "flag_a", "comment_a", "co_b", "avg_b", "flag_b", "comment_b"]
MEASUREMENTS = ["co_a", "avg_a", "co_b", "avg_b"]
LABEL_COLUMNS = ["date", "time", "co_a", "avg_a", "flag_a", "comment_a", "co_b", "avg_b", "flag_b", "comment_b",
                 "day", "month", "year", "risk_a", "risk_b", "stratum"]
# Sampling rate of the training split.
TRAIN_RATE = 0.8
SEED = 42


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines within their file's data range, with their fields split: (file_id, line_no, line, ..., fields).

    The ranges (one row per file) are a checked broadcast, so the lines are
    filtered and parsed where they are scanned, with no shuffle.
    """
    ranges = bounded_broadcast(files.select("file_id", "first_line", "last_line"))
    kept = lines.join(ranges, "file_id").where(F.col("line_no").between(F.col("first_line"), F.col("last_line")))
    return kept.drop("first_line", "last_line").withColumn("fields", split_fields("line"))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing is CPU-bound; a small table stored in a few row groups would
    otherwise be parsed by a few tasks. Large inputs already have many
    splits and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def export_data_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = spread_small_scan(read_table(spark, base_dir, "export_lines"))
    return data_lines(lines, read_table(spark, base_dir, "export_files"))


def typed_rows(good: DataFrame) -> DataFrame:
    """Typed, cleaned columns of well-formed data lines (exactly ten fields)."""
    f = F.col("fields")
    return good.select(
        "file_id", "line_no",
        parse_day_first_date(F.get(f, 0)).alias("date"),
        parse_int(F.get(f, 1)).alias("time"),
        parse_decimal(F.get(f, 2)).alias("co_a"), parse_decimal(F.get(f, 3)).alias("avg_a"),
        parse_flag(F.get(f, 4)).alias("flag_a"), clean_comment(F.get(f, 5)).alias("comment_a"),
        parse_decimal(F.get(f, 6)).alias("co_b"), parse_decimal(F.get(f, 7)).alias("avg_b"),
        parse_flag(F.get(f, 8)).alias("flag_b"), clean_comment(F.get(f, 9)).alias("comment_b"))


def ingest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    dl = export_data_lines(spark, base_dir)
    return typed_rows(dl.where(F.size("fields") == FIELD_COUNT))


def export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed, cleaned row per well-formed data line (repeats included)."""
    return ingest_rows(spark, base_dir)


def write_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the cleaned rows and the quarantined lines as Parquet tables under ``out_dir``.

    Each is parsed where the lines are scanned. Parsed lines take many times the
    space of the stored ones, so keeping them for the second write would cost
    more than parsing them again.
    """
    dl = export_data_lines(spark, base_dir)
    cleaned = f"{out_dir.rstrip('/')}/export_rows"
    quarantine = f"{out_dir.rstrip('/')}/export_quarantine"
    typed_rows(dl.where(F.size("fields") == FIELD_COUNT)).write.mode("errorifexists").parquet(cleaned)
    quarantine_lines(dl).write.mode("errorifexists").parquet(quarantine)
    return {"rows": cleaned, "quarantine": quarantine}



# Data lines with their split fields, in the reference SQL.
_DATA_LINES_CTE = f"""
dl AS (
  SELECT l.file_id, l.line_no, l.line,
         list_transform(regexp_extract_all(',' || l.line, '{FIELD_PATTERN}', 1), lambda x: replace(x, '"', '')) AS f
  FROM export_lines l JOIN export_files e USING (file_id)
  WHERE l.line_no BETWEEN e.first_line AND e.last_line)"""


def _sql_date(e: str) -> str:
    tok = f"regexp_extract({e}, '(\\d{{2}}/\\d{{2}}/\\d{{4}})', 1)"
    return f"CAST(try_strptime({tok}, '%d/%m/%Y') AS DATE)"


def _sql_int(e: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({e}), '{INTEGER_PATTERN[1:-1]}') THEN TRY_CAST(trim({e}) AS INTEGER) END)"


_INGEST_CTE = _DATA_LINES_CTE + f""",
ing AS (
  SELECT file_id, line_no, {_sql_date('f[1]')} AS date, {_sql_int('f[2]')} AS time,
         {S.decimal('f[3]')} AS co_a, {S.decimal('f[4]')} AS avg_a, {S.flag('f[5]')} AS flag_a, {S.comment('f[6]')} AS comment_a,
         {S.decimal('f[7]')} AS co_b, {S.decimal('f[8]')} AS avg_b, {S.flag('f[9]')} AS flag_b, {S.comment('f[10]')} AS comment_b
  FROM dl WHERE len(f) = 10)"""

EXPORT_INGEST_SQL = "WITH" + _INGEST_CTE + """
SELECT * FROM ing"""


def quarantine_lines(dl: DataFrame) -> DataFrame:
    """Data lines that cannot become a usable reading, with the first reason that applies."""
    f = F.col("fields")
    time = parse_int(F.get(f, 1))
    reason = (F.when(F.size(f) != FIELD_COUNT, "field_count")
               .when(parse_day_first_date(F.get(f, 0)).isNull(), "bad_date")
               .when(time.isNull() | ~time.between(1, 24), "bad_time"))
    return dl.select("file_id", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export data lines that cannot become a usable reading, with the first reason found."""
    return quarantine_lines(export_data_lines(spark, base_dir))


EXPORT_QUARANTINE_SQL = "WITH" + _DATA_LINES_CTE + f""",
q AS (
  SELECT file_id, line_no, line,
    CASE WHEN len(f) <> 10 THEN 'field_count'
         WHEN {_sql_date('f[1]')} IS NULL THEN 'bad_date'
         WHEN {_sql_int('f[2]')} IS NULL OR {_sql_int('f[2]')} NOT BETWEEN 1 AND 24 THEN 'bad_time' END AS reason
  FROM dl)
SELECT file_id, line_no, reason, line FROM q WHERE reason IS NOT NULL"""


def export_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: malformed and repeated lines, and the cells cleaning turns into nulls."""
    lines = read_table(spark, base_dir, "export_lines")
    files = read_table(spark, base_dir, "export_files")
    prev = F.lag("line").over(Window.partitionBy("file_id").orderBy("line_no"))
    with_prev = lines.withColumn("_repeat", F.coalesce(F.col("line") == prev, F.lit(False)))
    # The lag window is the only shuffle: lines move to their file's partition once,
    # and the per-file aggregate below reuses that partitioning.
    dl = data_lines(with_prev, files)
    f = F.col("fields")
    good = F.size(f) == FIELD_COUNT
    meas = [F.get(f, 2), F.get(f, 3), F.get(f, 6), F.get(f, 7)]
    bad_meas = sum(F.when(good & is_bad_number(c), 1).otherwise(0) for c in meas)
    empty_meas = sum(F.when(good & (F.trim(c) == ""), 1).otherwise(0) for c in meas)
    bad_flags = sum(F.when(good & is_bad_number(c), 1).otherwise(0) for c in (F.get(f, 4), F.get(f, 8)))
    per_file = dl.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(~good, 1)).alias("short_lines"),
        F.count(F.when(F.col("_repeat"), 1)).alias("repeated_lines"),
        F.count(F.when(good & parse_day_first_date(F.get(f, 0)).isNull(), 1)).alias("bad_dates"),
        F.sum(bad_meas).alias("bad_measurements"),
        F.sum(empty_meas).alias("empty_measurements"),
        F.sum(bad_flags).alias("bad_flags"))
    counts = ["data_lines", "short_lines", "repeated_lines", "bad_dates", "bad_measurements",
              "empty_measurements", "bad_flags"]
    return files.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


EXPORT_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT file_id, line_no, line, coalesce(line = lag(line) OVER (PARTITION BY file_id ORDER BY line_no), false) AS rep
           FROM export_lines),
dl AS (
  SELECT p.file_id, p.line_no, p.rep,
         list_transform(regexp_extract_all(',' || p.line, '{FIELD_PATTERN}', 1), lambda x: replace(x, '"', '')) AS f
  FROM p JOIN export_files e USING (file_id) WHERE p.line_no BETWEEN e.first_line AND e.last_line),
g AS (SELECT *, len(f) = 10 AS good FROM dl),
agg AS (
  SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE NOT good) AS short_lines,
    count(*) FILTER (WHERE rep) AS repeated_lines,
    count(*) FILTER (WHERE good AND {_sql_date('f[1]')} IS NULL) AS bad_dates,
    sum(CASE WHEN good THEN CAST({S.bad_number('f[3]')} AS INT) + CAST({S.bad_number('f[4]')} AS INT)
                          + CAST({S.bad_number('f[7]')} AS INT) + CAST({S.bad_number('f[8]')} AS INT) ELSE 0 END) AS bad_measurements,
    sum(CASE WHEN good THEN CAST(trim(f[3]) = '' AS INT) + CAST(trim(f[4]) = '' AS INT)
                          + CAST(trim(f[7]) = '' AS INT) + CAST(trim(f[8]) = '' AS INT) ELSE 0 END) AS empty_measurements,
    sum(CASE WHEN good THEN CAST({S.bad_number('f[5]')} AS INT) + CAST({S.bad_number('f[9]')} AS INT) ELSE 0 END) AS bad_flags
  FROM g GROUP BY file_id)
SELECT e.file_id, coalesce(data_lines, 0) AS data_lines, coalesce(short_lines, 0) AS short_lines,
  coalesce(repeated_lines, 0) AS repeated_lines, coalesce(bad_dates, 0) AS bad_dates,
  CAST(coalesce(bad_measurements, 0) AS BIGINT) AS bad_measurements,
  CAST(coalesce(empty_measurements, 0) AS BIGINT) AS empty_measurements, CAST(coalesce(bad_flags, 0) AS BIGINT) AS bad_flags
FROM export_files e LEFT JOIN agg USING (file_id)"""


def export_infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest type (int, double or string) of each of the ten columns over all good data lines.

    Ten positions means ten grouping keys; the per-position counts are
    combined map-side, so each task emits at most ten partial rows.
    """
    return infer_field_types(export_data_lines(spark, base_dir), FIELD_COUNT)


EXPORT_INFER_TYPES_SQL = "WITH" + _DATA_LINES_CTE + f""",
c AS (SELECT unnest(generate_series(1, 10)) AS position, unnest(f) AS raw FROM dl WHERE len(f) = 10),
v AS (SELECT position, trim(raw) AS v FROM c WHERE trim(raw) <> ''),
a AS (SELECT position, count(*) AS non_empty,
             count(*) FILTER (WHERE {_sql_int('v')} IS NOT NULL) AS ints,
             count(*) FILTER (WHERE regexp_full_match(v, '{S.DECIMAL_RE}')) AS decs
      FROM v GROUP BY position),
p AS (SELECT CAST(unnest(generate_series(1, 10)) AS INTEGER) AS position)
SELECT p.position,
  CASE WHEN coalesce(non_empty, 0) = 0 THEN 'string' WHEN ints = non_empty THEN 'int'
       WHEN decs = non_empty THEN 'double' ELSE 'string' END AS inferred_type,
  coalesce(non_empty, 0) AS non_empty, coalesce(non_empty - decs, 0) AS failing
FROM p LEFT JOIN a USING (position)"""


def to_long(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per monitor and hour from wide two-monitor rows.

    ts is the date at 00:00 UTC plus ``time - 1`` hours; rows with no date or
    a time outside 1..24 are dropped; a repeated hour keeps the row from the
    largest line number.
    """
    mons = bounded_broadcast(files.select("file_id", "monitor_a", "monitor_b"))
    ok = rows.where(F.col("date").isNotNull() & F.col("time").between(1, 24)).join(mons, "file_id")
    ts = F.col("date").cast("timestamp") + F.make_dt_interval(hours=F.col("time") - 1)
    sides = F.array(
        F.struct(F.col("monitor_a").alias("monitor_id"), F.col("co_a").alias("co"), F.col("avg_a").alias("avg_8h"),
                 F.col("flag_a").alias("flag"), F.col("comment_a").alias("comment")),
        F.struct(F.col("monitor_b").alias("monitor_id"), F.col("co_b").alias("co"), F.col("avg_b").alias("avg_8h"),
                 F.col("flag_b").alias("flag"), F.col("comment_b").alias("comment")))
    long = ok.select("file_id", "line_no", ts.alias("ts"), F.explode(sides).alias("s")).select(
        "file_id", "line_no", "ts", "s.*")
    # Ties across files (a monitor exported twice) go to the larger file_id, so the pick is deterministic.
    w = Window.partitionBy("monitor_id", "ts").orderBy(F.col("line_no").desc(), F.col("file_id").desc())
    return (long.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
                .select("monitor_id", "ts", "co", "avg_8h", "flag", "comment"))


def export_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide two-monitor export rows reshaped to one row per monitor and hour."""
    return to_long(ingest_rows(spark, base_dir), read_table(spark, base_dir, "export_files"))


_LONG_CTE = _INGEST_CTE + """,
lng AS (
  SELECT line_no, CAST(date AS TIMESTAMP) + to_hours(time - 1) AS ts, monitor_a AS monitor_id,
         co_a AS co, avg_a AS avg_8h, flag_a AS flag, comment_a AS comment
  FROM ing JOIN export_files USING (file_id) WHERE date IS NOT NULL AND time BETWEEN 1 AND 24
  UNION ALL
  SELECT line_no, CAST(date AS TIMESTAMP) + to_hours(time - 1), monitor_b, co_b, avg_b, flag_b, comment_b
  FROM ing JOIN export_files USING (file_id) WHERE date IS NOT NULL AND time BETWEEN 1 AND 24),
long_rows AS (
  SELECT monitor_id, ts, co, avg_8h, flag, comment FROM lng
  QUALIFY row_number() OVER (PARTITION BY monitor_id, ts ORDER BY line_no DESC) = 1)"""

EXPORT_TO_LONG_SQL = "WITH" + _LONG_CTE + """
SELECT * FROM long_rows"""


def file_means(rows: DataFrame, only: Column | None = None) -> DataFrame:
    """Per file, the mean of each measurement's non-null values (rounded to 6 decimals), optionally over some rows only.

    A partial+final hash aggregate: a file with many rows is combined
    map-side, and the result has one row per file.
    """
    pick = (lambda c: F.when(only, F.col(c))) if only is not None else F.col
    return rows.groupBy("file_id").agg(*[F.round(F.avg(pick(c)), 6).alias(f"_mean_{c}") for c in MEASUREMENTS])


def impute_file_means(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Fill null measurements with their file's mean; the means (one row per file) join as a checked broadcast."""
    joined = rows.join(bounded_broadcast(means, stored=True), "file_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in MEASUREMENTS}) \
                 .drop(*[f"_mean_{c}" for c in MEASUREMENTS])


def label_rows(rows: DataFrame) -> DataFrame:
    """Impute per-file means, fill flags, add date parts, risk classes and the two-site stratum.

    A null measurement takes the mean of its column's non-null values over
    the file's rows (rounded to 6 decimals); a column with no values stays
    null.
    """
    out = impute_file_means(rows, file_means(rows)).withColumns({
        "flag_a": F.coalesce("flag_a", F.lit(0)), "flag_b": F.coalesce("flag_b", F.lit(0)),
        "day": F.dayofmonth("date"), "month": F.month("date"), "year": F.year("date"),
        "risk_a": risk_class("avg_a"), "risk_b": risk_class("avg_b")})
    return out.withColumn("stratum", F.concat(F.col("risk_a").cast("string"), F.lit("_"), F.col("risk_b").cast("string")))


def label_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The modelling table of export lines (file_id, line_no, line): all well-formed data lines, imputed and labelled."""
    good = data_lines(lines, files).where(F.size("fields") == FIELD_COUNT)
    return label_rows(typed_rows(good)).select("file_id", "line_no", *LABEL_COLUMNS)


def label_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_rows(ingest_rows(spark, base_dir)).select("file_id", "line_no", *LABEL_COLUMNS)


def stored_label_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled rows checkpointed to the shared checkpoint folder.

    For jobs that aggregate the labelled rows several times (strata counts,
    then the sample, then the hold-out): the rows are derived once instead of
    once per aggregate, and the lineage a lost executor would replay is cut.
    """
    return label_table(spark, base_dir).checkpoint()


def export_label_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table built from the exports (imputed, labelled, stratified)."""
    return label_table(spark, base_dir)


_LABEL_CTE = _INGEST_CTE + f""",
mean_ AS (SELECT file_id, round(avg(co_a), 6) AS mca, round(avg(avg_a), 6) AS maa,
                 round(avg(co_b), 6) AS mcb, round(avg(avg_b), 6) AS mab FROM ing GROUP BY file_id),
imp AS (
  SELECT i.file_id, i.line_no, i.date, i.time, coalesce(i.co_a, mca) AS co_a, coalesce(i.avg_a, maa) AS avg_a,
         coalesce(i.flag_a, 0) AS flag_a, i.comment_a, coalesce(i.co_b, mcb) AS co_b, coalesce(i.avg_b, mab) AS avg_b,
         coalesce(i.flag_b, 0) AS flag_b, i.comment_b
  FROM ing i JOIN mean_ USING (file_id)),
lab AS (
  SELECT *, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
         {S.risk('avg_a')} AS risk_a, {S.risk('avg_b')} AS risk_b,
         CAST({S.risk('avg_a')} AS VARCHAR) || '_' || CAST({S.risk('avg_b')} AS VARCHAR) AS stratum
  FROM imp)"""

EXPORT_LABEL_TABLE_SQL = "WITH" + _LABEL_CTE + """
SELECT * FROM lab"""


def export_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per risk class for each monitor of the labelled export table (null class included)."""
    lab = label_table(spark, base_dir)
    files = bounded_broadcast(read_table(spark, base_dir, "export_files").select("file_id", "monitor_a", "monitor_b"))
    sides = F.array(F.struct(F.col("monitor_a").alias("monitor_id"), F.col("risk_a").alias("risk")),
                    F.struct(F.col("monitor_b").alias("monitor_id"), F.col("risk_b").alias("risk")))
    long = lab.join(files, "file_id").select(F.explode(sides).alias("s")).select("s.*")
    return long.groupBy("monitor_id", "risk").agg(F.count(F.lit(1)).alias("n")).select(
        "monitor_id", "risk", risk_name("risk").alias("risk_name"), "n")


EXPORT_CLASS_DISTRIBUTION_SQL = "WITH" + _LABEL_CTE + f""",
s AS (SELECT monitor_a AS monitor_id, risk_a AS risk FROM lab JOIN export_files USING (file_id)
      UNION ALL SELECT monitor_b, risk_b FROM lab JOIN export_files USING (file_id))
SELECT monitor_id, risk, {S.risk_name('risk')} AS risk_name, count(*) AS n FROM s GROUP BY monitor_id, risk"""


# ---------------------------------------------------------------------------
# Strata, fractions and splits


def with_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``: the reproducible hash draw of (file_id, line_no)."""
    return df.withColumn("draw", hash_draw("file_id", "line_no", seed=seed))


def stratum_counts_of(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("stratum").isNotNull()).groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))


def stratum_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled export rows per non-null two-site stratum."""
    return stratum_counts_of(label_table(spark, base_dir))


_STRATA_CTE = _LABEL_CTE + """,
cnt AS (SELECT stratum, count(*) AS n FROM lab WHERE stratum IS NOT NULL GROUP BY stratum),
frac AS (SELECT stratum, n, 0.8 * n / sum(n) OVER () AS share_weighted, 0.8 AS uniform FROM cnt)"""

STRATUM_COUNTS_SQL = "WITH" + _STRATA_CTE + """
SELECT stratum, n FROM cnt"""


def fractions_of(counts: DataFrame, rate: float = TRAIN_RATE) -> DataFrame:
    """Share-weighted (``rate * n / total``) and uniform sampling rates per stratum.

    There are at most 16 strata, so the total is a window over one tiny partition.
    """
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "stratum", "n",
        (F.lit(rate) * F.col("n") / total).alias("share_weighted"),
        F.lit(rate).alias("uniform"),
    ).withColumn("expected_rows", F.col("n") * F.col("share_weighted"))


def stratum_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling rate per stratum under the share-weighted rule and under a uniform rule."""
    return fractions_of(stratum_counts(spark, base_dir))


STRATUM_FRACTIONS_SQL = "WITH" + _STRATA_CTE + """
SELECT stratum, n, share_weighted, uniform, n * share_weighted AS expected_rows FROM frac"""


def with_sampled_flag(lab: DataFrame, fractions: DataFrame, rate_col: str = "share_weighted") -> DataFrame:
    """Add ``draw`` and ``sampled``: the draw falls below the stratum's rate (an unlisted or null stratum has rate 0).

    ``fractions`` has one row per stratum (at most 16), so broadcasting it is bounded.
    """
    rates = F.broadcast(fractions.select("stratum", F.col(rate_col).alias("_rate")))
    flagged = with_draw(lab).join(rates, "stratum", "left")
    sampled = F.col("stratum").isNotNull() & (F.col("draw") < F.coalesce(F.col("_rate"), F.lit(0.0)))
    return flagged.withColumn("sampled", sampled).drop("_rate")


def hash_sample(lab: DataFrame, fractions: DataFrame, rate_col: str = "share_weighted") -> DataFrame:
    """Rows whose draw falls below their stratum's rate."""
    return with_sampled_flag(lab, fractions, rate_col).where(F.col("sampled")).drop("sampled")


def sampled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = stored_label_table(spark, base_dir)
    return hash_sample(lab, fractions_of(stratum_counts_of(lab)))


def stratified_hash_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible stratified training sample at each stratum's share-weighted rate."""
    return sampled_rows(spark, base_dir).select("file_id", "line_no", "stratum", "draw")


_SAMPLE_CTE = _STRATA_CTE + f""",
drawn AS (SELECT lab.*, {S.md5_draw("'42|' || CAST(file_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR)")} AS draw FROM lab),
sampled AS (SELECT d.* FROM drawn d JOIN frac USING (stratum) WHERE d.draw < frac.share_weighted)"""

STRATIFIED_HASH_SAMPLE_SQL = "WITH" + _SAMPLE_CTE + """
SELECT file_id, line_no, stratum, draw FROM sampled"""


def holdout_rows(flagged: DataFrame) -> DataFrame:
    """All rows minus the sampled rows, compared whole (null equals null) and de-duplicated.

    Because the sample is a subset of the rows, ``rows EXCEPT DISTINCT
    sample`` is the set of distinct rows none of whose copies was sampled:
    one grouping by the whole row (partial aggregation map-side) instead of a
    set difference that shuffles and re-derives both sides.
    """
    return (flagged.groupBy(*LABEL_COLUMNS).agg(F.max("sampled").alias("_any"))
            .where(~F.col("_any")).drop("_any"))


def holdout_except(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test set as a set difference of whole rows: repeated lines collapse and a sampled row removes all copies."""
    lab = stored_label_table(spark, base_dir)
    return holdout_rows(with_sampled_flag(lab, fractions_of(stratum_counts_of(lab))))


HOLDOUT_EXCEPT_SQL = "WITH" + _SAMPLE_CTE + f"""
SELECT {', '.join(LABEL_COLUMNS)} FROM lab
EXCEPT
SELECT {', '.join(LABEL_COLUMNS)} FROM sampled"""


def split_rows(lab: DataFrame, rate: float = TRAIN_RATE) -> DataFrame:
    """Every row in exactly one split: 'train' when its draw is below ``rate``, else 'test'."""
    return with_draw(lab).withColumn("split", F.when(F.col("draw") < rate, "train").otherwise("test"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible hash split of the labelled export rows that loses no rows."""
    return split_rows(label_table(spark, base_dir)).select("file_id", "line_no", "stratum", "draw", "split")


_SPLIT_CTE = _SAMPLE_CTE + """,
splits AS (SELECT *, CASE WHEN draw < 0.8 THEN 'train' ELSE 'test' END AS split FROM drawn)"""

TRAIN_TEST_SPLIT_SQL = "WITH" + _SPLIT_CTE + """
SELECT file_id, line_no, stratum, draw, split FROM splits"""


def impute_from_training_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impute missing measurements with per-file means of training rows only, then relabel."""
    rows = with_draw(ingest_rows(spark, base_dir))
    rows = rows.withColumn("split", F.when(F.col("draw") < TRAIN_RATE, "train").otherwise("test"))
    out = impute_file_means(rows, file_means(rows, only=F.col("split") == "train"))
    return out.select("file_id", "line_no", "split", *MEASUREMENTS,
                      risk_class("avg_a").alias("risk_a"), risk_class("avg_b").alias("risk_b"))


IMPUTE_FROM_TRAINING_MEANS_SQL = "WITH" + _INGEST_CTE + f""",
s AS (SELECT *, CASE WHEN {S.md5_draw("'42|' || CAST(file_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR)")} < 0.8
                     THEN 'train' ELSE 'test' END AS split FROM ing),
m AS (SELECT file_id, round(avg(co_a) FILTER (WHERE split = 'train'), 6) AS mca,
             round(avg(avg_a) FILTER (WHERE split = 'train'), 6) AS maa,
             round(avg(co_b) FILTER (WHERE split = 'train'), 6) AS mcb,
             round(avg(avg_b) FILTER (WHERE split = 'train'), 6) AS mab FROM s GROUP BY file_id),
i AS (SELECT s.file_id, s.line_no, s.split, coalesce(co_a, mca) AS co_a, coalesce(avg_a, maa) AS avg_a,
             coalesce(co_b, mcb) AS co_b, coalesce(avg_b, mab) AS avg_b FROM s JOIN m USING (file_id))
SELECT *, {S.risk('avg_a')} AS risk_a, {S.risk('avg_b')} AS risk_b FROM i"""


def split_rule_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stratum: rows each split rule puts in training and test.

    Shows the share-weighted rule's shrinkage and the rows the set difference loses.
    """
    lab = stored_label_table(spark, base_dir)
    flagged = with_sampled_flag(lab, fractions_of(stratum_counts_of(lab)))
    per_stratum = flagged.where(F.col("stratum").isNotNull()).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("sampled"), 1)).alias("train_weighted"),
        F.count(F.when(F.col("draw") < TRAIN_RATE, 1)).alias("train_uniform"),
        F.count(F.when(F.col("draw") >= TRAIN_RATE, 1)).alias("test_uniform"))
    test_except = holdout_rows(flagged).groupBy("stratum").agg(F.count(F.lit(1)).alias("test_except"))
    out = per_stratum.join(test_except, "stratum", "left")
    return out.select("stratum", "n", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                        for c in ("train_weighted", "test_except", "train_uniform", "test_uniform")])


SPLIT_RULE_COMPARISON_SQL = "WITH" + _SPLIT_CTE + f""",
te AS (SELECT {', '.join(LABEL_COLUMNS)} FROM lab EXCEPT SELECT {', '.join(LABEL_COLUMNS)} FROM sampled)
SELECT c.stratum, c.n,
  (SELECT count(*) FROM sampled s WHERE s.stratum = c.stratum) AS train_weighted,
  (SELECT count(*) FROM te WHERE te.stratum = c.stratum) AS test_except,
  (SELECT count(*) FROM splits p WHERE p.stratum = c.stratum AND p.split = 'train') AS train_uniform,
  (SELECT count(*) FROM splits p WHERE p.stratum = c.stratum AND p.split = 'test') AS test_uniform
FROM cnt c"""


# ---------------------------------------------------------------------------
# Feature vectors

# Feature order of the two-site model; the 8-hour averages are never features.
FEATURES = ["time", "co_a", "flag_a", "co_b", "flag_b", "day", "month", "year"]


def usable_rows(lab: DataFrame) -> DataFrame:
    """Labelled rows with a date, a time and no null feature."""
    cond = F.col("date").isNotNull() & F.col("time").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return lab.where(cond)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight-number feature array of every usable labelled export row."""
    lab = usable_rows(label_table(spark, base_dir))
    return lab.select("file_id", "line_no", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                      "risk_a", "risk_b")


FEATURE_VECTORS_SQL = "WITH" + _LABEL_CTE + f"""
SELECT file_id, line_no, [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features, risk_a, risk_b
FROM lab WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['date'] + FEATURES)}"""
