"""Shared fragments of the reference SQL (DuckDB dialect) that state what jobs return."""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal(expr: str) -> str:
    """Trimmed text read as a decimal number, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '{DECIMAL_RE}') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END)")


def bad_number(expr: str) -> str:
    """Non-empty after trimming yet not a decimal number (false for NULL)."""
    return f"coalesce(trim({expr}) <> '' AND NOT regexp_full_match(trim({expr}), '{DECIMAL_RE}'), false)"


def flag(expr: str) -> str:
    """Integer part of a decimal flag."""
    return f"CAST(trunc({decimal(expr)}) AS INTEGER)"


def comment(expr: str) -> str:
    return f"coalesce(trim(regexp_replace({expr}, '[''\\)]', '', 'g')), '')"


def risk(expr: str) -> str:
    return (f"(CASE WHEN {expr} <= 0.2 THEN 0 WHEN {expr} <= 0.4 THEN 1 "
            f"WHEN {expr} <= 0.6 THEN 2 WHEN {expr} > 0.6 THEN 3 END)")


def risk_name(expr: str) -> str:
    return (f"(CASE {expr} WHEN 0 THEN 'Low' WHEN 1 THEN 'Moderate' "
            f"WHEN 2 THEN 'High' WHEN 3 THEN 'Very High' END)")


def utc_hour(expr: str) -> str:
    return f"date_trunc('hour', timezone('UTC', {expr}))"


def md5_draw(text_expr: str) -> str:
    return f"(CAST(('0x' || substr(md5({text_expr}), 1, 8)) AS BIGINT) / 4294967296.0)"


# Current version per monitor-hour, cleaned.
HOURLY_CTE = f"""
feed_h AS (
  SELECT *, {utc_hour('obs_ts')} AS ts FROM reading_feed),
cur AS (
  SELECT * FROM feed_h
  QUALIFY row_number() OVER (PARTITION BY monitor_id, ts ORDER BY received_ts DESC, msg_id DESC) = 1),
hourly AS (
  SELECT monitor_id, ts, msg_id, timezone('UTC', received_ts) AS received_ts, source, station_code,
         {decimal('co_raw')} AS co, {decimal('avg8_raw')} AS avg_8h, {flag('flag_raw')} AS flag,
         {comment('comment')} AS comment
  FROM cur)"""

# Hourly readings with the recomputed 8-hour rolling mean of co (column avg_8h) and the supplied one.
ROLLING_CTE = HOURLY_CTE + """,
rolled AS (
  SELECT monitor_id, ts, msg_id, co, avg_8h AS supplied, flag,
         round(avg(co) OVER w, 6) AS avg_8h, CAST(count(co) OVER w AS INTEGER) AS n_values
  FROM hourly
  WINDOW w AS (PARTITION BY monitor_id ORDER BY ts RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW))"""
