"""Audits of raw messages against the published JSON contracts.

Each message yields an array of ``(rule, field)`` violations built by one
projection over its variant parse; exploding that array gives one row per
violation. A message that is null, not UTF-8 or not exactly one JSON object gives
a single ``not_json`` row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES
from cardsentry.functions import jsonfields as J

# JSON types a contract field may require.
STRING, NUMBER, OBJECT = "string", "number", "object"

TRANSACTION_FIELDS = (
    ("transaction_id", STRING),
    ("card_id", STRING),
    ("user_id", STRING),
    ("timestamp", STRING),
    ("location", OBJECT),
    ("amount_pln", NUMBER),
    ("remaining_limit_pln", NUMBER),
    ("merchant", STRING),
)
LOCATION_FIELDS = (("lat", NUMBER), ("lon", NUMBER))
ALERT_FIELDS = (
    ("alert_id", STRING),
    ("transaction_id", STRING),
    ("card_id", STRING),
    ("user_id", STRING),
    ("timestamp", STRING),
    ("anomaly_kind", STRING),
    ("description", STRING),
    ("severity", NUMBER),
    ("transaction", OBJECT),
)


def _v(rule: str, name: str, cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("field")))


def _type_ok(t: Column, kind: str) -> Column:
    return {STRING: J.is_string, NUMBER: J.is_number, OBJECT: J.is_object}[kind](t)


def _present(t: Column) -> Column:
    return t.isNotNull()


def _required_and_type(v: Column, base: str, prefix: str, fields) -> list[Column]:
    out = []
    for name, kind in fields:
        t = J.jtype(v, f"{base}.{name}")
        out.append(_v("required", f"{prefix}{name}", ~_present(t)))
        out.append(_v("type", f"{prefix}{name}", _present(t) & ~_type_ok(t, kind)))
    return out


def _location_checks(v: Column, base: str, prefix: str, ranges: bool = True) -> list[Column]:
    loc_obj = J.is_object(J.jtype(v, f"{base}.location"))
    out = []
    for name, kind in LOCATION_FIELDS:
        t = J.jtype(v, f"{base}.location.{name}")
        out.append(_v("required", f"{prefix}location.{name}", loc_obj & ~_present(t)))
        out.append(_v("type", f"{prefix}location.{name}", loc_obj & _present(t) & ~_type_ok(t, kind)))
    if ranges:
        lat = F.when(J.is_number(J.jtype(v, f"{base}.location.lat")), J.as_double(v, f"{base}.location.lat"))
        lon = F.when(J.is_number(J.jtype(v, f"{base}.location.lon")), J.as_double(v, f"{base}.location.lon"))
        out.append(_v("range", f"{prefix}location.lat", (lat < -90) | (lat > 90)))
        out.append(_v("range", f"{prefix}location.lon", (lon < -180) | (lon > 180)))
    return out


def _amount_ranges(v: Column, base: str, prefix: str) -> list[Column]:
    amount = F.when(J.is_number(J.jtype(v, f"{base}.amount_pln")), J.as_double(v, f"{base}.amount_pln"))
    remaining = F.when(
        J.is_number(J.jtype(v, f"{base}.remaining_limit_pln")), J.as_double(v, f"{base}.remaining_limit_pln")
    )
    return [
        _v("range", f"{prefix}amount_pln", amount <= 0),
        _v("range", f"{prefix}remaining_limit_pln", remaining < 0),
    ]


def _label_checks(v: Column, base: str, prefix: str, enum: bool) -> list[Column]:
    t = J.jtype(v, f"{base}.injected_anomaly")
    out = [_v("type", f"{prefix}injected_anomaly", _present(t) & ~J.is_string(t))]
    if enum:
        label = J.as_string(v, f"{base}.injected_anomaly")
        out.append(
            _v("enum", f"{prefix}injected_anomaly", _present(t) & (t != "VOID") & ~F.coalesce(label.isin(list(KIND_NAMES)), F.lit(False)))
        )
    return out


def _pattern(v: Column, path: str, name: str, regex: str) -> Column:
    t = J.jtype(v, path)
    return _v("pattern", name, J.is_string(t) & ~J.as_string(v, path).rlike(regex))


def _timestamp_pattern(v: Column, path: str, name: str) -> Column:
    t = J.jtype(v, path)
    return _v("pattern", name, J.is_string(t) & J.iso_instant(J.as_string(v, path)).isNull())


def _nonempty(v: Column, path: str, name: str) -> Column:
    t = J.jtype(v, path)
    return _v("pattern", name, J.is_string(t) & (F.length(J.as_string(v, path)) == 0))


def _extra_keys(v: Column, path: str, allowed: list[str], prefix: str) -> Column:
    keys = F.array_except(J.object_keys(v, path), F.array(*[F.lit(a) for a in allowed]))
    return F.transform(
        F.coalesce(keys, F.array().cast("array<string>")),
        lambda k: F.struct(F.lit("extra_key").alias("rule"), F.concat(F.lit(prefix), k).alias("field")),
    )


def _explode_violations(staged: DataFrame, checks: list[Column], extras: list[Column]) -> DataFrame:
    v = F.col("_v")
    found = F.array_compact(F.array(*checks))
    for e in extras:
        found = F.concat(found, e)
    not_json = F.array(F.struct(F.lit("not_json").alias("rule"), F.lit(None).cast("string").alias("field")))
    violations = F.when(v.isNull(), not_json).otherwise(found)
    return staged.select("partition", "offset", F.explode(violations).alias("_x")).select(
        "partition", "offset", "_x.rule", "_x.field"
    )


def _parsed(raw: DataFrame) -> DataFrame:
    text = J.payload_text(F.col("value"))
    return raw.select(
        "partition",
        "offset",
        F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), J.strict_object(text)).alias("_v"),
    )


def audit_transactions(raw: DataFrame) -> DataFrame:
    """Every violation of the transaction contract: (partition, offset, rule, field)."""
    staged = _parsed(raw)
    v = F.col("_v")
    checks = _required_and_type(v, "$", "", TRANSACTION_FIELDS)
    checks += _location_checks(v, "$", "")
    checks += _label_checks(v, "$", "", enum=True)
    checks += [
        _pattern(v, "$.transaction_id", "transaction_id", J.UUID_PATTERN),
        _pattern(v, "$.card_id", "card_id", J.CARD_PATTERN),
        _pattern(v, "$.user_id", "user_id", J.USER_PATTERN),
        _timestamp_pattern(v, "$.timestamp", "timestamp"),
        _nonempty(v, "$.merchant", "merchant"),
    ]
    checks += _amount_ranges(v, "$", "")
    allowed = [f for f, _ in TRANSACTION_FIELDS] + ["injected_anomaly"]
    extras = [
        _extra_keys(v, "$", allowed, ""),
        F.when(J.is_object(J.jtype(v, "$.location")), _extra_keys(v, "$.location", ["lat", "lon"], "location."))
        .otherwise(F.array().cast("array<struct<rule:string,field:string>>")),
    ]
    return _explode_violations(staged, checks, extras)


def audit_alerts(raw: DataFrame) -> DataFrame:
    """Every violation of the alert contract, with looser rules for the snapshot."""
    staged = _parsed(raw)
    v = F.col("_v")
    checks = _required_and_type(v, "$", "", ALERT_FIELDS)
    checks += [
        _pattern(v, "$.alert_id", "alert_id", J.UUID_PATTERN),
        _pattern(v, "$.transaction_id", "transaction_id", J.UUID_PATTERN),
        _pattern(v, "$.card_id", "card_id", J.CARD_PATTERN),
        _pattern(v, "$.user_id", "user_id", J.USER_PATTERN),
        _timestamp_pattern(v, "$.timestamp", "timestamp"),
        _nonempty(v, "$.description", "description"),
    ]
    kind_t = J.jtype(v, "$.anomaly_kind")
    checks.append(
        _v("enum", "anomaly_kind", _present(kind_t) & (kind_t != "VOID")
           & ~F.coalesce(J.as_string(v, "$.anomaly_kind").isin(list(KIND_NAMES)), F.lit(False)))
    )
    sev = F.when(J.is_number(J.jtype(v, "$.severity")), J.as_double(v, "$.severity"))
    checks.append(_v("range", "severity", (sev < 0) | (sev > 1)))
    snap_obj = J.is_object(J.jtype(v, "$.transaction"))
    snap = _required_and_type(v, "$.transaction", "transaction.", TRANSACTION_FIELDS)
    snap += _location_checks(v, "$.transaction", "transaction.")
    snap += _label_checks(v, "$.transaction", "transaction.", enum=False)
    snap += _amount_ranges(v, "$.transaction", "transaction.")
    checks += [F.when(snap_obj, c) for c in snap]
    allowed = [f for f, _ in ALERT_FIELDS]
    return _explode_violations(staged, checks, [_extra_keys(v, "$", allowed, "")])
