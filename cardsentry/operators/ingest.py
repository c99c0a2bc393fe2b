"""Decoding of raw topic messages (key, value, partition, offset, timestamp).

Three strictness levels:

* :func:`lenient_transactions` -- the detector's reader: keeps every payload it can
  use, filling absent numbers with 0.0 and reading quoted numbers;
* :func:`triage_transactions` -- the inspector's strict reader: classifies every
  message as ``ok``, ``empty``, ``bad_utf8`` or ``parse_error``;
* :func:`strict_alerts` -- the archive's strict alert reader.

All of them are projections and filters over one variant parse per payload, so
they stay inside whole-stage code generation and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import KIND_NAMES
from cardsentry.functions import jsonfields as J

_TEXT_FIELDS = ("transaction_id", "user_id", "merchant")
#: Quoted text that reads as a number; words such as NaN and type suffixes do not.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NUM_FIELDS = ("amount_pln", "remaining_limit_pln")


def _lenient_text(v: Column, path: str) -> tuple[Column, Column]:
    """(ok, value): a missing/null value is null, scalars become their text."""
    t = J.jtype(v, path)
    ok = J.is_absent_or_null(t) | J.is_string(t) | J.is_number(t) | (t == "BOOLEAN")
    value = F.when(~J.is_absent_or_null(t), J.as_string(v, path))
    return F.coalesce(ok, F.lit(False)), value


def _lenient_number(v: Column, path: str) -> tuple[Column, Column]:
    """(ok, value): missing/null is 0.0, a quoted number is read, other text fails."""
    t = J.jtype(v, path)
    text = J.as_string(v, path)
    quoted = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    quoted = F.when(F.abs(quoted) < float("inf"), quoted)
    value = (
        F.when(J.is_absent_or_null(t), F.lit(0.0))
        .when(J.is_number(t), J.as_double(v, path))
        .when(J.is_string(t), quoted)
    )
    return value.isNotNull(), value


def lenient_transactions(raw: DataFrame, with_arrival: bool = False, with_rejects: bool = False) -> DataFrame:
    """Transactions decoded the lenient way; payloads it cannot use are dropped.

    Kept: a payload starting with one JSON object (text after it is ignored) with a
    non-null ``card_id``, a ``location`` object with no keys besides ``lat``/``lon``
    and an ISO-8601 ``timestamp`` with offset. Text fields take numbers as text;
    absent numbers read as 0.0; quoted numbers are read; text is kept exactly.
    ``with_arrival`` adds the message's broker time as ``arrived_at``. ``with_rejects`` gives
    one row for every message: partition, offset, arrived_at, ``tx`` with all these columns
    or null, and then the unchanged ``value``.
    """
    v = J.lenient_object(J.payload_text(F.col("value")))
    arrival = [F.col("timestamp").alias("arrived_at")] if with_arrival or with_rejects else []
    parsed = raw.select("partition", "offset", *arrival, *(["value"] if with_rejects else []), v.alias("_v"))
    v = F.col("_v")
    checks = []
    cols = {}
    for name in _TEXT_FIELDS:
        ok, val = _lenient_text(v, f"$.{name}")
        checks.append(ok)
        cols[name] = val
    card_ok, card = _lenient_text(v, "$.card_id")
    checks += [card_ok, card.isNotNull()]
    cols["card_id"] = card
    label_ok, label = _lenient_text(v, "$.injected_anomaly")
    checks.append(label_ok)
    cols["injected_anomaly"] = label
    ts_text = F.when(J.is_string(J.jtype(v, "$.timestamp")), J.as_string(v, "$.timestamp"))
    ts = J.iso_instant(ts_text)
    checks.append(ts.isNotNull())
    loc_t = J.jtype(v, "$.location")
    extra = F.size(F.array_except(J.object_keys(v, "$.location"), F.array(F.lit("lat"), F.lit("lon"))))
    checks.append(J.is_object(loc_t) & (extra == 0))
    for name, path in (("lat", "$.location.lat"), ("lon", "$.location.lon")):
        ok, val = _lenient_number(v, path)
        checks.append(ok)
        cols[name] = val
    for name in _NUM_FIELDS:
        ok, val = _lenient_number(v, f"$.{name}")
        checks.append(ok)
        cols[name] = val
    keep = v.isNotNull()
    for c in checks:
        keep = keep & F.coalesce(c, F.lit(False))
    fields = [
        F.col("partition"),
        F.col("offset"),
        cols["transaction_id"].alias("transaction_id"),
        cols["card_id"].alias("card_id"),
        cols["user_id"].alias("user_id"),
        ts.alias("ts"),
        F.unix_millis(ts).alias("ts_ms"),
        cols["lat"].alias("lat"),
        cols["lon"].alias("lon"),
        cols["amount_pln"].alias("amount_pln"),
        cols["remaining_limit_pln"].alias("remaining_limit_pln"),
        cols["merchant"].alias("merchant"),
        cols["injected_anomaly"].alias("injected_anomaly"),
        *([F.col("arrived_at")] if with_arrival else []),
    ]
    if with_rejects:
        tx, rejected = F.when(keep, F.struct(*fields)), F.when(~keep, F.col("value"))
        return J.decoded_rows(parsed, [*map(F.col, ("partition", "offset", "arrived_at")), tx.alias("tx"), rejected.alias("value")])
    return J.decoded_rows(parsed, fields, keep)


def strict_transaction_ok(v: Column, prefix: str = "$") -> Column:
    """Whether the object at ``prefix`` decodes as a transaction under the strict rules.

    Strings for the ids and merchant, an ISO-8601 timestamp with offset, a location
    object with numeric ``lat``/``lon``, numeric amounts (quoted numbers and null
    fail), an optional label among the six kinds and a UUID ``transaction_id``.
    Unknown keys are allowed.
    """
    ok = J.is_object(J.jtype(v, prefix))
    for name in ("transaction_id", "card_id", "user_id", "merchant", "timestamp"):
        ok = ok & J.is_string(J.jtype(v, f"{prefix}.{name}"))
    ok = ok & J.iso_instant(J.as_string(v, f"{prefix}.timestamp")).isNotNull()
    ok = ok & J.as_string(v, f"{prefix}.transaction_id").rlike(J.UUID_PATTERN)
    ok = ok & J.is_object(J.jtype(v, f"{prefix}.location"))
    for path in ("location.lat", "location.lon", "amount_pln", "remaining_limit_pln"):
        ok = ok & J.is_number(J.jtype(v, f"{prefix}.{path}"))
    label_t = J.jtype(v, f"{prefix}.injected_anomaly")
    label_ok = J.is_absent_or_null(label_t) | (
        J.is_string(label_t) & J.as_string(v, f"{prefix}.injected_anomaly").isin(list(KIND_NAMES))
    )
    return F.coalesce(ok & label_ok, F.lit(False))


def _strict_fields(v: Column, prefix: str = "$") -> dict[str, Column]:
    return {
        "transaction_id": J.as_string(v, f"{prefix}.transaction_id"),
        "card_id": J.as_string(v, f"{prefix}.card_id"),
        "user_id": J.as_string(v, f"{prefix}.user_id"),
        "ts": J.iso_instant(J.as_string(v, f"{prefix}.timestamp")),
        "lat": J.as_double(v, f"{prefix}.location.lat"),
        "lon": J.as_double(v, f"{prefix}.location.lon"),
        "amount_pln": J.as_double(v, f"{prefix}.amount_pln"),
        "remaining_limit_pln": J.as_double(v, f"{prefix}.remaining_limit_pln"),
        "merchant": J.as_string(v, f"{prefix}.merchant"),
        "injected_anomaly": J.as_string(v, f"{prefix}.injected_anomaly"),
    }


TRIAGE_FIELDS = (
    "transaction_id", "card_id", "user_id", "ts", "lat", "lon", "amount_pln",
    "remaining_limit_pln", "merchant", "injected_anomaly",
)


def triage_transactions(raw: DataFrame, preview_chars: int = 200, with_arrival: bool = False) -> DataFrame:
    """Every message with a strict status; decoded fields only when ``ok``.

    ``preview`` holds the first ``preview_chars`` characters of a parse failure;
    ``with_arrival`` adds ``arrived_at``, the time at which the broker got the message.
    """
    text = J.payload_text(F.col("value"))
    arrival = [F.col("timestamp").alias("arrived_at")] if with_arrival else []
    staged = raw.select(
        "partition",
        "offset",
        *arrival,
        F.col("value").isNull().alias("_empty"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        text.alias("_text"),
    ).withColumn("_v", F.when(F.col("_utf8"), J.strict_object(F.col("_text"))))
    v = F.col("_v")
    ok = v.isNotNull() & strict_transaction_ok(v)
    status = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(~F.col("_utf8"), F.lit("bad_utf8"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("parse_error"))
    )
    fields = _strict_fields(v)
    staged = staged.withColumn("status", status)
    is_ok = F.col("status") == "ok"
    return J.decoded_rows(
        staged,
        [
            F.col("partition"),
            F.col("offset"),
            F.col("status"),
            *[F.when(is_ok, fields[n]).alias(n) for n in TRIAGE_FIELDS],
            F.when(F.col("status") == "parse_error", F.substring(F.col("_text"), 1, preview_chars)).alias("preview"),
            *([F.col("arrived_at")] if with_arrival else []),
        ],
    )


def strict_alerts(raw: DataFrame) -> DataFrame:
    """Alert messages that decode strictly, with the snapshot flattened as ``tx_*``.

    Other messages give no row. Values are kept as given (a severity outside [0, 1]
    or an off-pattern id is kept).
    """
    staged, ok, v, snap = _strict_alert(raw)
    fields = [
        F.col("partition"),
        F.col("offset"),
        J.as_string(v, "$.alert_id").alias("alert_id"),
        J.as_string(v, "$.transaction_id").alias("transaction_id"),
        J.as_string(v, "$.card_id").alias("card_id"),
        J.as_string(v, "$.user_id").alias("user_id"),
        J.iso_instant(J.as_string(v, "$.timestamp")).alias("raised_at"),
        J.as_string(v, "$.anomaly_kind").alias("anomaly_kind"),
        J.as_string(v, "$.description").alias("description"),
        J.as_double(v, "$.severity").alias("severity"),
        snap["transaction_id"].alias("tx_transaction_id"),
        snap["ts"].alias("tx_ts"),
        snap["lat"].alias("tx_lat"),
        snap["lon"].alias("tx_lon"),
        snap["amount_pln"].alias("tx_amount_pln"),
        snap["remaining_limit_pln"].alias("tx_remaining_limit_pln"),
        snap["merchant"].alias("tx_merchant"),
        snap["injected_anomaly"].alias("tx_injected_anomaly"),
    ]
    return J.decoded_rows(staged, fields, ok)


def archived_alerts(raw: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """Alert messages that decode strictly, in the layout of the alert archive, with
    partition and offset. ``stored_at`` defaults to the message's broker time."""
    staged, ok, v, snap = _strict_alert(raw)
    texts = ("alert_id", "transaction_id", "card_id", "user_id")
    transaction = F.struct(
        *[snap[n].alias(n) for n in ("transaction_id", "card_id", "user_id")],
        snap["ts"].alias("timestamp"),
        F.struct(snap["lat"].alias("lat"), snap["lon"].alias("lon")).alias("location"),
        *[snap[n].alias(n) for n in ("amount_pln", "remaining_limit_pln", "merchant", "injected_anomaly")],
    )
    fields = [
        *[J.as_string(v, f"$.{n}").alias(n) for n in texts],
        J.iso_instant(J.as_string(v, "$.timestamp")).alias("timestamp"),
        *[J.as_string(v, f"$.{n}").alias(n) for n in ("anomaly_kind", "description")],
        J.as_double(v, "$.severity").alias("severity"),
        transaction.alias("transaction"),
        (F.col("arrived_at") if stored_at is None else stored_at).alias("stored_at"),
        F.col("partition"),
        F.col("offset"),
    ]
    return J.decoded_rows(staged, fields, ok)


def _strict_alert(raw: DataFrame) -> tuple[DataFrame, Column, Column, dict[str, Column]]:
    """Parsed alert messages, whether one decodes strictly, its object and its snapshot's fields."""
    text = J.payload_text(F.col("value"))
    staged = raw.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrived_at"),
        F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), J.strict_object(text)).alias("_v"),
    )
    v = F.col("_v")
    ok = v.isNotNull()
    for name in ("alert_id", "transaction_id", "card_id", "user_id", "description", "timestamp", "anomaly_kind"):
        ok = ok & J.is_string(J.jtype(v, f"$.{name}"))
    ok = ok & J.iso_instant(J.as_string(v, "$.timestamp")).isNotNull()
    ok = ok & J.as_string(v, "$.anomaly_kind").isin(list(KIND_NAMES))
    ok = ok & J.is_number(J.jtype(v, "$.severity"))
    ok = ok & strict_transaction_ok(v, "$.transaction")
    return staged, F.coalesce(ok, F.lit(False)), v, _strict_fields(v, "$.transaction")
