"""Telemetry message ingest: decode raw JSON bodies, validate them, and turn the accepted ones into
typed readings; encode stored readings back into messages.

Bodies are parsed once into Spark's VARIANT type. A variant keeps JSON numbers as exact decimals
(so rounding to a column's scale starts from the written digits, not from a binary double), tells
an absent key (SQL null) from an explicit JSON null, and exposes each value's JSON type. All of it
runs as built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orefleet.functions.joins import spread
from orefleet.schemas import MAX_LABEL_LENGTH, METRICS, NORMAL_LABEL, SENSOR_COLUMNS

# Keys a message must carry (the body's timestamp and alert_label are optional).
REQUIRED_KEYS: list[str] = ["machine_id"] + [m for m, _, _ in METRICS]

# A string value counts as a number when it is a plain decimal: optional sign, digits, optional
# fraction. No exponent, no thousands separator, no decimal comma, no surrounding spaces. The last
# part refuses a line end, which $ alone would skip.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$(?![^x]|x)"

# A body time has a full date; a time of day alone would be completed with today's.
FULL_DATE = r"^[0-9]{4,}-[0-9]{2}-[0-9]{2}"

# Zone suffix of an ISO 8601 time; a body time without one is read as UTC.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Rejection reasons, in the order the rules are checked.
REASONS = ["not_json", "missing_key", "bad_value", "overflow", "label_too_long", "unknown_machine"]


_NUMBER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def _staged(raw: DataFrame) -> DataFrame:
    """Parse each body once into ``fields`` (map of key to variant; null unless a JSON object)
    and describe every required key in ``keys``, an array in REQUIRED_KEYS order of
    (k, absent, json_null, number, numeric_text, invalid, text).

    The per-key checks are one higher-order function over the key list, so the plan stays small
    however many keys a message has.
    """
    # A key that occurs twice in an object takes its last value, as in most JSON readers.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = spread(raw).withColumn(
        "fields",
        F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>"),
    )
    key_list = ", ".join(f"'{k}'" for k in REQUIRED_KEYS)
    described = parsed.withColumn(
        "keys",
        F.expr(
            f"""transform(array({key_list}), k -> named_struct(
                  'k', k,
                  'present', map_contains_key(fields, k),
                  't', schema_of_variant(try_element_at(fields, k)),
                  's', try_variant_get(try_element_at(fields, k), '$', 'string')))"""
        ),
    )
    return described.withColumn(
        "keys",
        F.expr(
            f"""transform(keys, x -> named_struct(
                  'k', x.k,
                  'absent', NOT x.present,
                  'json_null', coalesce(x.t = 'VOID', false),
                  'number', coalesce(x.t LIKE 'DECIMAL%' OR x.t IN {_NUMBER_TYPES}, false),
                  'numeric_text', coalesce(x.t = 'STRING' AND x.s RLIKE '{PLAIN_DECIMAL}', false),
                  'text', x.s))"""
        ),
    ).withColumn(
        "keys",
        F.expr(
            """transform(keys, x -> named_struct(
                  'k', x.k, 'absent', x.absent, 'json_null', x.json_null, 'number', x.number,
                  'numeric_text', x.numeric_text, 'text', x.text,
                  'invalid', x.k <> 'machine_id' AND NOT x.absent AND NOT x.json_null
                             AND NOT x.number AND NOT x.numeric_text))"""
        ),
    )


def _key(k: str) -> Column:
    return F.col("keys")[REQUIRED_KEYS.index(k)]


def _number_as(k: str, type_name: str) -> Column:
    """The value of key k as ``type_name`` when it is a JSON number or a plain decimal string."""
    info = _key(k)
    return F.when(
        info["number"], F.try_variant_get(F.try_element_at("fields", F.lit(k)), "$", type_name)
    ).when(info["numeric_text"], info["text"].try_cast(type_name))


def _optional(k: str) -> Column:
    return F.try_element_at("fields", F.lit(k))


def _body_time() -> Column:
    raw = _optional("timestamp")
    text = F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))
    text = F.when(text.rlike(FULL_DATE), text)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def _label() -> Column:
    present = F.map_contains_key("fields", F.lit("alert_label"))
    text = F.try_variant_get(_optional("alert_label"), "$", "string")
    return F.when(F.col("fields").isNull(), F.lit(None).cast("string")).when(
        ~present, F.lit(NORMAL_LABEL)
    ).otherwise(text)


def _machine_id() -> Column:
    return F.try_variant_get(_optional("machine_id"), "$", "string")


def decode_messages(raw: DataFrame) -> DataFrame:
    """Typed fields of every message, with the required keys that are absent or invalid.

    ``parsed`` is false when the body is not a JSON object. Metrics are doubles; a JSON number or
    a plain decimal string is a number, anything else gives null and, when not a JSON null,
    lists the key in ``invalid_keys``.
    """
    df = _staged(raw)
    parsed = F.col("fields").isNotNull()
    missing = F.array_sort(F.transform(F.filter("keys", lambda x: x["absent"]), lambda x: x["k"]))
    invalid = F.array_sort(F.transform(F.filter("keys", lambda x: x["invalid"]), lambda x: x["k"]))
    return df.select(
        "msg_offset",
        parsed.alias("parsed"),
        _machine_id().alias("machine_id"),
        _body_time().alias("event_time"),
        _label().alias("alert_label"),
        *[_number_as(m, "double").alias(m) for m, _, _ in METRICS],
        F.when(parsed, missing).alias("missing_keys"),
        F.when(parsed, invalid).alias("invalid_keys"),
    )


def checked_messages(raw: DataFrame, machines: DataFrame) -> DataFrame:
    """Messages with every typed field and the first broken rule as ``reason`` (null if none)."""
    df = _staged(raw)
    machine = _key("machine_id")
    typed = df.select(
        "msg_offset",
        "received_at",
        "value",
        F.col("fields").isNull().alias("not_json"),
        (machine["absent"] | machine["json_null"]).alias("no_machine"),
        F.exists("keys", lambda x: x["absent"]).alias("no_key"),
        F.exists("keys", lambda x: x["invalid"]).alias("bad_value"),
        F.transform("keys", lambda x: x["json_null"]).alias("nulls"),
        *[_number_as(m, f"decimal({p},{s})").alias(m) for m, p, s in METRICS],
        _machine_id().alias("machine_id"),
        _body_time().alias("event_time"),
        _label().alias("alert_label"),
    )
    overflow = F.exists(
        F.arrays_zip(
            F.array(*[F.col(m).isNull() for m, _, _ in METRICS]),
            F.slice("nulls", 2, len(METRICS)),
        ),
        lambda x: x["0"] & ~x["1"],
    )
    flagged = typed.select(
        "*",
        (F.col("no_machine") | F.col("no_key")).alias("missing_key"),
        overflow.alias("overflow"),
        F.coalesce(F.length("alert_label") > MAX_LABEL_LENGTH, F.lit(False)).alias(
            "label_too_long"
        ),
    )
    known = machines.select("machine_id").withColumn("known", F.lit(True))
    flagged = flagged.join(known, "machine_id", "left")
    reason = F.when(F.col("not_json"), F.lit("not_json"))
    for r in REASONS[1:-1]:
        reason = reason.when(F.col(r), F.lit(r))
    reason = reason.when(F.col("known").isNull(), F.lit("unknown_machine"))
    return flagged.withColumn("reason", reason)


def validate_messages(raw: DataFrame, machines: DataFrame) -> DataFrame:
    """Messages that ingest must reject, each with the first rule it breaks.

    Rules in order: not_json, missing_key, bad_value, overflow (too many integer digits for the
    column after rounding), label_too_long (over 100 characters), unknown_machine (exact id match).
    """
    return (
        checked_messages(raw, machines)
        .filter(F.col("reason").isNotNull())
        .select("msg_offset", "value", "reason")
    )


def conform(checked: DataFrame, time: str = "ingest") -> DataFrame:
    """Accepted messages as readings: id is the queue offset, metrics rounded half away from zero
    to their column scale, explicit nulls kept.

    ``time="ingest"`` stamps each reading with its arrival time; ``time="event"`` uses the body's
    own reading time, falling back to arrival time when the body has none or an invalid one.
    """
    if time == "ingest":
        ts = F.col("received_at")
    elif time == "event":
        ts = F.coalesce("event_time", "received_at")
    else:
        raise ValueError("time must be 'ingest' or 'event'")
    return checked.select(
        F.col("msg_offset").alias("id"),
        ts.alias("timestamp"),
        "machine_id",
        *[
            F.lit(None).cast("map<string,double>").alias(c)
            if c == "wear_metals_ppm"
            else F.col(c)
            for c in SENSOR_COLUMNS[3:-1]
        ],
        "alert_label",
    )


def accepted_only(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def rejected_only(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("msg_offset", "value", "reason")


def split_messages(
    raw: DataFrame, machines: DataFrame, time: str = "ingest"
) -> tuple[DataFrame, DataFrame]:
    """(accepted readings, rejected messages with msg_offset, value and reason).

    Every message lands in exactly one of the two.
    """
    checked = checked_messages(raw, machines)
    return conform(accepted_only(checked), time), rejected_only(checked)


def ingest_messages(raw: DataFrame, machines: DataFrame, time: str = "ingest") -> DataFrame:
    """Accepted messages as typed readings (the rejected ones are dropped here)."""
    return split_messages(raw, machines, time)[0]


def encode_messages(readings: DataFrame) -> DataFrame:
    """One flat JSON message per reading: machine_id, timestamp, alert_label and the 18 metrics.

    The time is written in UTC as ISO 8601 without zone, with microseconds; metrics are JSON
    numbers equal to the stored decimals; nulls are written as JSON null.
    """
    when = F.date_format(
        F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    message = F.struct(
        "machine_id",
        when.alias("timestamp"),
        "alert_label",
        *[m for m, _, _ in METRICS],
    )
    return readings.select(
        "id", F.to_json(message, {"ignoreNullFields": "false"}).alias("value")
    )


def redelivered_readings(readings: DataFrame) -> DataFrame:
    """Sets of readings equal in every column but id, as left by at-least-once delivery.

    Maps compare as maps (entries sorted by key). One row per set of two or more copies, with its
    smallest id, its machine and time, the number of copies and every id in ascending order.

    Readings meet by a 128-bit hash of all columns and of which of them are null, so only the hash and the
    reported columns are shuffled.
    """
    others = [
        F.array_sort(F.map_entries(c)).cast("string") if c == "wear_metals_ppm" else F.col(c)
        for c in SENSOR_COLUMNS if c != "id"
    ]
    # Spark's hash passes over nulls.
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in others])
    half = lambda seed: F.xxhash64(F.lit(seed), missing, *others)
    return (
        readings.select("id", "machine_id", "timestamp", half(1).alias("h"), half(2).alias("i"))
        .groupBy("h", "i")
        .agg(
            F.min(F.struct("id", "machine_id", "timestamp")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("copies") > 1)
        .select(F.col("first.id").alias("first_id"), "first.machine_id", "first.timestamp", "copies", "ids")
    )


REDELIVERED_READINGS_SQL = f"""
SELECT min(id) AS first_id, machine_id, timestamp, count(*) AS copies,
       list_sort(list(id)) AS ids
FROM sensor_data
GROUP BY {", ".join(c if c != "wear_metals_ppm" else "list_sort(map_entries(wear_metals_ppm))"
                    for c in SENSOR_COLUMNS if c != "id")}
HAVING count(*) > 1
"""
