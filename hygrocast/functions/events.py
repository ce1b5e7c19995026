"""Column expressions that read sensor-topic messages and landed payloads.

A topic message is a JSON object in one of several layouts:

* nested: ``{"timestamp_ingest": ..., "metrics": {"sensor_id": ..., "metrics": {...}}}``
* flat:   ``{"sensor_id": ..., "metrics": {"value": ...}}``
* ``metrics`` may also be a bare number or a string such as ``"on"``.

Each message is parsed once into a VARIANT; every field below is read
from that value, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time joined by 'T' or a space, optional seconds fraction,
# optional 'Z' or numeric offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# Decimal number as text, optional sign and exponent, surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A JSON object starts with '{' after optional whitespace (a byte-order mark is not whitespace).
OBJECT_START = r"^\s*\{"
# The text form of a JSON number starts with a digit or a minus sign.
NUMBER_START = r"^-?[0-9]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text) -> Column:
    """The message as a VARIANT when it is a JSON object, else null."""
    text = _col(text)
    return F.when(text.rlike(OBJECT_START), F.try_parse_json(text))


def field(v, path: str) -> Column:
    """A sub-value as VARIANT (null when the path is absent)."""
    return F.try_variant_get(_col(v), path, "variant")


def present(var: Column) -> Column:
    """The field exists and is not JSON null."""
    return var.isNotNull() & ~F.is_variant_null(var)


def is_json_string(var: Column) -> Column:
    return F.to_json(var).startswith('"')


def as_text(var: Column) -> Column:
    """Strings unquoted; numbers, booleans, objects and arrays as JSON text."""
    return F.when(is_json_string(var), F.try_variant_get(var, "$", "string")).otherwise(F.to_json(var))


def ingest_time_field(v) -> Column:
    return field(v, "$.timestamp_ingest")


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; null when the text is not ISO-8601."""
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))


def event_time(v, now: Column) -> Column:
    """``timestamp_ingest`` in UTC; ``now`` when absent or null; null when invalid."""
    raw = ingest_time_field(v)
    text = F.when(is_json_string(raw), F.try_variant_get(raw, "$", "string"))
    return F.when(~present(raw), now).otherwise(parse_iso_timestamp(text))


def bad_timestamp(v) -> Column:
    """``timestamp_ingest`` is present but not a valid ISO-8601 timestamp."""
    raw = ingest_time_field(v)
    text = F.when(is_json_string(raw), F.try_variant_get(raw, "$", "string"))
    return present(raw) & parse_iso_timestamp(text).isNull()


def sensor_id(v) -> Column:
    """Nested ``metrics.sensor_id`` when a string, else top-level ``sensor_id`` when a string."""
    inner = field(v, "$.metrics.sensor_id")
    outer = field(v, "$.sensor_id")
    return (F.when(present(inner) & is_json_string(inner), F.try_variant_get(inner, "$", "string"))
            .when(present(outer) & is_json_string(outer), F.try_variant_get(outer, "$", "string")))


def metric(v) -> Column:
    """Inner ``metrics.metrics`` when present, else ``metrics``, as text."""
    inner = field(v, "$.metrics.metrics")
    outer = field(v, "$.metrics")
    chosen = F.when(present(inner), inner).when(present(outer), outer)
    return as_text(chosen)


def reading_value(metric_text) -> Column:
    """Numeric reading of a landed payload.

    A JSON object gives its ``value`` field when that is a number or
    numeric text; a bare JSON number gives itself; anything else is null.
    """
    text = _col(metric_text)
    parsed = F.try_parse_json(text)
    is_obj = text.rlike(OBJECT_START) & parsed.isNotNull()
    vf = field(parsed, "$.value")
    vf_json = F.to_json(vf)
    vf_str = F.try_variant_get(vf, "$", "string")
    from_field = (F.when(vf_json.rlike(NUMBER_START), F.try_variant_get(vf, "$", "double"))
                  .when(vf_json.startswith('"') & vf_str.rlike(NUMERIC_TEXT),
                        F.trim(vf_str).try_cast("double")))
    bare = F.when(parsed.isNotNull() & F.to_json(parsed).rlike(NUMBER_START),
                  F.try_variant_get(parsed, "$", "double"))
    return F.when(is_obj, from_field).otherwise(bare)


def payload_shape(metric_text) -> Column:
    """'object', 'bare_number' or 'other' for a landed payload."""
    text = _col(metric_text)
    parsed = F.try_parse_json(text)
    return (F.when(text.rlike(OBJECT_START) & parsed.isNotNull(), F.lit("object"))
            .when(parsed.isNotNull() & F.to_json(parsed).rlike(NUMBER_START), F.lit("bare_number"))
            .otherwise(F.lit("other")))


def sensor_key(c) -> Column:
    """Registry match key: trimmed, lower-case sensor id."""
    return F.lower(F.trim(_col(c)))
