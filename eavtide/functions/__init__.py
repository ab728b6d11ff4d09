"""Column expressions: tagged values, canonical UUIDs and datetime text."""

from eavtide.functions.datetimes import (
    DATETIME_SHAPE,
    has_datetime_shape,
    is_calendar_valid,
    render_datetime,
)
from eavtide.functions.uuids import (
    canonical_uuid,
    canonical_uuid_text,
    is_canonicalisable,
    name_uuid,
)
from eavtide.functions.values import (
    ALLOWED_KINDS,
    FLAT_VALUE_COLUMNS,
    VALUE_TYPE,
    flatten_value,
    tag_kind,
    tag_value,
    value_is_null,
    value_is_present,
    value_number,
    value_text,
)

__all__ = [
    "ALLOWED_KINDS",
    "DATETIME_SHAPE",
    "FLAT_VALUE_COLUMNS",
    "VALUE_TYPE",
    "canonical_uuid",
    "canonical_uuid_text",
    "flatten_value",
    "has_datetime_shape",
    "is_calendar_valid",
    "is_canonicalisable",
    "name_uuid",
    "render_datetime",
    "tag_kind",
    "tag_value",
    "value_is_null",
    "value_is_present",
    "value_number",
    "value_text",
]
