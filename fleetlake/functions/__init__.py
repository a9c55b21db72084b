"""Column functions shared by the jobs: keys, time handling and payload access."""

from fleetlake.functions.keys import NULL_TOKEN, coordinate_text, surrogate_key, timestamp_text
from fleetlake.functions.payload import payload_field, payload_variant
from fleetlake.functions.times import (file_date, hours_between, is_full_date_text, parse_load_date,
                                       previous_day, seconds_between, to_timestamp_ntz)

__all__ = [
    "NULL_TOKEN", "coordinate_text", "surrogate_key", "timestamp_text",
    "payload_field", "payload_variant",
    "file_date", "hours_between", "is_full_date_text", "parse_load_date", "previous_day",
    "seconds_between", "to_timestamp_ntz",
]
