"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVENT = _struct(("nombre", _S), ("desde", _S), ("hasta", _S))

SCHEMAS: dict[str, T.StructType] = {
    "parks": _struct(("park_id", _L), ("park_name", _S), ("country", _S), ("continent", _S)),
    "rides": _struct(("ride_id", _S), ("park_id", _L), ("ride_name", _S), ("tier", _I),
                     ("is_active", _B)),
    "wait_times": _struct(("measurement_id", _L), ("ride_id", _S), ("timestamp", _TS),
                          ("weekday", _S), ("status", _S), ("wait_time", _I), ("evento", _S)),
    "park_schedules": _struct(("park_id", _L), ("date", _DATE), ("opening_time", _TS),
                              ("closing_time", _TS)),
    "holidays": _struct(("holiday_id", _L), ("date", _DATE), ("country", _S),
                        ("holiday_name", _S)),
    "report_queue": _struct(("id", _L), ("park_id", _L), ("report_date", _DATE),
                            ("closing_time", _TS), ("status", _S), ("triggered_at", _TS),
                            ("completed_at", _TS), ("error_msg", _S)),
    "park_config": _struct(("slug", _S), ("name", _S), ("entity_id", _S), ("continent", _S),
                           ("country", _S), ("city", _S), ("timezone", _S), ("operator", _S),
                           ("status", _S), ("eventos", T.ArrayType(EVENT, True))),
    "live_polls": _struct(("park_name", _S), ("polled_at", _TS), ("payload", _S)),
    "schedule_polls": _struct(("park_name", _S), ("requested_date", _DATE),
                              ("fetched_at", _TS), ("payload", _S)),
    "tier_sheet": _struct(("park_name", _S), ("ride_name", _S), ("avg_wait_min", _D),
                          ("mediciones", _L), ("tier", _I)),
    "park_locations": _struct(("park_name", _S), ("lat", _D), ("lon", _D)),
    "forecast_requests": _struct(("request_id", _L), ("ride_id", _S),
                                 ("target_datetime", _TS)),
}

TABLES = tuple(SCHEMAS)

# Shape of one landed live payload; entities are parsed one by one so that a
# malformed entity only loses itself.
LIVE_PAYLOAD = T.StructType([T.StructField("liveData", T.ArrayType(_S), True)])
LIVE_ENTITY = _struct(
    ("id", _S), ("name", _S), ("entityType", _S), ("status", _S),
    ("queue", _struct(("STANDBY", _struct(("waitTime", _D))))),
)
SCHEDULE_PAYLOAD = T.StructType([T.StructField("schedule", T.ArrayType(_struct(
    ("date", _S), ("type", _S), ("openingTime", _S), ("closingTime", _S))), True)])

# Fact rows as the collector appends them.
FACT = _struct(("measurement_id", _L), ("ride_id", _S), ("timestamp", _TS), ("weekday", _S),
               ("status", _S), ("wait_time", _I), ("evento", _S))
