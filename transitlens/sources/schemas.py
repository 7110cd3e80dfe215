"""Declared schemas of every source table.

Sources are always read with these schemas, never inferred, so a type change
upstream fails loudly instead of silently changing report results.
"""

from __future__ import annotations

from pyspark.sql import types as T


def ddl_schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "date": T.DateType,
    "timestamp_ntz": T.TimestampNTZType,
}

BUS_MOVEMENT = ddl_schema(
    "event_id bigint, svc_date date, date_year_month int, date_holiday string,"
    " date_service_type string, i_event_time timestamp_ntz, place_id bigint,"
    " place_name string, route_id string, route string, i_stop_sequence int,"
    " ons bigint, offs bigint, loaded_at timestamp_ntz"
)

RAIL_RIDERSHIP = ddl_schema(
    "yearmo int, dateday date, servicetype string, holiday string, period string,"
    " station string, entry_cnt bigint, transfer_cnt bigint, exit_cnt bigint"
)

_TRANSFER_COMMON = (
    "tfr_type string, yearmo int, dateday date, date_day_type string,"
    " date_holiday string, period_desc string, from_operator_id int,"
    " to_operator_id int, trans_count bigint"
)

XFERS_B2R = ddl_schema(_TRANSFER_COMMON + ", to_mstn_id string, to_rail_station string")

XFERS_R2B = ddl_schema(
    _TRANSFER_COMMON
    + ", to_route_alpha string, to_bus_route_desc string, to_bus_route_number int"
)

XFERS_B2B = XFERS_R2B

XFERS_R2R = ddl_schema(_TRANSFER_COMMON + ", to_mstn_id string")

STATION_LINES = ddl_schema("mstn_id string, line string")

PAX_LOAD = ddl_schema(
    "svc_date date, route_id string, route_id_substr string, stop_sequence int, ons bigint"
)

SCHED_STOPS = ddl_schema("pattern_id string, route string, stop_sequence int, reg_id bigint")

STATION_DIM = ddl_schema("id string, name_od string")

HOUR_PERIOD = ddl_schema("period_hour int, period_desc string")

STATION_GEO = ddl_schema(
    "mstn_id string, name string, egis_id bigint, alpha_cd string, x_coord double,"
    " y_coord double, name_short string, street_address string, display_name string"
)

STATION_NAMES = ddl_schema("id string, name_rr string")

STOP_GEO = ddl_schema("reg_id bigint, x_coord double, y_coord double")

SCHEMAS: dict[str, T.StructType] = {
    "bus_movement": BUS_MOVEMENT,
    "rail_ridership": RAIL_RIDERSHIP,
    "xfers_b2r": XFERS_B2R,
    "xfers_r2b": XFERS_R2B,
    "xfers_b2b": XFERS_B2B,
    "xfers_r2r": XFERS_R2R,
    "pax_load": PAX_LOAD,
    "sched_stops": SCHED_STOPS,
    "station_dim": STATION_DIM,
    "hour_period": HOUR_PERIOD,
    "station_geo": STATION_GEO,
    "station_names": STATION_NAMES,
    "stop_geo": STOP_GEO,
    "station_lines": STATION_LINES,
}

# The three transfer tables by kind: bus to rail, rail to bus, bus to bus.
TRANSFER_TABLES = {"b2r": "xfers_b2r", "r2b": "xfers_r2b", "b2b": "xfers_b2b"}

TRANSFER_COMMON_COLUMNS = [f.split()[0] for f in _TRANSFER_COMMON.split(",")]

# Lookup tables: fixed size, whatever the volume of the fact tables.
LOOKUP_TABLES = ("station_dim", "hour_period", "station_geo", "station_names", "stop_geo",
                 "station_lines")
