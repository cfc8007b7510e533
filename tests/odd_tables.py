"""Small synthetic input tables in which nearly every row covers an edge case.

Values are sampled from short lists to produce duplicate keys, ties and exact boundary values.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.records import micros
from tripmart.sources.datasets import RAW_COLUMNS, RAW_TIME_COLUMNS, SCHEMAS

NAN, INF = math.nan, math.inf
LEAST, GREATEST = -(2**63), 2**63 - 1

# Covers ordinary days, both DST transitions, year boundaries and times around the Unix epoch.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-01-08 08:00:50",
        "2024-02-29 05:59:59.999999",
        "2024-03-10 02:30:00",
        "2024-03-10 01:59:30",
        "2024-06-15 16:00:00",
        "2024-11-03 01:30:00.25",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-01-08 19:59:00",
        "2025-02-14 20:00:01",
        "2025-06-01 10:00:00",
        "2025-06-30 23:30:00",
        "1969-12-31 23:59:30",
        "1969-12-31 09:10:59.5",
        "2034-04-09 15:00:00",
    )
]
TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\t",
    "\u00a0",
    " Acme ",
    "acme",
    "ACME",
    "Zoë 🚕",
    "a-b",
    "x" * 5000,
]
URLS = [
    None,
    "",
    "/",
    "?",
    "a.example",
    "a.example:81?x",
    "HTTPS://a.example/B",
    "android-app://app.example/x",
    "http://https://a.example//b/?c/d",
    "https://é.example/ü#top?x",
    "a.example?next=/deals?x",
    "http://",
    "hthttp://tps://a.example/p",
    "https://a.example/?utm_source=&utm_source=b",
    "a.example/p?source=s#f",
    "https://a.example/p/?utm_campaign=c&utm_source=s%20t&source=u",
    "?utm_source=autm_source=b",
    " a /b\n?c",
]

UNDECLARED_SCHEMAS = {
    "landing_typed": """
        source_month string, vendorid bigint, tpep_pickup_datetime timestamp_ntz,
        tpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double, pulocationid bigint,
        dolocationid bigint, payment_type int, fare_amount double, tip_amount double, total_amount double,
        cordon_fee double
    """,
    "landing_text": """
        source_month string, total_amount string, tip_amount string, fare_amount string, dolocationid string,
        pulocationid string, trip_distance string, passenger_count string, tpep_dropoff_datetime string,
        tpep_pickup_datetime string, vendorid string, driver_note string
    """,
    "cab_records": """
        record_id bigint, cab_id bigint, updated_at timestamp_ntz, plate string, operator_name string,
        licence_status string, fuel_type string, model_year int, wheelchair_access boolean, licensed_on date,
        home_zone bigint, remarks string
    """,
    "stand_csv_lines": "line_no bigint, line_text string",
}

STAND_LINES = [
    "\ufeffstand_code,location_id,stand_name,bays,wait_fee,opened_on,sheltered",
    '007,1,"Quay, North",2,3,2020-02-29,TRUE',
    '007,1,"Quay, North",2,3,2020-02-29,TRUE',
    '008,-2,"The ""Zoë"" Arms",,0.5,,false',
    '"","", padded ,"4",,,',
    "#09,3,back\\slash,1,1,2021-01-01,tRuE",
    '010,3,"ends in \\",1,1,2021-01-01,true',
    '011,3,say "hi",1,1,2021-01-01,true',
    ",,,,,,",
    "",
    "   ",
    "012,3",
    "013,3,long,1,1,2021-01-01,true,",
    '014,3,"unclosed,1,1,2021-01-01,true',
    '015,3,last unclosed,1,1,2021-01-01,"true',
    "016,+3,sign,1,1,2021-01-01,true",
    "017,3,fraction,1.0,1,2021-01-01,true",
    "018,3,exponent,1,1e3,2021-01-01,true",
    "019,3,no such day,1,1,2021-02-29,true",
    "020,3,short date,1,1,2021-1-1,true",
    "021,3,yes,1,1,2021-01-01,yes",
    "022, 3,space,1,1,2021-01-01,true",
    "023,99999999999999999999,huge,1,1,2021-01-01,true",
    "stand_code,location_id,stand_name,bays,wait_fee,opened_on,sheltered",
]


class EdgeCaseRandom(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.08
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = EdgeCaseRandom(seed)
    months = [
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-08",
        "2024-12",
        "2025-01",
        "2024-13",
        "no_month/1",
    ]
    raw = [_trip_record(rng, rng.choice(months)) for _ in range(1500)]
    raw += rng.choices(raw, k=200) + [raw[0]] * 300 + [{"source_month": "2025-02"}] * 3
    reissued = [
        row for row in raw if row["source_month"] == "2024-02" and rng.random() < 0.9
    ]
    noisy_fares = [10.0000001, 1.005, 2.6749996]
    reissued = [
        row | {"fare_amount": rng.mostly([row["fare_amount"]], noisy_fares, 0.3)}
        for row in reissued
    ]
    reissued += [
        _trip_record(rng, rng.choice(["2024-02", "2025-07"])) for _ in range(150)
    ]
    requests = [
        _ride_request(rng, request_id)
        for request_id in [*range(1, 300, 1 + seed % 2), 7000, GREATEST, LEAST]
    ]
    tables = {
        "raw_trips": raw,
        "reissued_trips": reissued,
        "landing_typed": [_typed_record(rng) for _ in range(500)],
        "landing_text": [_text_record(rng) for _ in range(900)],
        "zones": [_zone(rng, location_id) for location_id in range(1, 7)],
        "cab_records": [_cab_record(rng, record_id) for record_id in range(200)],
        "cab_shifts": [_cab_shift(rng, shift_id) for shift_id in range(400)],
        "ride_requests": requests + rng.choices(requests, k=80) + [requests[-2]] * 2,
        "stand_csv_lines": [
            {"line_no": n, "line_text": text}
            for n, text in reversed(list(enumerate(STAND_LINES)))
        ],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL((SCHEMAS | UNDECLARED_SCHEMAS)[name])
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )


def _amount(rng: EdgeCaseRandom) -> float | None:
    return rng.mostly(
        [0.0, 2.5, 5.0, 8.0, 10.0, 18.0, 25.0],
        [None, -1.0, -0.0, 3.0, 103.0, 7.9999999, 1e15],
    )


def _trip_record(rng: EdgeCaseRandom, month: str) -> dict:
    pickup = rng.choice(TIMESTAMPS)
    pickup_micros = micros(pickup)
    seconds = rng.mostly(
        [5, 20, 1800, 599 * 60], [0, -60, 600 * 60, 599 * 60 + 30], 0.15
    )
    charges = (
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    )
    record = {
        "vendorid": rng.mostly([1, 2], [None, 6, 7]),
        "tpep_pickup_datetime": rng.mostly([pickup_micros], [None], 0.02),
        "tpep_dropoff_datetime": rng.mostly(
            [pickup_micros + seconds * 1_000_000], [None], 0.02
        ),
        "passenger_count": rng.mostly([1, 1, 0], [None]),
        "trip_distance": rng.mostly(
            [0.1, 1.0, 5.0, 10.0, 100.0],
            [None, NAN, INF, 0.0, -0.0, 0.09, 100.01],
            0.15,
        ),
        "ratecodeid": rng.choice([None, 1, 6, 99]),
        "store_and_fwd_flag": rng.choice([None, "", "N", "y"]),
        "pulocationid": rng.mostly([1, 2, 3, 4, 9], [None, LEAST, GREATEST]),
        "dolocationid": rng.mostly([1, 2, 3, 5, 6], [None, 0, 999]),
        "payment_type": rng.mostly([1, 2], [None, 0, 6, 9, LEAST], 0.2),
        "source_month": month,
    }
    record |= {
        name: _amount(rng) for name in ("fare_amount", "tip_amount", "total_amount")
    }
    record |= {name: rng.mostly([0.0], [None, 0.5, -0.5]) for name in charges}
    # NaN and infinity propagate through sums, so limit them to two days to keep the other totals meaningful.
    if pickup in TIMESTAMPS[:2] and rng.random() < 0.2:
        record[rng.choice(["fare_amount", "tip_amount", "total_amount", "extra"])] = (
            rng.choice([NAN, INF, -INF])
        )
    return record


def _typed_record(rng: EdgeCaseRandom) -> dict:
    pickup = rng.choice(TIMESTAMPS)
    edge_cases = [
        None,
        NAN,
        INF,
        1e30,
        0.5,
        -0.5,
        2.5,
        -2.5,
        0.49999999999999994,
        2.0**63,
        -(2.0**63),
        2.0**53 + 2,
    ]
    return _trip_record(
        rng, rng.choice(["2023-12", *(f"2024-0{month}" for month in range(1, 10))])
    ) | {
        "tpep_pickup_datetime": rng.mostly([pickup], [None]),
        "tpep_dropoff_datetime": pickup + timedelta(minutes=rng.choice([1, 40])),
        "passenger_count": rng.mostly([1.0, 2.0], edge_cases, 0.3),
        "payment_type": rng.choice([None, 1, 2]),
        "cordon_fee": _amount(rng),
    }


def _text_record(rng: EdgeCaseRandom) -> dict:
    edge_case_numbers = [
        None,
        "",
        " ",
        " 2 ",
        "\t2",
        "2\n",
        "2.5",
        "-2.5",
        "2.49",
        "2.",
        ".5",
        "+2",
        "-0",
        "007",
        "1e3",
        "NaN",
        "Infinity",
        "12,50",
        "１２",
        "2d",
        "9223372036854775807",
        "9223372036854775807.5",
        "9223372036854775808",
        "-9223372036854775808.4",
        "9007199254740993",
        "0." + "4" * 60,
        "1." + "9" * 60,
        "0" * 50 + "3",
        "9" * 50,
    ]
    edge_case_timestamps = [
        None,
        "",
        " 2024-03-10 02:30:00 ",
        "2024-02-30 10:00:00",
        "2024-01-08 24:00:00",
        "2024-01-08 08:00:60",
        "2024-01-08T08:00:00",
        "2024-01-08 08:00",
        "2024-1-8 08:00:00",
        "2024-01-08 08:00:00.5",
        "1704700800000000",
        "2024-01-08 08:00:00\n",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ]
    pickup = rng.choice(TIMESTAMPS).replace(microsecond=0)
    numeric_columns = [
        name for name in RAW_COLUMNS if name not in (*RAW_TIME_COLUMNS, "payment_type")
    ]
    return {
        name: rng.mostly(["1", "2.0", "4"], edge_case_numbers)
        for name in numeric_columns
    } | {
        "source_month": rng.choice(["2024-02", "2024-08", "2024-10", "2024-12"]),
        "tpep_pickup_datetime": rng.mostly([str(pickup)], edge_case_timestamps, 0.15),
        "tpep_dropoff_datetime": rng.mostly(
            [str(pickup + timedelta(minutes=9))], edge_case_timestamps
        ),
        "driver_note": rng.choice(TEXTS),
    }


def _zone(rng: EdgeCaseRandom, location_id: int) -> dict:
    return {
        "location_id": location_id,
        "borough": ["North", "north", None, "", "Unknown", "North"][location_id - 1],
        "zone_name": rng.choice(TEXTS),
        "centre_lat": [44.1, 44.1, None, NAN, 44.3, -44.1][location_id - 1],
        "centre_lon": [-31.5, -31.5, -31.4, -31.4, INF, 148.0][location_id - 1],
    }


def _cab_record(rng: EdgeCaseRandom, record_id: int) -> dict:
    fuels = [
        None,
        "",
        "hybrid",
        "HYBRID",
        " hybrid",
        "Plug-in Hybrid",
        "electric",
        "pet",
        "petrol\nblend",
        "carpet",
    ]
    return {
        "record_id": record_id,
        "cab_id": rng.choice([None, *range(30)]),
        "updated_at": rng.choice([None, *TIMESTAMPS[:3]]),
        "plate": rng.choice(TEXTS),
        "operator_name": rng.choice(TEXTS),
        "licence_status": rng.choice(
            [None, "", "active", "Active", "active ", "retired"]
        ),
        "fuel_type": rng.choice(fuels),
        "model_year": rng.choice([None, 0, 2020]),
        "wheelchair_access": rng.choice([None, True, False]),
        "licensed_on": rng.choice([None, date(2020, 2, 29), date(987, 1, 2)]),
        "home_zone": rng.choice([None, 1, 3, 4, 77]),
        "remarks": rng.choice(TEXTS),
    }


def _cab_shift(rng: EdgeCaseRandom, shift_id: int) -> dict:
    first_start = rng.choice(
        [datetime(2024, 3, 10, 0, 10, 5, 7), datetime(2025, 6, 1, 14)]
    )
    start = first_start + timedelta(hours=rng.randrange(6))
    odometer_start = rng.randrange(12)
    first_receipt = rng.randrange(1500)
    return {
        "shift_id": shift_id,
        "cab_id": rng.mostly([1, None], list(range(2, 60)), 0.5),
        "shift_no": shift_id,
        "started_at": rng.mostly([start], [None]),
        "ended_at": rng.mostly([start + timedelta(hours=rng.randrange(-1, 4))], [None]),
        "odometer_start": rng.mostly([odometer_start], [None]),
        "odometer_end": rng.mostly([odometer_start + rng.randrange(-1, 3)], [None]),
        "receipt_from": rng.mostly([first_receipt], [None, LEAST]),
        "receipt_to": rng.mostly(
            [first_receipt + rng.randrange(-1, 4)], [None, GREATEST]
        ),
    }


def _ride_request(rng: EdgeCaseRandom, request_id: int) -> dict:
    coord_columns = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    return {
        name: rng.mostly([44.1, 44.2, 0.0], [None, NAN, INF, -90.0, 170.0, 400.0])
        for name in coord_columns
    } | {
        "request_id": request_id,
        "requested_at": rng.choice([None, *TIMESTAMPS]),
        "cab_id": rng.choice([None, *range(25, 35)]),
        "pickup_zone": rng.choice([None, 1, 2]),
        "quoted_fare": rng.mostly([6.0, 9.5], [None, NAN], 0.2),
        "outcome": rng.choice(
            [None, "completed", "completed", "Completed", "no_cab", "no_cab "]
        ),
        "referrer_url": rng.choice(URLS),
        "landing_url": rng.choice(URLS),
    }
