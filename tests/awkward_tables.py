"""Small synthetic input tables with mostly dirty rows, skewed so that one station has a third of the rows."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rillgauge import schemas
from tests.support import INF, NAN, write_input_table

TABLE_SCHEMAS = {
    "gemstat_stations": (
        "gems_station_number string, water_type string, latitude double, longitude double, station_name string"
    ),
    "gemstat_observations": (
        "gems_station_number string, sample_date string, sample_time string, depth double, parameter_code string, "
        "value_flags string, value double, unit string"
    ),
    "glorich_stations": "stat_id bigint, station_name string, geometry struct<x double, y double>",
    "glorich_samples": (
        "stat_id bigint, result_datetime string, discharge string, "
        "acid string, acid_vrc string, nitra string, nitra_vrc string, stray string, stray_vrc string"
    ),
    "waterbase_sites": (
        "monitoring_site_identifier string, water_body_identifier_scheme string, lon double, lat double, "
        "site_name string"
    ),
    "waterbase_observations": schemas.WATERBASE_RESULTS_SCHEMA,
    "code_lists": "list_name string, param_code string, param_desc string, unit string, edition string",
    "crosswalk": schemas.CROSSWALK_SCHEMA,
    "trim_limits": schemas.TRIM_LIMITS_SCHEMA,
    "source_observations": schemas.DELIVERIES_SCHEMA,
    "river_observations": schemas.OBSERVATIONS_SCHEMA,
    "source_files": schemas.FILES_SCHEMA,
    "waterbase_site_files": schemas.FILES_SCHEMA,
    "waterbase_property_files": schemas.FILES_SCHEMA,
}

ORIGINS = (schemas.GEMSTAT, schemas.GLORICH, schemas.WATERBASE)
COMMON_CODES = ("pH", "NITRATE", "PTOT", "PHOSPHATE", "WTEMP", "OXY", "OILS")
STATIONS = {
    "busy": (50.0, 10.0),
    "near": (50.004, 10.004),
    "": (0.0, 0.0),
    " padded ": (-0.5, -0.5),
    'two\r\nlines; "quoted"': (66.2, 179.999),
    "Ø/b": (66.2, -179.999),
    "pole": (90.0, 45.0),
}
EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -1.5, -9999.0, 4500.0)
EDGE_CASE_COORDINATES = (None, NAN, -999.0, 89.999)
EDGE_CASE_DATES = (
    None,
    "",
    "NaT",
    "2015-02",
    "2015-2-3",
    "15-02-03",
    "2015-02-29",
    "2016-02-29",
    "2015-02-03-07",
    "2015/02/03",
    " 2015 - 02 - 03 ",
    "2015-02-03 10:00:00",
    "0000-01-01",
    "2015-02-03\n",
    "+2015-02-03",
    "٢٠١٥-٠٢-٠٣",
    "1582-10-10",
)
EDGE_CASE_CELLS = (
    None,
    "",
    " ",
    " 1,5 ",
    "1,50E-03",
    "2.5",
    "1.234,5",
    "<0,5",
    "-",
    "n.d.",
    "NaN",
    "1e999",
    "-3",
    "0",
    "1d",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "spring 1992",
    "2001-02-30",
    "2001-02-03 25:00:00",
    "13/04/2001 10:00",
    "2001-2-3",
)


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every input table to ``data_dir``, using generated edge-case rows where available."""
    tables = _EdgeCaseGenerator().tables()
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        write_input_table(
            data_dir, name, schema, rows if name == "trim_limits" else rows + rows[::9]
        )


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table to ``data_dir`` with its schema and no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_input_table(data_dir, name, schema, [])


class _EdgeCaseGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def mostly(self, default, *edge_cases, rate=0.12):
        return self.choice(edge_cases) if self.random() < rate else default

    def station(self):
        return self.choice(["busy"] * 2 + list(STATIONS))

    def position(self, station):
        return [
            self.mostly(degrees, *EDGE_CASE_COORDINATES, rate=0.04)
            for degrees in STATIONS[station]
        ]

    def day(self):
        return date(
            self.randrange(2005, 2020), self.randrange(1, 9), self.choice([3, 28])
        )

    def moment(self):
        return datetime(2005, 1, 1) + timedelta(hours=self.randrange(16 * 365 * 24))

    def date_text(self):
        return self.mostly(self.day().isoformat(), *EDGE_CASE_DATES, rate=0.2)

    def value(self):
        return self.mostly(round(self.lognormvariate(1.5, 0.4), 1), *EDGE_CASE_NUMBERS)

    def code(self):
        return self.mostly(
            self.choice(["acid", "nitra"]),
            None,
            "",
            "ACID",
            "acid ",
            "stray",
            "broken",
            "twice",
        )

    def unit(self):
        return self.mostly("mg/l", None, "", "mg/L", "µmol/l")

    def cell_pair(self):
        cell = self.mostly(
            str(round(self.lognormvariate(1.5, 0.4), 1)).replace(".", ","),
            *EDGE_CASE_CELLS,
            rate=0.3,
        )
        return cell, self.mostly(None, "", "<", " ")

    def gemstat_reading(self):
        station = self.mostly(self.station(), None, "unknown")
        depth = self.mostly(0.3, None, NAN)
        flags = self.mostly(None, "", "<", "~")
        return (
            station,
            self.date_text(),
            "10:00",
            depth,
            self.code(),
            flags,
            self.value(),
            self.unit(),
        )

    def glorich_sample(self):
        timestamp_format = self.choice(
            ["%Y-%m-%d 10:30:00", "%Y-%m-%d", "%m/%d/%Y 23:59"]
        )
        timestamp = self.mostly(
            self.day().strftime(timestamp_format), *EDGE_CASE_TIMESTAMPS
        )
        return (
            self.mostly(0, None, *range(9), rate=0.6),
            timestamp,
            "1,0",
            *(c for _ in range(3) for c in self.cell_pair()),
        )

    def waterbase_version(self):
        return (
            *(
                self.mostly(self.station(), None, "unknown"),
                self.mostly("RW", "rw", "LW", None),
                self.code(),
            ),
            *(
                self.date_text(),
                self.value(),
                self.unit(),
                self.mostly(False, True, None),
                self.mostly(None, "a\nb"),
            ),
            *(
                self.randrange(300),
                self.mostly("submitted", "withdrawn", "Withdrawn", None, rate=0.4),
                self.moment(),
            ),
        )

    def delivery(self):
        station = self.station()
        measurement = (
            self.mostly(station, None, rate=0.03),
            self.code(),
            "as delivered",
            self.value(),
            self.unit(),
        )
        return (
            *self.position(station),
            self.date_text(),
            *measurement,
            self.choice(ORIGINS),
            self.moment(),
        )

    def sample_day(self):
        station = self.station()
        day = self.day()
        origin = self.choice(ORIGINS)
        for code in (*COMMON_CODES, self.mostly("pH", None, "", "rare", rate=0.03)):
            value = 0.1 if code == "OILS" else self.value()
            fields = [
                self.mostly(field, None, rate=0.02)
                for field in (day, station, code, f'{code}; "total"')
            ]
            yield *self.position(station), *fields, value, (
                None if code == "pH" else "mg/l"
            ), origin

    def tables(self):
        stations = [(name, *self.position(name)) for name in (*STATIONS, "near")]
        stations += [(None, 1.0, 1.0), ("idle", NAN, None)]
        codes = [
            ("acid", "Acidity"),
            ("nitra", 'Nitrate; "filtered"'),
            ("nitra", None),
            ("twice", ""),
            (None, "None"),
        ]
        mappings = [
            ("acid", 1.0, 1.0, None, "pH", "Acidity"),
            ("nitra", 1000.0, 62.005, "mg/l", "NITRATE", ' Nitrate;\n"filtered" '),
            ("broken", 0.0, 1.0, "mg/l", "BROKEN", "Zero divisor"),
            ("twice", 1.0, NAN, "mg/l", "a/b=c", "No factor"),
            ("twice", -1.0, -2.0, "mg/l", "a/b=c", ""),
            ("stray", 1.0, 1.0, "mg/l", None, None),
            ("ACID", 1.0, 1.0, "", "pH", None),
            (None, 1.0, 1.0, "mg/l", "NONE", "No code"),
        ]
        limits = [
            ("pH", 4.0),
            ("NITRATE", 7.5),
            ("PTOT", 5.0),
            ("PTOT", None),
            ("OXY", NAN),
            (None, 1.0),
            ("pH", 9.0),
        ]
        return {
            "gemstat_stations": [
                (
                    name,
                    self.mostly("River station", "Lake station", None),
                    lat,
                    lon,
                    str(i),
                )
                for i, (name, lat, lon) in enumerate(stations)
            ],
            "gemstat_observations": [self.gemstat_reading() for _ in range(600)],
            "glorich_stations": [
                (i % 8, name, {"x": lon, "y": lat} if name != "pole" else None)
                for i, (name, lat, lon) in enumerate(stations)
            ],
            "glorich_samples": [self.glorich_sample() for _ in range(400)],
            "waterbase_sites": [
                (
                    name,
                    self.mostly("euSurfaceWaterBodyCode", "surface", None),
                    lon,
                    lat,
                    str(i),
                )
                for i, (name, lat, lon) in enumerate(stations)
            ],
            "waterbase_observations": [self.waterbase_version() for _ in range(600)],
            "code_lists": [
                (origin, *code, "µmol/l", "first")
                for origin in ORIGINS
                for code in codes
            ]
            + [
                ("wanted", code, None, None, None)
                for code in ("acid", "acid", "nitra", None)
            ],
            "crosswalk": [
                (code, origin, *rest) for origin in ORIGINS for code, *rest in mappings
            ],
            "trim_limits": [(i, *limit) for i, limit in enumerate(limits, start=1)],
            "source_observations": [self.delivery() for _ in range(1200)],
            "river_observations": [
                row for _ in range(450) for row in self.sample_day()
            ],
        }
