"""Small tracks with known answers (times UTC, 2011-01-01), both taken from published test data of an earlier encounter pipeline."""

import datetime as dt

# Two vessels approach, stay within a few hundred metres from 16:10 to 17:00 and part;
# vessel 2 has no report at 16:20.
PATH_1 = [
    ("15:40", -1.5032387, 55.2340155), ("15:50", -1.4869308, 55.232743), ("16:00", -1.4752579, 55.2292189),
    ("16:10", -1.4719963, 55.2251069), ("16:20", -1.471653, 55.2224633), ("16:30", -1.4718246, 55.21991750),
    ("16:40", -1.472168, 55.2185466), ("16:50", -1.4718246, 55.2167839), ("17:00", -1.4725113, 55.2156088),
    ("17:10", -1.4730263, 55.2139439), ("17:20", -1.4859009, 55.2089489), ("17:30", -1.4974022, 55.2078715),
    ("17:40", -1.5140533, 55.2069899),
]
PATH_2 = [
    ("15:20", -1.4065933, 55.2350923), ("15:30", -1.4218712, 55.2342113), ("15:40", -1.4467621, 55.2334282),
    ("15:50", -1.4623833, 55.2310789), ("16:00", -1.469593, 55.2287294), ("16:10", -1.471138, 55.2267713),
    ("16:30", -1.4704514, 55.2206029), ("16:40", -1.4704514, 55.218057), ("16:50", -1.4704514, 55.215217),
    ("17:00", -1.4728546, 55.2116913), ("17:10", -1.4718246, 55.2088509), ("17:20", -1.4474487, 55.2057165),
    ("17:30", -1.4278793, 55.2040512), ("17:40", -1.4084816, 55.2036594), ("17:50", -1.3998985, 55.2037574),
]
# The same meeting with one vessel on each side of the 180 degree meridian.
DL_LON_1 = [179.999] * 13
DL_LON_2 = [-179.9993, -179.9993, -179.9992, -179.9999, -179.9994, -179.9993, -179.9999, -179.999, -179.999,
            -179.9993, -179.999, -179.995, -179.992, -179.994, -179.994]


def ts(hhmm: str, day: str = "2011-01-01") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00+00:00")


def rows(path, seg_id, lons=None, speed=0.0, course=45.0):
    out = []
    for i, (h, lat, lon) in enumerate(path):
        out.append((seg_id, ts(h), lat, lons[i] if lons else lon, speed, course))
    return out


FIX_DDL = "id string, timestamp timestamp, lat double, lon double, speed double, course double"


def simple_rows():
    return rows(PATH_1, "1") + rows(PATH_2, "2")


def dateline_rows():
    return rows(PATH_1, "1", DL_LON_1) + rows(PATH_2, "2", DL_LON_2)
